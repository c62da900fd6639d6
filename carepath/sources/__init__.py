"""Input scans, lookup readers and dataset storage."""
