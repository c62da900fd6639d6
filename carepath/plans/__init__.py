"""Whole study jobs and the named queries built on them."""
