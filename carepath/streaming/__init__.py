"""Incremental maintenance of the cohort's stay flags from a stream of records."""
