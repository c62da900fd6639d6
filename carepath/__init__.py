"""Care-pathway analytics on Spark: cohorts, first-coded departments, flows and reports.

Subpackages: ``sources`` (scans, lookups, storage), ``functions`` (column
expressions and display rules), ``operators`` (DataFrame → DataFrame steps),
``plans`` (whole study jobs and named queries) and ``streaming`` (the
incrementally maintained cohort).
"""
