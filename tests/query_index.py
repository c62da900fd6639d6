"""Find a named query function in the library's plan modules."""

from __future__ import annotations

from carepath.plans import (attribution_queries, cohort_queries, dimension_queries, distribution_queries,
                            followup_queries, insight_queries, jobs, pathway_queries, report_queries, warehouse_queries)
from carepath.streaming import cohort_refresh

MODULES = (dimension_queries, cohort_queries, attribution_queries, pathway_queries, distribution_queries,
           report_queries, jobs, cohort_refresh, followup_queries, insight_queries, warehouse_queries)


def query(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
