"""Approximate distinct stays per department stay within the promised error."""

from __future__ import annotations

from carepath.plans.distribution_queries import approx_department_stays
from carepath.plans.study import StudyRun
from conftest import data_dir


def test_approx_within_bounds(spark):
    tables = data_dir("sf0.01")
    exact = {(r.category, r.sub_category): r["count"]
             for r in StudyRun(spark, tables).stay_departments.groupBy("category", "sub_category").count().collect()}
    approx = {(r.category, r.sub_category): r.approx_stays for r in approx_department_stays(spark, tables).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
