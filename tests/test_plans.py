"""Plan checks: no Python evaluation, no Cartesian product, filters pushed to the scan."""

from __future__ import annotations

import pytest

from conftest import data_dir
from query_index import query

QUERIES = ("pathway_flows", "department_distribution", "report_emergency", "attribute_coding_site",
           "department_profile_counts", "report_by_destination")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(query(name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_diagnosis_filter_reaches_the_scan(spark):
    from carepath.plans.study import StudyRun
    plan = _plan(StudyRun(spark, data_dir("sf0.001"), materialize=False).cohort)
    assert "PushedFilters: [In(tval_char" in plan or "PushedFilters: [IsNotNull(tval_char), In(tval_char" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(query("filter_visit_type")(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<encounter_num:bigint,type_visite:string>" in plan


def test_passages_shuffle_once_by_stay(spark):
    from carepath.plans.study import StudyRun
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(StudyRun(spark, data_dir("sf0.001"), materialize=False).steps)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # the per-unit dedup and the per-stay steps reuse the stay partitioning of the semi-join
    assert not [s for s in shuffles if "cd_ufr" in s and ("visit_id" in s or "encounter_num" in s)]
    assert sum("hashpartitioning(encounter_num" in s for s in shuffles) == 1


def test_diagnoses_are_located_once(spark, monkeypatch):
    """All that is derived from the cohort's records reads them as stored: none of it goes back to the diagnoses."""
    from carepath.plans.distribution_queries import profile_counts
    from carepath.plans.study import StudyRun
    written = []
    run = StudyRun(spark, data_dir("sf0.001"))
    share = run._shared
    monkeypatch.setattr(run, "_shared", lambda df, name: written.append((name, _plan(df))) or share(df, name))
    for derived in (profile_counts(run), run.first_coded, run.stays):
        assert "diagnoses.parquet" not in _plan(derived)
    readers = [name for name, plan in written if "diagnoses.parquet" in plan]
    assert readers == ["cohort", "records"]
