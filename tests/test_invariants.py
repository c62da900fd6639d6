"""Laws the derived tables obey whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepath.operators import pathways as pw
from carepath.plans import pathway_queries as pq
from carepath.plans.study import StudyRun
from conftest import data_dir

SCOPES = ("labels_any", "labels_emergency", "labels_emergency_first")


@pytest.fixture(scope="module")
def run(spark):
    return StudyRun(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def stays(run):
    return run.stays.collect()


def test_one_row_per_cohort_stay(run, stays):
    assert len(stays) == len({s.visit_id for s in stays}) == run.cohort.count()
    assert run.first_coded.count() == len(stays)


def test_residual_partitions_vte(stays):
    for s in stays:
        for scope in SCOPES:
            labels = set(s[scope])
            parts = sum(x in labels for x in ("PE", "DVT_lower_limb", "DVT_other_location"))
            assert parts == int("VTE" in labels), (s.visit_id, scope, labels)


def test_scopes_nest_before_precedence(spark):
    from carepath.plans.attribution_queries import emergency_stay_flags
    from carepath.plans.cohort_queries import cohort_stay_flags
    em = {r.visit_id: r for r in emergency_stay_flags(spark, data_dir("odd")).collect()}
    for r in cohort_stay_flags(spark, data_dir("odd")).collect():
        e = em[r.visit_id]
        assert set(e.labels_emergency_first) <= set(e.labels_emergency) <= set(r.labels)


def test_anchored_links_sum_to_population(spark, run):
    flagship = pw.select_population(run.stays, "VTE", "I", "2-URG", True)
    paths = pw.flow_paths(flagship)
    with_step2 = paths.filter(F.get("path", 1).isNotNull()).count()
    step1 = pw.flow_links(paths).filter("step = 1").agg(F.sum("stays")).first()[0] or 0
    assert step1 == with_step2
    assert paths.filter(F.get("path", 0) != "EMERGENCY").count() == 0


def test_result_independent_of_partitioning(spark):
    before = sorted(map(tuple, pq.pathway_flows(spark, data_dir("odd")).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, pq.pathway_flows(spark, data_dir("odd")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_first_coded_distribution_sums_to_population(spark, run):
    from carepath.plans.distribution_queries import first_coded_distribution
    total = first_coded_distribution(spark, data_dir("odd")).agg(F.sum("stays")).first()[0]
    expected = run.stays.filter("type_visite = 'I' AND mode_entree = '2-URG'").count()
    assert total == expected


def test_narrow_cohort_within_broad(spark):
    from carepath.plans.cohort_queries import study_comparison
    for r in study_comparison(spark, data_dir("odd")).collect():
        assert r.both <= r.narrow
        if r.label == "VTE":
            assert r.both == r.narrow
