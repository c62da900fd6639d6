"""Guards that keep plans sound at scale: bounded broadcasts, lineage cuts."""

from __future__ import annotations

from carepath.operators.joins import bounded_broadcast
from carepath.plans.study import StudyRun
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    big, small = spark.range(1000).withColumnRenamed("id", "k"), spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        under = big.join(bounded_broadcast(small, 10, max_rows=100), "k")._jdf.queryExecution().sparkPlan().toString()
        over = big.join(bounded_broadcast(small, 10_000, max_rows=100), "k")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in under
    assert "BroadcastHashJoin" not in over and "SortMergeJoin" in over


def test_written_summary_gives_same_stays(spark):
    tables = data_dir("sf0.001")
    lazy = sorted(map(tuple, StudyRun(spark, tables, materialize=False).stays.collect()))
    written = StudyRun(spark, tables, materialize="write")
    assert "parquet" in _plan(written.cohort_summary).lower()
    assert sorted(map(tuple, written.stays.collect())) == lazy
