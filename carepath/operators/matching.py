"""Comparison groups: controls given to cases that are alike in chosen attributes.

Cases and controls are numbered within their group of equal attributes, and the
n-th control goes to the n-th case, going round until every case has its share.
Numbers are dealt by buckets of ids, so a group that holds a third of all stays
is numbered by many tasks. Nulls count as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def numbered(rows: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``nth``, from 0 without gaps within each ``group``; the order depends on the unique ``key`` alone."""
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("group", "bucket").agg(F.count("*").alias("size"))
              .select("group", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("group", "bucket").orderBy(key)) - 1
    return dealt.withColumn("place", place).join(starts, ["group", "bucket"]).withColumn("nth", F.col("start") + F.col("place")).drop("bucket", "place", "start")


def match_controls(cases: DataFrame, controls: DataFrame, alike: Sequence[str], most: int = 2) -> DataFrame:
    """``case_visit_id``, ``control_visit_id`` and the attributes ``alike`` of each control given to a case.

    No control is given twice and no case gets more than ``most``. Each group
    gives as many controls as it can, and no case has two while another of its
    group has none. Both inputs have a unique ``visit_id``.
    """
    grouped = lambda rows, name: rows.select(F.col("visit_id").alias(name), F.struct(*alike).alias("group"))
    cases, controls = grouped(cases, "case_visit_id"), grouped(controls, "control_visit_id")
    sizes = cases.groupBy("group").agg(F.count("*").alias("cases"))
    given = (numbered(controls, "control_visit_id").join(sizes, "group").filter(F.col("nth") < most * F.col("cases"))
             .withColumn("nth", F.col("nth") % F.col("cases")))
    return given.join(numbered(cases, "case_visit_id"), ["group", "nth"]).select("case_visit_id", "control_visit_id", "group.*")
