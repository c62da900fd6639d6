"""Department distributions: where stays were coded, and where first.

Inputs are the stay × department table (one row per stay and department
where its records were coded) and the first-coded table (one row per stay).
Counting rows there counts distinct stays, since neither table repeats a
stay within a group, so no distinct aggregation is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from carepath.functions.codes import has_label, replace_values
from carepath.functions.labels import ORIGIN_DEPARTMENT, ORIGIN_EMERGENCY, ORIGIN_OTHER

UNKNOWN_CATEGORIES = ("NOT SPECIFIED", "PEDIATRICS")


def coding_origin(label: str = "VTE", emergency_first: bool = False) -> F.Column:
    """Emergency-coded stay, else coded in this department, else in another one."""
    scope = "labels_emergency_first" if emergency_first else "labels_emergency"
    return (F.when(has_label(scope, label), F.lit(ORIGIN_EMERGENCY))
            .when(has_label("labels_per_cat", label), F.lit(ORIGIN_DEPARTMENT))
            .otherwise(F.lit(ORIGIN_OTHER)))


def exclude_departments(df: DataFrame, remove_unknown: bool = True, remove_emergency: bool = True,
                        remove_pediatrics: bool = False) -> DataFrame:
    """Drop unknown (null, NOT SPECIFIED and PEDIATRICS), pediatric or emergency rows.

    Rows with a null category are kept unless unknown departments are removed.
    """
    cat = F.col("category")
    dropped: list[str] = []
    if remove_unknown:
        dropped += list(UNKNOWN_CATEGORIES)
    if remove_pediatrics:
        dropped.append("PEDIATRICS")
    if remove_emergency:
        dropped.append("EMERGENCY")
    cond = F.lit(True)
    if dropped:
        cond = ~F.coalesce(cat.isin(sorted(set(dropped))), F.lit(False))
    if remove_unknown:
        cond = cond & cat.isNotNull()
    return df.filter(cond)


def department_distribution(pairs: DataFrame, label: str = "VTE", emergency_first: bool = False,
                            remove_unknown: bool = True, remove_emergency: bool = True,
                            category: str | None = None) -> DataFrame:
    """Stay-department pairs per (category, sub-category, origin).

    ``pairs`` holds the population's stay × department rows with the stay's
    label lists and the department's ``labels_per_cat``.
    """
    df = exclude_departments(pairs.withColumn("origin", coding_origin(label, emergency_first)),
                             remove_unknown, remove_emergency)
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df.groupBy("category", "sub_category", "origin").agg(F.count(F.lit(1)).alias("stays"))


def first_coded_distribution(first_coded: DataFrame, relabel: Mapping[str, str],
                             category: str | None = None, remove_pediatrics: bool = False,
                             remove_emergency: bool = False) -> DataFrame:
    """First-coded stays per (category, sub-category); each stay counts once."""
    df = exclude_departments(first_coded, remove_unknown=False, remove_emergency=remove_emergency,
                             remove_pediatrics=remove_pediatrics)
    df = df.withColumn("category", replace_values("category", relabel))
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("stays"))


def distribution_shares(dist: DataFrame, bar: str = "category", segment: str = "origin") -> DataFrame:
    """Bar totals, grand total, segment and bar shares, and each bar's largest share.

    The windows run over the distribution itself (one row per bar and
    segment), never over stays.
    """
    summed = dist.groupBy(bar, segment).agg(F.sum("stays").cast("bigint").alias("stays"))
    by_bar = Window.partitionBy(bar)
    everything = Window.partitionBy(F.lit(1))
    out = (summed
           .withColumn("bar_total", F.sum("stays").over(by_bar).cast("bigint"))
           .withColumn("grand_total", F.sum("stays").over(everything).cast("bigint"))
           .withColumn("share", F.try_divide(F.col("stays").cast("double"), F.col("grand_total")))
           .withColumn("bar_share", F.try_divide(F.col("bar_total").cast("double"), F.col("grand_total"))))
    return out.withColumn("max_share", F.max("share").over(by_bar))


def specialty_drilldown(dist: DataFrame, category: str = "SURGERY") -> DataFrame:
    """One category's distribution by sub-category, with shares within the category."""
    sub = (dist.filter(F.col("category") == category).groupBy("sub_category")
           .agg(F.sum("stays").cast("bigint").alias("stays")))
    total = F.sum("stays").over(Window.partitionBy(F.lit(1)))
    return sub.withColumn("share", F.try_divide(F.col("stays").cast("double"), total))


def department_totals(dist: DataFrame) -> DataFrame:
    """Roll up to category level, plus one grand-total row (level 'total', null category)."""
    stays = F.sum("stays").cast("bigint").alias("stays")
    by_category = dist.groupBy("category").agg(stays).select(F.lit("category").alias("level"), "category", "stays")
    total = dist.agg(F.coalesce(stays, F.lit(0)).alias("stays"))  # one row, also for an empty distribution
    return by_category.unionByName(total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("category"), "stays"))


def order_by_volume(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank count rows by descending stays, ties by the keys ascending (nulls last)."""
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("stays").desc(),
                                             *[F.col(k).asc_nulls_last() for k in keys])
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "stays")
