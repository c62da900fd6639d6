"""Descriptive report tables: long statistics → text cells, in report order.

A report is a long table (section, item, column, cell) with explicit order
numbers, so it can be pivoted for display or written as CSV without losing
the layout. Cells are built with Spark string expressions from the numeric
statistics of ``carepath.operators.stats``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions import cells
from carepath.functions.codes import replace_values


def _title(titles: Mapping[str, str]) -> Column:
    """Display title of the ``label`` column; unknown labels keep their name."""
    return replace_values("label", titles)


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(n * F.lit(100.0), total)


def _count_share(n: Column) -> Column:
    return cells.count_share(n, _pct(n, F.col("n")))


def _ratio(counts_first: bool = True) -> Column:
    men, women = F.col("men"), F.col("women")
    ratio = F.try_divide(men.cast("double"), women)
    return (cells.ratio_counts_first(men, women, ratio) if counts_first
            else cells.ratio_first(men, women, ratio))


def _mean_sd(short: str) -> Column:
    return cells.mean_sd(F.col(f"{short}_mean"), F.col(f"{short}_sd"))


def _median_iqr(short: str) -> Column:
    return cells.median_iqr(F.col(f"{short}_q25"), F.col(f"{short}_q50"), F.col(f"{short}_q75"))


def _sections_emergency() -> list[tuple[str, list[tuple[str, Column]]]]:
    n, dead = F.col("n"), F.col("dead")
    death, home = F.col("death"), F.col("home")
    return [
        ("Total", [("Total", n.cast("string"))]),
        ("Last known vital status", [("Alive", _count_share(n - dead)), ("Dead", _count_share(dead))]),
        ("Hospital discharge mode", [("Death", _count_share(death)), ("Home", _count_share(home)),
                                     ("Other discharge", _count_share(n - death - home))]),
        ("Gender", [("Ratio (men/women)", _ratio(True))]),
        ("Length of stay (Days)", [("Mean(sd)", _mean_sd("los")), ("Median[IQR]", _median_iqr("los"))]),
        ("Age at visit (Years)", [("Mean(sd)", _mean_sd("age")), ("Median[IQR]", _median_iqr("age"))]),
    ]


def _sections_all_inpatients() -> list[tuple[str, list[tuple[str, Column]]]]:
    n, dead = F.col("n"), F.col("dead")
    death, home, avail, urg = F.col("death"), F.col("home"), F.col("available"), F.col("entry_emergency")
    base = _sections_emergency()
    return [
        base[0], base[1],
        ("Hospital entry mode", [("Emergency", _count_share(urg)), ("Other entry", _count_share(n - urg))]),
        ("Hospital discharge mode", [("Available data", _count_share(avail)),
                                     ("Death", _count_share(death)), ("Home", _count_share(home)),
                                     ("Other discharge", _count_share(avail - death - home))]),
        base[3], base[4], base[5],
    ]


def _long_report(stats: DataFrame, titles: Mapping[str, str],
                 sections: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    rows = []
    for s_order, (section, items) in enumerate(sections, start=1):
        for i_order, (item, cell) in enumerate(sorted(items, key=lambda x: x[0]), start=1):
            rows.append(F.struct(F.lit(s_order).alias("section_order"), F.lit(section).alias("section"),
                                 F.lit(i_order).alias("item_order"), F.lit(item).alias("item"),
                                 cell.alias("cell")))
    return (stats.select(_title(titles).alias("column"), "label_order", F.explode(F.array(*rows)).alias("_r"))
            .select(F.col("_r.section_order").cast("int").alias("section_order"), "_r.section",
                    F.col("_r.item_order").cast("int").alias("item_order"), "_r.item",
                    "column", "_r.cell", "label_order"))


def emergency_report(stats: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    """Total, vital status, discharge, gender, length of stay and age per label column."""
    return _long_report(stats, titles, _sections_emergency())


def all_inpatients_report(stats: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    """As the emergency report, plus entry mode; discharge reports data availability."""
    return _long_report(stats, titles, _sections_all_inpatients())


def destination_report(stats: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    """Per (label, stratum): total, cancer, sex ratio, age, length of stay and length bands."""
    n = F.col("n")
    sections = [
        ("Total (no. of stays)", [("", n.cast("string"))]),
        ("With cancer (no. of stays)", [("", F.col("cancer").cast("string"))]),
        ("Gender (no. of stays)", [("Ratio (men/women)", _ratio(False))]),
        ("Age at visit (years)", [("Mean(sd)", _mean_sd("age")), ("Median[IQR]", _median_iqr("age"))]),
        ("Length of stay (days)", [("Mean(sd)", _mean_sd("los")), ("Median[IQR]", _median_iqr("los"))]),
        ("Length of stay (no. of stays)", [
            ("<24h(%)", cells.count_share_compact(F.col("band_lt1"), _pct(F.col("band_lt1"), n))),
            ("24h-48h(%)", cells.count_share_compact(F.col("band_1_2"), _pct(F.col("band_1_2"), n))),
            (">48h(%)", cells.count_share_compact(F.col("band_gt2"), _pct(F.col("band_gt2"), n)))]),
    ]
    rows = []
    for s_order, (section, items) in enumerate(sections, start=1):
        for i_order, (item, cell) in enumerate(items, start=1):
            rows.append(F.struct(F.lit(s_order).alias("section_order"), F.lit(section).alias("section"),
                                 F.lit(i_order).alias("item_order"), F.lit(item).alias("item"),
                                 cell.alias("cell")))
    return (stats.select(_title(titles).alias("label"), "label_order", "stratum",
                         F.explode(F.array(*rows)).alias("_r"))
            .select("label", "_r.section", "_r.item", "stratum", "_r.cell", "label_order",
                    F.col("_r.section_order").alias("section_order"),
                    F.col("_r.item_order").alias("item_order")))


def format_report(stats: DataFrame) -> DataFrame:
    """Ratio, mean and median cells of each label, one row per (label, item)."""
    items = [("Ratio (men/women)", _ratio(True)),
             ("Age Mean(sd)", _mean_sd("age")), ("Age Median[IQR]", _median_iqr("age")),
             ("Length of stay Mean(sd)", _mean_sd("los")),
             ("Length of stay Median[IQR]", _median_iqr("los"))]
    arr = F.array(*[F.struct(F.lit(i).alias("item"), c.alias("cell")) for i, c in items])
    return stats.select("label", F.explode(arr).alias("_r")).select("label", "_r.item", "_r.cell")
