"""Validation of a warehouse extract: broken rows are marked with all their problems and set apart.

Equal rows are counted before anything else, so a row that was sent a million
times is checked once and no task receives its copies. They come apart again
only when they are written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED = "repeated row"
CHUNK = 10_000


def mark_rows(rows: DataFrame, problems: Mapping[str, Column]) -> DataFrame:
    """Different rows of ``rows`` with their ``copies`` and ``problems``: the names of the conditions that hold."""
    found = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in problems.items())))
    return rows.withColumn("problems", found)


def count_copies(rows: DataFrame) -> DataFrame:
    """Different rows with the number of their ``copies``; nulls are equal."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeat(rows: DataFrame, times: Column) -> DataFrame:
    """Every row as often as ``times`` says, in chunks, so that no row grows long."""
    chunks = rows.withColumn("_times", times).filter("_times > 0").withColumn("_from", F.explode(F.expr(f"sequence(0L, _times - 1, {CHUNK}L)")))
    nth = F.sequence(F.lit(1), F.least(F.lit(CHUNK), F.col("_times") - F.col("_from")).cast("int"))
    return chunks.withColumn("_nth", F.explode(nth)).drop("_times", "_from", "_nth")


def sound_rows(marked: DataFrame) -> DataFrame:
    """One copy of each row without problems."""
    return marked.filter(F.size("problems") == 0).drop("copies", "problems")


def broken_rows(marked: DataFrame) -> DataFrame:
    """The other rows, all copies, with their ``problems``; further copies of any row are repeated rows."""
    first = marked.filter(F.size("problems") > 0).drop("copies")
    more = repeat(marked, F.col("copies") - 1).drop("copies").withColumn("problems", F.concat(F.array(F.lit(REPEATED)), "problems"))
    return first.unionByName(more)


def problem_counts(marked: DataFrame, names: list[str]) -> DataFrame:
    """``records`` for each problem in ``names`` and for 'any', zeros included."""
    has = lambda name: F.sum(F.when(F.array_contains("problems", name), F.col("copies")).otherwise(0))
    counts = {REPEATED: F.sum(F.col("copies") - 1), **{n: has(n) for n in names},
              "any": F.sum(F.when(F.size("problems") > 0, F.col("copies")).otherwise(F.col("copies") - 1))}
    rows = [F.struct(F.lit(n).alias("problem"), F.coalesce(c, F.lit(0)).cast("long").alias("records")) for n, c in counts.items()]
    return marked.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
