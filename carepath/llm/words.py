"""Words of a text: runs of characters other than ASCII white space (space and U+0009 to U+000D)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The text's words in order; an empty array for null or white-space text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
