"""Report cell formatting as Spark expressions.

Rounding follows the report's conventions: two-place decimals are rounded
half to even on the binary value (``rint(x * 100) / 100``), counts with a
share use one decimal, and stay-length shares are rounded to two places and
printed in their shortest form. A cell is null when any number it shows is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Half-to-even rounding to 2 places on the binary value."""
    return F.rint(_c(x) * 100) / 100


def decimal_text(x: Column | str) -> Column:
    """Shortest text of a double with at least one decimal digit (4.0, 3.56)."""
    return _c(x).cast("double").cast("string")


def round2_text(x: Column | str) -> Column:
    return decimal_text(round2(x))


def int_text(x: Column | str) -> Column:
    """Half-to-even rounding to an integer, as text."""
    return F.rint(_c(x)).cast("bigint").cast("string")


def count_share(n: Column | str, pct: Column | str) -> Column:
    """``n (p %)`` with p at one decimal, e.g. ``12 (34.5 %)``."""
    return F.concat(_c(n).cast("string"), F.lit(" ("), F.format_number(_c(pct), 1), F.lit(" %)"))


def count_share_compact(n: Column | str, pct: Column | str) -> Column:
    """``n (p%)`` with p rounded to two places, shortest form, e.g. ``1 (25.0%)``."""
    p = F.regexp_replace(F.format_number(_c(pct), 2), ",", "").cast("double")
    return F.concat(_c(n).cast("string"), F.lit(" ("), decimal_text(p), F.lit("%)"))


def ratio_counts_first(men: Column | str, women: Column | str, ratio: Column | str) -> Column:
    """``men/women (ratio)``, e.g. ``3/2 (1.5)``."""
    return F.concat(_c(men).cast("string"), F.lit("/"), _c(women).cast("string"),
                    F.lit(" ("), round2_text(ratio), F.lit(")"))


def ratio_first(men: Column | str, women: Column | str, ratio: Column | str) -> Column:
    """``ratio (men/women)``, e.g. ``1.5 (3/2)``."""
    return F.concat(round2_text(ratio), F.lit(" ("), _c(men).cast("string"), F.lit("/"),
                    _c(women).cast("string"), F.lit(")"))


def mean_sd(mean: Column | str, sd: Column | str) -> Column:
    """``mean (sd)``, e.g. ``4.0 (3.56)``."""
    return F.concat(round2_text(mean), F.lit(" ("), round2_text(sd), F.lit(")"))


def median_iqr(q25: Column | str, q50: Column | str, q75: Column | str) -> Column:
    """``q50 [q25-q75]`` with integers, e.g. ``3 [2-5]``."""
    return F.concat(int_text(q50), F.lit(" ["), int_text(q25), F.lit("-"), int_text(q75), F.lit("]"))
