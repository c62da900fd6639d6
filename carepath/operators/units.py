"""Unit dimension: unit and service codes → department, activity, category.

The directory lists each unit (UF) with its service (US); both codes occur
in the facts, so every directory row becomes two dimension rows. Categories
come from an exact department-name lookup, then per-code overrides; override
codes unknown to the directory are appended. The result is as small as these
lookups and is broadcast to the facts once its rows are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_SPECIFIED = "NOT SPECIFIED"
DIMENSION_COLUMNS = ("cd_ufr", "start_validity_date", "end_validity_date", "department",
                     "activity", "category", "sub_category")


def stack_unit_levels(directory: DataFrame) -> DataFrame:
    """Two rows per directory row: the unit level and the service level."""
    def level(code: str, start: str, end: str):
        return F.struct(F.col(code).alias("cd_ufr"), F.col(start).alias("start_validity_date"),
                        F.col(end).alias("end_validity_date"),
                        F.col("uf_lib_cc9").alias("department"),
                        F.col("cd_champ_pmsi").alias("activity"))
    return directory.select(F.inline(F.array(level("cd_uf", "dt_deb_uf", "dt_fin_uf"),
                                             level("cd_us", "dt_deb_us", "dt_fin_us"))))


def unspecified(c: str) -> F.Column:
    """Null or the cast artefact text 'nan' → NOT SPECIFIED; any other value is kept."""
    col = F.col(c)
    return F.when(col.isNull() | (col == "nan"), F.lit(NOT_SPECIFIED)).otherwise(col)


def fill_unspecified(units: DataFrame, columns=("department", "activity")) -> DataFrame:
    return units.withColumns({c: unspecified(c) for c in columns})


def pad_unit_codes(overrides: DataFrame) -> DataFrame:
    """Restore leading zeros lost by a numeric export: 4 or 5 characters → 6."""
    code = F.col("cd_ufr")
    return overrides.select(
        F.when(F.length(code).isin(4, 5), F.lpad(code, 6, "0")).otherwise(code).alias("cd_ufr"),
        "category", "sub_category")


def override_defaults(padded: DataFrame) -> DataFrame:
    """Shape override rows like dimension rows."""
    return padded.select(
        "cd_ufr",
        F.lit(None).cast(T.DateType()).alias("start_validity_date"),
        F.lit(None).cast(T.DateType()).alias("end_validity_date"),
        F.when(F.col("category") == NOT_SPECIFIED, F.lit(NOT_SPECIFIED))
         .otherwise(F.lit("MCO")).alias("activity"),
        "category",
        F.lit(NOT_SPECIFIED).alias("sub_category"))


def classify_departments(units: DataFrame, lookup: DataFrame) -> DataFrame:
    """Category and sub-category by exact department name; unmatched → NOT SPECIFIED."""
    lk = lookup.select("department", F.col("category").alias("_cat"),
                       F.col("sub_category").alias("_sub"))
    return (units.join(lk, "department", "left")
            .select("cd_ufr", "start_validity_date", "end_validity_date", "department", "activity",
                    F.coalesce("_cat", F.lit(NOT_SPECIFIED)).alias("category"),
                    F.coalesce("_sub", F.lit(NOT_SPECIFIED)).alias("sub_category")))


def apply_category_overrides(classified: DataFrame, padded: DataFrame, distinct: bool = True) -> DataFrame:
    """An override of the same code replaces the category only (even NOT SPECIFIED).

    A code repeated in the overrides (once per entry mode) yields identical
    rows, which the final ``distinct`` removes.
    """
    ov = padded.select("cd_ufr", F.col("category").alias("_ov"))
    out = (classified.join(ov, "cd_ufr", "left")
           .select("cd_ufr", "start_validity_date", "end_validity_date", "department", "activity",
                   F.coalesce("_ov", "category").alias("category"), "sub_category"))
    return out.distinct() if distinct else out


def append_unlisted_units(defaults: DataFrame, stacked: DataFrame, distinct: bool = True) -> DataFrame:
    """Override rows whose code is in no directory level, as dimension rows."""
    out = (defaults.join(stacked.select("cd_ufr"), "cd_ufr", "left_anti")
           .withColumn("department", F.lit("nan"))
           .select(*DIMENSION_COLUMNS))
    return out.distinct() if distinct else out


def harmonize_rehabilitation(units: DataFrame) -> DataFrame:
    """REHABILITATION forces activity SSR; SSR is renamed REHABILITATION (activity kept).

    Both rules read the incoming category, so an SSR unit with activity MCO
    ends as REHABILITATION / MCO.
    """
    cat = F.col("category")
    return units.withColumns({
        "activity": F.when(cat == "REHABILITATION", F.lit("SSR")).otherwise(F.col("activity")),
        "category": F.when(cat == "SSR", F.lit("REHABILITATION")).otherwise(cat),
    })


def build_unit_dimension(directory: DataFrame, lookup: DataFrame, overrides: DataFrame,
                         broadcast_directory: bool = True) -> DataFrame:
    """The whole dimension: one row per distinct (code, validity, department, ...) row.

    All inputs are lookups; with the lookups broadcast the only shuffle is
    the final ``distinct``.
    """
    stacked = fill_unspecified(stack_unit_levels(directory))
    classified = classify_departments(stacked, lookup)
    padded = pad_unit_codes(overrides)
    overridden = apply_category_overrides(classified, padded, distinct=False)
    known = F.broadcast(stacked) if broadcast_directory else stacked
    appended = append_unlisted_units(override_defaults(padded), known, distinct=False)
    return (harmonize_rehabilitation(overridden.select(*DIMENSION_COLUMNS)
                                     .unionByName(appended.select(*DIMENSION_COLUMNS)))
            .distinct())


def first_row_per_code(dimension: DataFrame) -> DataFrame:
    """One dimension row per code: smallest (category, sub-category, activity, department).

    Unit passages take their department from this row, which pins the choice
    when a code has several directory entries.
    """
    key = F.struct(*[x for c in ("category", "sub_category", "activity", "department")
                     for x in (F.col(c).isNull(), F.col(c))])
    return (dimension.groupBy("cd_ufr")
            .agg(F.min(F.struct(key.alias("k"), F.struct("department", "activity", "category",
                                                         "sub_category").alias("v"))).alias("m"))
            .select("cd_ufr", "m.v.*"))
