"""Readers for the lookup files as shipped: ';' department CSV and ',' override CSV.

Both are read with declared schemas, so unit codes keep their leading zeros
and nothing is inferred. Leading spaces in values are kept (' PNEUMOLOGY').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEPARTMENT_CSV_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()), T.StructField("stay_count", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("sub_category", T.StringType()),
])

OVERRIDE_CSV_SCHEMA = T.StructType([
    T.StructField("location_name", T.StringType()), T.StructField("cd_ufr", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("sub_category", T.StringType()),
    T.StructField("mode_entree", T.StringType()), T.StructField("type_visite", T.StringType()),
    T.StructField("number_of_stays", T.LongType()), T.StructField("percentage", T.DoubleType()),
])

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_department_csv(spark: SparkSession, path: str) -> DataFrame:
    """Department lookup CSV (';'-separated, header); the stay count is dropped."""
    df = (spark.read.schema(DEPARTMENT_CSV_SCHEMA).options(**_KEEP_SPACES)
          .csv(path, sep=";", header=True, encoding="UTF-8"))
    return df.select("department", "category", "sub_category")


def read_override_csv(spark: SparkSession, path: str) -> DataFrame:
    """Unit override CSV (','-separated, header, optional BOM): code, category, sub-category."""
    df = (spark.read.schema(OVERRIDE_CSV_SCHEMA).options(**_KEEP_SPACES)
          .csv(path, sep=",", header=True, encoding="UTF-8"))
    return df.select("cd_ufr", "category", "sub_category")
