"""Warehouse scans with declared schemas.

Each input table is read with an explicit ``StructType``: types never come
from the data, and a table missing a required column fails at once instead
of silently yielding nulls. Scans only project and rename, so Catalyst can
push filters and column pruning down to the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw warehouse layouts, one per input table.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("patient_num", L), ("sex_cd", S), ("vital_status_cd", S)),
    "visits": _schema(
        ("encounter_num", L), ("patient_num", L), ("sourcesystem_cd", S), ("type_visite", S),
        ("mode_entree", S), ("mode_sortie", S), ("length_of_stay", D), ("start_date", TS),
        ("age_visit_in_years_num", D)),
    "movements": _schema(("instance_num", L), ("encounter_num", L), ("start_date", TS),
                         ("concept_cd", S)),
    "diagnoses": _schema(("encounter_num", L), ("sourcesystem_cd", S), ("tval_char", S),
                         ("concept_cd", S), ("start_date", TS), ("location_cd", S)),
    "procedures": _schema(("encounter_num", L), ("sourcesystem_cd", S), ("tval_char", S),
                          ("concept_cd", S), ("start_date", TS), ("location_cd", S)),
    "concepts": _schema(("concept_cd", S), ("name_char", S)),
    "unit_directory": _schema(("cd_uf", S), ("cd_us", S), ("dt_deb_uf", DT), ("dt_fin_uf", DT),
                              ("dt_deb_us", DT), ("dt_fin_us", DT), ("uf_lib_cc9", S),
                              ("cd_champ_pmsi", S)),
    "department_category": _schema(("department", S), ("stay_count", S), ("category", S),
                                   ("sub_category", S)),
    "unit_overrides": _schema(("location_name", S), ("cd_ufr", S), ("category", S),
                              ("sub_category", S), ("mode_entree", S), ("type_visite", S),
                              ("number_of_stays", L), ("percentage", D)),
}


# Fixed-size lookup tables, joined by broadcast behind a row-count check.
LOOKUP_TABLES = ("concepts", "unit_directory", "department_category", "unit_overrides")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def require_columns(name: str, table: DataFrame, needed: Sequence[str]) -> None:
    missing = [c for c in needed if c not in table.columns]
    if missing:
        raise ValueError(f"{name}: missing required column(s) {missing}")


def read_raw(spark: SparkSession, path: str, schema: T.StructType,
             required: tuple[str, ...] | None = None) -> DataFrame:
    """Read Parquet with a declared schema; fail when a required column is absent.

    The files' own schema is checked on every call, since they may have been
    replaced; the read itself always uses the declared schema.
    """
    needed = required if required is not None else tuple(schema.fieldNames())
    require_columns(path, spark.read.parquet(path), needed)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` of a warehouse folder holding ``<name>.parquet`` files."""
    schema = RAW_SCHEMAS[name]
    return read_raw(spark, table_path(tables_dir, name), schema)


def scan_patients(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("patient_num").alias("patient_id"), F.col("sex_cd").alias("gender"),
                      F.col("vital_status_cd").alias("vital_status"))


def scan_visits(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("encounter_num").alias("visit_id"), F.col("patient_num").alias("patient_id"),
        F.col("sourcesystem_cd").alias("source"), "type_visite", "mode_entree", "mode_sortie",
        "length_of_stay", F.col("start_date").alias("visit_start_date"),
        F.col("age_visit_in_years_num").alias("age"))


def scan_movements(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("instance_num").alias("visit_detail_id"),
                      F.col("encounter_num").alias("visit_id"),
                      F.col("start_date").alias("visit_detail_start_date"), "concept_cd")


def scan_diagnoses(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("encounter_num").alias("visit_id"),
                      F.col("sourcesystem_cd").alias("source"),
                      F.col("tval_char").alias("diag_type"), F.col("concept_cd").alias("cim10"),
                      F.col("start_date").alias("pmsi_start_date"), "location_cd")


def scan_procedures(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("encounter_num").alias("visit_id"),
                      F.col("sourcesystem_cd").alias("source"),
                      F.col("tval_char").alias("diag_type"), F.col("concept_cd").alias("ccam"),
                      F.col("start_date").alias("pmsi_start_date"), "location_cd")


def scan_concepts(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("concept_cd").alias("location_cd"),
                      F.col("name_char").alias("location_name"))


def read_department_lookup(raw: DataFrame) -> DataFrame:
    """Department → category lookup; the informational stay count is dropped unparsed."""
    return raw.select("department", "category", "sub_category")


def read_unit_overrides(raw: DataFrame) -> DataFrame:
    """Unit category overrides: code, category and sub-category, kept as text."""
    return raw.select("cd_ufr", "category", "sub_category")


class Warehouse:
    """The input tables of one warehouse folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._row_counts: dict[str, int] = {}
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.tables_dir, name)
        return self._raw[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Take a table from ``table``, which has its raw columns, instead of the folder."""
        require_columns(name, table, RAW_SCHEMAS[name].fieldNames())
        self._raw[name] = table

    def row_count(self, name: str) -> int:
        """Row count of a lookup table, used to bound what gets broadcast.

        The lookups are counted together in one job the first time any of
        them is asked for.
        """
        if name not in self._row_counts:
            names = [n for n in LOOKUP_TABLES if n not in self._row_counts]
            if name not in names:
                names.append(name)
            parts = [self.raw(n).select(F.lit(n).alias("t")) for n in names]
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
            for n in names:
                self._row_counts[n] = int(counts.get(n, 0))
        return self._row_counts[name]

    @property
    def patients(self) -> DataFrame:
        return scan_patients(self.raw("patients"))

    @property
    def visits(self) -> DataFrame:
        return scan_visits(self.raw("visits"))

    @property
    def movements(self) -> DataFrame:
        return scan_movements(self.raw("movements"))

    @property
    def diagnoses(self) -> DataFrame:
        return scan_diagnoses(self.raw("diagnoses"))

    @property
    def procedures(self) -> DataFrame:
        return scan_procedures(self.raw("procedures"))

    @property
    def concepts(self) -> DataFrame:
        return scan_concepts(self.raw("concepts"))

    @property
    def unit_directory(self) -> DataFrame:
        return self.raw("unit_directory")

    @property
    def department_lookup(self) -> DataFrame:
        return read_department_lookup(self.raw("department_category"))

    @property
    def unit_overrides(self) -> DataFrame:
        return read_unit_overrides(self.raw("unit_overrides"))


class CatalogWarehouse(Warehouse):
    """A warehouse whose large tables are found by name in the session's catalog.

    ``names`` maps an input table to its ``database.table``; tables it doesn't
    name are read from the folder. All named tables are checked at once, so
    that a job fails before it writes.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, names: Mapping[str, str]):
        super().__init__(spark, tables_dir)
        for table, name in names.items():
            if not spark.catalog.tableExists(name):
                raise ValueError(f"{name}: no such table")
            spark.catalog.refreshTable(name)  # its files may have been replaced in this session
            found, schema = spark.table(name), RAW_SCHEMAS[table]
            require_columns(name, found, schema.fieldNames())
            self._raw[table] = found.select(*(F.col(f.name).cast(f.dataType) for f in schema))
