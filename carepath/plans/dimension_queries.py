"""Named queries over the raw tables and the unit dimension.

Each function takes a session and a warehouse folder (``<name>.parquet``
per table) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from carepath.functions.codes import replace_values
from carepath.functions.labels import FIRST_CODED_RELABEL, FLOW_RELABEL, REPORT_RELABEL
from carepath.operators import units as un
from carepath.operators.joins import bounded_broadcast
from carepath.plans.study import StudyRun
from carepath.sources.tables import Warehouse


def scan_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients: id, gender, vital status under the study's names."""
    return Warehouse(spark, tables_dir).patients


def scan_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays: the nine stay columns under the study's names."""
    return Warehouse(spark, tables_dir).visits


def scan_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit passages: passage id, stay, entry time, unit code."""
    return Warehouse(spark, tables_dir).movements


def scan_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded diagnosis records with their namespaced code."""
    return Warehouse(spark, tables_dir).diagnoses


def scan_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code dictionary: location code and name."""
    return Warehouse(spark, tables_dir).concepts


def scan_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure records, shaped like diagnosis records with the code as ``ccam``."""
    return Warehouse(spark, tables_dir).procedures


def read_department_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department → category and sub-category (informational count dropped)."""
    return Warehouse(spark, tables_dir).department_lookup


def read_unit_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit category overrides as text."""
    return Warehouse(spark, tables_dir).unit_overrides


def _stacked(wh: Warehouse) -> DataFrame:
    return un.stack_unit_levels(wh.unit_directory)


def stack_unit_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per directory row: unit level and service level."""
    return _stacked(Warehouse(spark, tables_dir))


def fill_unspecified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked directory rows with missing department/activity as NOT SPECIFIED."""
    return un.fill_unspecified(_stacked(Warehouse(spark, tables_dir)))


def pad_unit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override codes with their lost leading zeros restored."""
    return un.pad_unit_codes(Warehouse(spark, tables_dir).unit_overrides)


def override_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded overrides shaped as dimension rows."""
    return un.override_defaults(un.pad_unit_codes(Warehouse(spark, tables_dir).unit_overrides))


def _classified(wh: Warehouse) -> DataFrame:
    lookup = bounded_broadcast(wh.department_lookup, wh.row_count("department_category"))
    return un.classify_departments(un.fill_unspecified(_stacked(wh)), lookup)


def classify_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows with category and sub-category by exact department name."""
    return _classified(Warehouse(spark, tables_dir))


def apply_category_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified rows with override categories applied (distinct rows)."""
    wh = Warehouse(spark, tables_dir)
    return un.apply_category_overrides(_classified(wh), un.pad_unit_codes(wh.unit_overrides))


def append_unlisted_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Override units unknown to the directory, as dimension rows."""
    wh = Warehouse(spark, tables_dir)
    return un.append_unlisted_units(un.override_defaults(un.pad_unit_codes(wh.unit_overrides)),
                                    _stacked(wh))


def harmonize_rehabilitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified rows with rehabilitation labels aligned."""
    return un.harmonize_rehabilitation(_classified(Warehouse(spark, tables_dir)))


def build_unit_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit dimension: every unit and service code with its categories."""
    return StudyRun(spark, tables_dir).dimension


def relabel_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each lookup category in flows, first-coded counts and reports."""
    cats = Warehouse(spark, tables_dir).department_lookup.select("category").distinct()
    return cats.select("category",
                       replace_values("category", FLOW_RELABEL).alias("flow_label"),
                       replace_values("category", FIRST_CODED_RELABEL).alias("first_coded_label"),
                       replace_values("category", REPORT_RELABEL).alias("report_label"))

