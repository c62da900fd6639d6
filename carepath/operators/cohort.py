"""Cohort selection: eligible stays, retained diagnosis records and stay flags.

Record-level flags are 0/1 integer columns (one per code set plus cancer);
stay-level flags are their maximum per stay, computed with a grouped
aggregation so that partial aggregation runs before the shuffle and a stay
with a huge number of records never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.codes import (flag_col, labels_from_flags, set_flag_columns,
                                      starts_with_any, strip_namespace)
from carepath.spec import Study

CANCER = "cancer"


def _ts(text: str) -> F.Column:
    return F.lit(text).cast(T.TimestampNTZType())


def filter_study_period(visits: DataFrame, start: str, end: str) -> DataFrame:
    """Stays starting in ``[start, end)``; a null start is dropped."""
    c = F.col("visit_start_date")
    return visits.filter((c >= _ts(start)) & (c < _ts(end)))


def filter_min_age(visits: DataFrame, min_age: float) -> DataFrame:
    """Stays with age strictly above ``min_age``; null ages are dropped."""
    return visits.filter(F.col("age") > F.lit(float(min_age)))


def filter_visit_type(visits: DataFrame, type_visite: str = "I") -> DataFrame:
    return visits.filter(F.col("type_visite") == type_visite)


def filter_visit_source(visits: DataFrame, source: str) -> DataFrame:
    return visits.filter(F.col("source") == source).drop("source")


def eligible_stays(visits: DataFrame, study: Study) -> DataFrame:
    """Stays of the study's source, period and age (source column dropped)."""
    v = filter_min_age(filter_study_period(visits, study.period_start, study.period_end),
                       study.min_age)
    return filter_visit_source(v, study.stay_source) if study.stay_source else v.drop("source")


def filter_diagnoses(diagnoses: DataFrame, diag_types: Sequence[str],
                     source: str | None = None) -> DataFrame:
    """Retained records: listed diagnosis types and, when given, one source."""
    cond = F.col("diag_type").isin(list(diag_types))
    if source is not None:
        cond = cond & (F.col("source") == source)
    return diagnoses.filter(cond)


def retained_records(diagnoses: DataFrame, study: Study) -> DataFrame:
    """The study's retained records, with the bare code in ``code``."""
    return (filter_diagnoses(diagnoses, study.diag_types, study.diag_source)
            .withColumn("code", strip_namespace("cim10")))


def flag_records(records: DataFrame, study: Study) -> DataFrame:
    """Add a 0/1 flag per code set (exact match on ``code``) and the cancer flag."""
    return records.select(
        "*", *set_flag_columns("code", study.code_sets),
        starts_with_any("code", study.cancer_prefixes).alias(flag_col(CANCER)))


def record_sets(study: Study) -> F.Column:
    """Array of the code sets holding a flagged record's code."""
    return labels_from_flags(study.set_names)


def stay_flags(flagged: DataFrame, study: Study, keys: Sequence[str] = ("visit_id",),
               with_cancer: bool = True) -> DataFrame:
    """Maximum of every record flag per stay (or per ``keys``)."""
    names = list(study.set_names) + ([CANCER] if with_cancer else [])
    return flagged.groupBy(*keys).agg(*[F.max(flag_col(n)).alias(flag_col(n)) for n in names])


def cohort_stay_flags(flagged: DataFrame, study: Study) -> DataFrame:
    """Stays with a record of the index set, with their flags (no eligibility)."""
    return stay_flags(flagged, study).filter(F.col(flag_col(study.index_set)) == 1)


def with_stay_labels(flags: DataFrame, study: Study, name: str = "labels") -> DataFrame:
    """Stay flags as the ordered label list and ``visit_cancer``."""
    return flags.select("visit_id", labels_from_flags(study.set_names).alias(name),
                        F.col(flag_col(CANCER)).alias("visit_cancer"))


def cohort_movements(flags: DataFrame, movements: DataFrame) -> DataFrame:
    """Each flagged stay's passages; a stay without any keeps one row of nulls."""
    return flags.join(movements, "visit_id", "left")


def visit_demographics(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Gender and vital status of the stay's patient; unknown patients give nulls."""
    return visits.join(patients, "patient_id", "left")


def attach_visit_context(records: DataFrame, eligible: DataFrame) -> DataFrame:
    """Records of eligible stays only, with the stay's attributes."""
    return records.join(eligible, "visit_id", "inner")
