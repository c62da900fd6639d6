"""Named queries of coding-site attribution: locations, emergency flags, first-coded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, labels_from_flags
from carepath.operators import attribution as att
from carepath.operators import cohort as co
from carepath.operators.labels import apply_flag_precedence as precedence
from carepath.operators.labels import derive_residual_flag as residual
from carepath.plans.study import StudyRun


def locate_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained records with location name and the department of the coding unit."""
    run = StudyRun(spark, tables_dir)
    records = co.retained_records(run.wh.diagnoses, run.study)
    return att.locate_diagnoses(records, run.concepts_b, run.dimension_b).select(
        "visit_id", F.col("code").alias("cim10"), "pmsi_start_date", "location_name", "cd_ufr", "department", "activity",
        "category", "sub_category")


def _emergency_sets(run: StudyRun, scope: str = "emergency") -> F.Column:
    return labels_from_flags(run.study.set_names, scope=scope)


def flag_emergency_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained records with the sets they carry when coded in an emergency unit."""
    run = StudyRun(spark, tables_dir)
    return run.all_located_records.select(
        "visit_id", F.col("code").alias("cim10"), "pmsi_start_date", "location_name", "category",
        "sub_category", _emergency_sets(run).alias("emergency_sets"))


def _emergency_labels(run: StudyRun, flags: DataFrame) -> DataFrame:
    return flags.select("visit_id", _emergency_sets(run).alias("labels_emergency"),
                        _emergency_sets(run, "emergency_first").alias("labels_emergency_first"))


def emergency_stay_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flagged stay: sets coded in emergency, and those of its first record."""
    run = StudyRun(spark, tables_dir)
    records = run.all_located_records.join(run.all_stay_flags.select("visit_id"), "visit_id", "left_semi")
    return _emergency_labels(run, att.emergency_stay_flags(records, run.study))


def first_record_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located record with the emergency sets of its stay's first record."""
    run = StudyRun(spark, tables_dir)
    out = att.first_record_flags(run.all_located_records, run.study)
    return out.select("visit_id", F.col("code").alias("cim10"), "pmsi_start_date", "category",
                      _emergency_sets(run, "emergency_first").alias("first_emergency_sets"))


def attach_emergency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located passages of flagged stays with the stay's emergency labels."""
    run = StudyRun(spark, tables_dir)
    stays = run.all_stay_flags.select("visit_id")
    records = run.all_located_records.join(stays, "visit_id", "left_semi")
    labels = _emergency_labels(run, att.emergency_stay_flags(records, run.study))
    passages = att.locate_movements(run.wh.movements.join(stays, "visit_id", "left_semi"), run.dimension_b)
    empty = F.array().cast("array<string>")
    return (stays.join(labels, "visit_id", "left").join(passages, "visit_id", "left")
            .select("visit_id", "visit_detail_id", "visit_detail_start_date", "category", "sub_category",
                    "activity", F.coalesce("labels_emergency", empty).alias("labels_emergency"),
                    F.coalesce("labels_emergency_first", empty).alias("labels_emergency_first")))


def _scope_flags(run: StudyRun) -> DataFrame:
    """Per cohort stay, raw 0/1 flags of the three scopes."""
    names = run.study.set_names
    any_flags = run.cohort.select("visit_id", *[F.col(flag_col(n)).alias(flag_col(n, "any")) for n in names])
    return any_flags.join(run.emergency_flags, "visit_id", "left").fillna(0)


def apply_flag_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay and scope, the sets left after pulmonary-embolism precedence."""
    run = StudyRun(spark, tables_dir)
    s = run.study
    flags = _scope_flags(run)
    for scope in ("any", "emergency", "emergency_first"):
        flags = precedence(flags, s, scope)
    arr = F.array(*[F.struct(F.lit(sc).alias("scope"), labels_from_flags(s.set_names, scope=sc).alias("labels"))
                    for sc in ("any", "emergency", "emergency_first")])
    return flags.select("visit_id", F.explode(arr).alias("_r")).select("visit_id", "_r.scope", "_r.labels")


def derive_residual_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay and scope, the residual label flag."""
    run = StudyRun(spark, tables_dir)
    s = run.study
    flags = _scope_flags(run)
    for scope in ("any", "emergency", "emergency_first"):
        flags = residual(precedence(flags, s, scope), s, scope)
    arr = F.array(*[F.struct(F.lit(sc).alias("scope"),
                             F.col(flag_col(s.residual_label, sc)).cast("int").alias("dvt_other_location"))
                    for sc in ("any", "emergency", "emergency_first")])
    return flags.select("visit_id", F.explode(arr).alias("_r")).select("visit_id", "_r.*")


def dedup_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One passage per stay and unit code."""
    return att.dedup_movements(StudyRun(spark, tables_dir).wh.movements)


def locate_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated passages with department, activity and category."""
    run = StudyRun(spark, tables_dir)
    return att.locate_movements(run.wh.movements, run.dimension_b)


def department_entry_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest entry of each stay into each department."""
    run = StudyRun(spark, tables_dir)
    return att.department_entry_times(att.locate_movements(run.wh.movements, run.dimension_b))


def effective_coding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located thromboembolism records of cohort stays dated by department entry."""
    return StudyRun(spark, tables_dir).coding_candidates


def first_coded_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay with a located record, the department where it was first coded."""
    return att.first_coded_department(StudyRun(spark, tables_dir).coding_candidates)


def attribute_coding_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cohort stay: first-coded department (or NOT SPECIFIED), type and entry mode."""
    return StudyRun(spark, tables_dir).first_coded
