"""Named queries of cohort selection: filters, record flags, stay flags, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, labels_from_flags, strip_namespace
from carepath.operators import cohort as co
from carepath.operators.labels import final_labels
from carepath.plans.study import StudyRun
from carepath.sources.tables import Warehouse
from carepath.spec import BROAD, NARROW, Study


def filter_study_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays starting inside the study period (start included, end excluded)."""
    v = co.filter_study_period(Warehouse(spark, tables_dir).visits, BROAD.period_start, BROAD.period_end)
    return v.select("visit_id", "patient_id", "visit_start_date")


def filter_min_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays of patients strictly older than the minimum age."""
    return co.filter_min_age(Warehouse(spark, tables_dir).visits, BROAD.min_age).select("visit_id", "age")


def filter_visit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient stays."""
    return co.filter_visit_type(Warehouse(spark, tables_dir).visits, "I").select("visit_id", "type_visite")


def filter_visit_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays recorded by the study's source system, source column dropped."""
    v = co.filter_visit_source(Warehouse(spark, tables_dir).visits, BROAD.stay_source)
    return v.select("visit_id", "patient_id")


def filter_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained diagnosis records of the broad study."""
    d = co.filter_diagnoses(Warehouse(spark, tables_dir).diagnoses, BROAD.diag_types, BROAD.diag_source)
    return d.select("visit_id", "diag_type", "cim10", "pmsi_start_date", "location_cd")


def strip_code_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare diagnosis and unit codes of every diagnosis record."""
    raw = Warehouse(spark, tables_dir).raw("diagnoses")
    return raw.select(F.col("encounter_num").alias("visit_id"), "concept_cd",
                      strip_namespace("concept_cd").alias("code"), "location_cd",
                      strip_namespace("location_cd").alias("unit"))


def flag_code_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each retained record with the code sets holding its bare code."""
    run = StudyRun(spark, tables_dir)
    return run.flagged_records.select("visit_id", F.col("code").alias("cim10"), "pmsi_start_date",
                                      "location_cd", co.record_sets(run.study).alias("sets"))


def flag_code_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each retained record with its cancer flag (prefix match on the bare code)."""
    run = StudyRun(spark, tables_dir)
    return run.flagged_records.select("visit_id", F.col("code").alias("cim10"),
                                      F.col(flag_col(co.CANCER)).alias("cancer"))


def cohort_stay_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays with a retained thromboembolism record, their sets and cancer flag."""
    run = StudyRun(spark, tables_dir)
    return co.with_stay_labels(run.all_stay_flags, run.study)


def select_records_by_diagnosis(run: StudyRun) -> tuple[DataFrame, DataFrame]:
    """Records of stays having an index-set record, with stay sets; and those stays' passages."""
    flags = co.with_stay_labels(run.all_stay_flags, run.study, "stay_labels")
    records = run.flagged_records.join(flags, "visit_id", "inner").select(
        "visit_id", "diag_type", F.col("code").alias("cim10"), "pmsi_start_date", "location_cd",
        "stay_labels", "visit_cancer")
    passages = co.cohort_movements(flags, run.wh.movements)
    return records, passages


def select_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All retained records of thromboembolism stays, with the stay's sets."""
    return select_records_by_diagnosis(StudyRun(spark, tables_dir))[0]


def cohort_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of flagged stays; a stay without passages keeps one row of nulls."""
    run = StudyRun(spark, tables_dir)
    flags = co.with_stay_labels(run.all_stay_flags, run.study)
    return co.cohort_movements(flags, run.wh.movements).select(
        "visit_id", "visit_detail_id", "visit_detail_start_date", "concept_cd", "labels", "visit_cancer")


def visit_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay with its patient's gender and vital status."""
    wh = Warehouse(spark, tables_dir)
    return co.visit_demographics(wh.visits, wh.patients).select("visit_id", "patient_id", "gender",
                                                                "vital_status")


def attach_visit_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged records of eligible stays with stay and patient attributes."""
    run = StudyRun(spark, tables_dir)
    records = select_records_by_diagnosis(run)[0]
    eligible = co.visit_demographics(run.eligible, run.wh.patients)
    return co.attach_visit_context(records, eligible).select(
        "visit_id", "cim10", "diag_type", "pmsi_start_date", "type_visite", "mode_entree", "mode_sortie",
        "length_of_stay", "age", "gender", "vital_status")


def cohort_of(run: StudyRun) -> DataFrame:
    return run.cohort.select("visit_id", "patient_id",
                             labels_from_flags(run.study.set_names).alias("labels"),
                             F.col(flag_col(co.CANCER)).alias("visit_cancer"))


def build_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broad study's cohort: one row per eligible thromboembolism stay.

    Its retained records, located, and its unit passages are written beside it
    as ``records`` and ``passages``, for later steps to start from.
    """
    run = StudyRun(spark, tables_dir, BROAD)
    run.store_side_tables()
    return cohort_of(run)


def build_cohort_principal_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow study's cohort: principal diagnoses of the billing source only."""
    return cohort_of(StudyRun(spark, tables_dir, NARROW))


def _any_scope_flags(run: StudyRun) -> DataFrame:
    s: Study = run.study
    return final_labels(run.cohort.select("visit_id", *[flag_col(n) for n in s.set_names]), s)


def study_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per label in the broad and narrow cohorts, and in both."""
    broad, narrow = StudyRun(spark, tables_dir, BROAD), StudyRun(spark, tables_dir, NARROW)
    names = BROAD.label_names
    b = _any_scope_flags(broad).select("visit_id", *[F.col(flag_col(n)).alias(f"b_{n}") for n in names])
    n_ = _any_scope_flags(narrow).select("visit_id", *[F.col(flag_col(n)).alias(f"n_{n}") for n in names])
    joined = b.join(n_, "visit_id", "full_outer")
    per_label = [F.struct(F.lit(n).alias("label"),
                          F.count_if(F.col(f"b_{n}") == 1).alias("broad"),
                          F.count_if(F.col(f"n_{n}") == 1).alias("narrow"),
                          F.count_if((F.col(f"b_{n}") == 1) & (F.col(f"n_{n}") == 1)).alias("both"))
                 for n in names]
    return joined.agg(F.array(*per_label).alias("_s")).select(F.explode("_s").alias("_r")).select("_r.*")
