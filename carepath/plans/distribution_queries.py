"""Named queries of department distributions and the extraction's count datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.codes import has_label, replace_values
from carepath.functions.labels import FIRST_CODED_RELABEL
from carepath.operators import distributions as di
from carepath.plans.study import StudyRun

PROFILE_KEYS = ("category", "sub_category", "labels_any", "labels_emergency", "labels_emergency_first",
                "labels_per_cat", "mode_entree", "mode_sortie", "length_of_stay", "age", "gender",
                "type_visite")
FIRST_CODED_KEYS = ("category", "sub_category", "type_visite", "mode_entree")


def department_stay_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort stay and coding department, the sets coded there (no precedence)."""
    return StudyRun(spark, tables_dir).stay_department_sets


def profile_counts(run: StudyRun) -> DataFrame:
    """Stays per department and full stay profile.

    A stay has one row per (category, sub-category), and every other key is
    an attribute of the stay, so counting rows counts distinct stays.
    """
    joined = run.stay_departments.join(run.stays, "visit_id", "inner")
    return joined.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("stays"))


def department_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cohort stays per department and stay profile."""
    return profile_counts(StudyRun(spark, tables_dir))


def first_coded_counts_of(run: StudyRun) -> DataFrame:
    return run.first_coded.groupBy(*FIRST_CODED_KEYS).agg(F.count(F.lit(1)).alias("stays"))


def first_coded_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort stays per first-coded department, stay type and entry mode."""
    return first_coded_counts_of(StudyRun(spark, tables_dir))


def department_pairs(run: StudyRun, label: str = "VTE", type_visite: str | None = "I",
                     mode_entree: str | None = "2-URG") -> DataFrame:
    """Stay × department rows of one population, with the stay's label lists."""
    stays = run.stays.filter(has_label("labels_any", label))
    if type_visite is not None:
        stays = stays.filter(F.col("type_visite") == type_visite)
    if mode_entree is not None:
        stays = stays.filter(F.col("mode_entree") == mode_entree)
    stays = stays.select("visit_id", "labels_any", "labels_emergency", "labels_emergency_first")
    return run.stay_departments.join(stays, "visit_id", "inner")


def coding_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each thromboembolism stay-department pair labelled by where VTE was coded."""
    run = StudyRun(spark, tables_dir)
    pairs = department_pairs(run, "VTE", None, None)
    return pairs.select("visit_id", "category", "sub_category", di.coding_origin("VTE").alias("origin"))


def exclude_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay-department rows without unknown, pediatric and emergency departments."""
    return di.exclude_departments(StudyRun(spark, tables_dir).stay_department_sets, True, True)


def _distribution(run: StudyRun, emergency_first: bool = False) -> DataFrame:
    return di.department_distribution(department_pairs(run), "VTE", emergency_first)


def department_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency inpatients with VTE over the departments where it was coded, by origin."""
    return _distribution(StudyRun(spark, tables_dir))


def department_distribution_emergency_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the department distribution, emergency origin judged on the stay's first record."""
    return _distribution(StudyRun(spark, tables_dir), emergency_first=True)


def first_coded_population(run: StudyRun, type_visite: str | None = "I",
                           mode_entree: str | None = "2-URG") -> DataFrame:
    fc = run.first_coded
    if type_visite is not None:
        fc = fc.filter(F.col("type_visite") == type_visite)
    if mode_entree is not None:
        fc = fc.filter(F.col("mode_entree") == mode_entree)
    return fc


def first_coded_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency inpatient cohort stays by first-coded department."""
    run = StudyRun(spark, tables_dir)
    return di.first_coded_distribution(first_coded_population(run), FIRST_CODED_RELABEL)


def first_coded_distribution_any_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatient cohort stays of any entry mode by first-coded department."""
    run = StudyRun(spark, tables_dir)
    return di.first_coded_distribution(first_coded_population(run, "I", None), FIRST_CODED_RELABEL)


def first_coded_tables(run: StudyRun, drilldowns: Sequence[str]) -> DataFrame:
    """First-coded inpatient stays by admission mode: a general table and one for each drilled-down category.

    Pediatric departments are left out. ``share`` is the stays' share of their table.
    """
    rows = di.exclude_departments(first_coded_population(run, "I", None), remove_unknown=False, remove_emergency=False,
                                  remove_pediatrics=True)
    rows = rows.withColumn("category", replace_values("category", FIRST_CODED_RELABEL))
    counts = rows.groupBy("mode_entree", "category", "sub_category").agg(F.count("*").alias("n"))
    admissions = F.array_compact(F.array(F.lit("any"), F.when(F.col("mode_entree") == "2-URG", F.lit("emergency"))))
    tables = F.array_compact(F.array(F.lit("general"), F.when(F.col("category").isin(*drilldowns), F.col("category"))))
    stays = (counts.withColumn("admission", F.explode(admissions)).withColumn("table_name", F.explode(tables))
             .groupBy("admission", "table_name", "category", "sub_category").agg(F.sum("n").alias("stays")))
    return stays.withColumn("share", F.col("stays") / F.sum("stays").over(Window.partitionBy("admission", "table_name")))


def specialty_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surgery's distribution by sub-category with shares within surgery."""
    return di.specialty_drilldown(_distribution(StudyRun(spark, tables_dir)), "SURGERY")


def department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department distribution rolled up to category, plus a grand total."""
    return di.department_totals(_distribution(StudyRun(spark, tables_dir)))


def distribution_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department distribution per (category, origin) with totals and shares."""
    return di.distribution_shares(_distribution(StudyRun(spark, tables_dir)))


def order_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-coded counts ranked by descending stays."""
    return di.order_by_volume(first_coded_counts_of(StudyRun(spark, tables_dir)), FIRST_CODED_KEYS)


def approx_department_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cohort stays per coding department (HyperLogLog++).

    Counted straight from the located records, so no per-(stay, department)
    shuffle is needed; the relative standard deviation is 1%.
    """
    run = StudyRun(spark, tables_dir)
    return (run.located_records.groupBy("category", "sub_category")
            .agg(F.approx_count_distinct("visit_id", rsd=0.01).alias("approx_stays")))


def department_distribution_any_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients with VTE of any entry mode over the departments where it was coded, by origin."""
    run = StudyRun(spark, tables_dir)
    return di.department_distribution(department_pairs(run, "VTE", "I", None), "VTE")


def internal_medicine_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Internal medicine's distribution by sub-category with shares within internal medicine."""
    return di.specialty_drilldown(_distribution(StudyRun(spark, tables_dir)), "INTERNAL MEDICINE")
