"""Named queries of the descriptive statistics and the four report tables.

Three populations feed the reports, all taken from the stay table:

* emergency: inpatients admitted through emergency, labels judged on
  emergency coding;
* all inpatients: labels judged on any coding;
* by destination: the flagship flow population, stratified by the
  department reached after emergency, labels judged on emergency coding.

The report queries also export their table as CSV under the shared folder; a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.labels import ALL_INPATIENT_TITLES, LABEL_TITLES, STRATA_ORDER
from carepath.operators import pathways as pw
from carepath.operators import reports as rp
from carepath.operators import stats as st
from carepath.plans.pathway_queries import stay_strata
from carepath.plans.study import StudyRun
from carepath.sources.store import published_table, session_outputs

EMERGENCY_LABELS = ("VTE", "PE", "DVT_lower_limb", "DVT_other_location")
DETAILED_LABELS = ("VTE", "PE", "DVT", "DVT_without_superficial", "DVT_lower_limb",
                   "DVT_lower_limb_without_superficial", "DVT_cerebral", "DVT_portal_vein",
                   "DVT_nonspecific_location")
ALL_INPATIENT_LABELS = ("VTE", "PE", "DVT_lower_limb", "DVT_portal_vein", "DVT_cerebral")


def emergency_population(run: StudyRun) -> DataFrame:
    return run.stays.filter((F.col("type_visite") == "I") & (F.col("mode_entree") == "2-URG"))


def inpatient_population(run: StudyRun) -> DataFrame:
    return run.stays.filter(F.col("type_visite") == "I")


def emergency_stats(run: StudyRun, labels=EMERGENCY_LABELS) -> DataFrame:
    return st.label_statistics(emergency_population(run), "labels_emergency", labels)


def inpatient_stats(run: StudyRun, labels=ALL_INPATIENT_LABELS) -> DataFrame:
    return st.label_statistics(inpatient_population(run), "labels_any", labels)


def strata_stats(run: StudyRun, all_strata: bool = False) -> DataFrame:
    """Statistics per (stratum, label) of the destination strata."""
    flagship = pw.select_population(run.stays, "VTE", "I", "2-URG", diagnosed_in_emergency=True)
    stats = st.label_statistics(stay_strata(flagship), "labels_emergency", EMERGENCY_LABELS, by=("stratum",))
    if not all_strata:
        return stats
    frame = (run.spark.range(1)
             .select(F.explode(F.array(*[F.lit(s) for s in STRATA_ORDER])).alias("stratum"))
             .select("stratum", F.posexplode(F.array(*[F.lit(lb) for lb in EMERGENCY_LABELS]))
                     .alias("label_order", "label")))
    return st.fill_missing_groups(stats.drop("label_order"), frame, ("stratum", "label"))


def cohort_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency inpatient stays per report label."""
    return st.cohort_totals(emergency_stats(StudyRun(spark, tables_dir)))


def vital_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead and Alive per label among emergency inpatients."""
    return st.vital_status_breakdown(emergency_stats(StudyRun(spark, tables_dir)))


def discharge_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death, Home and Other discharge per label among emergency inpatients."""
    return st.discharge_breakdown(emergency_stats(StudyRun(spark, tables_dir)))


def sex_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men, women and their ratio per label among emergency inpatients."""
    return st.sex_ratio(emergency_stats(StudyRun(spark, tables_dir)))


def mean_sd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample SD of age and length of stay per label."""
    return st.mean_sd(emergency_stats(StudyRun(spark, tables_dir)))


def median_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of age and length of stay per label."""
    return st.median_iqr(emergency_stats(StudyRun(spark, tables_dir)))


def entry_mode_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency or other entry per label among all inpatients."""
    return st.entry_mode_breakdown(inpatient_stats(StudyRun(spark, tables_dir)))


def discharge_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known discharge modes and availability per label among all inpatients."""
    return st.discharge_availability(inpatient_stats(StudyRun(spark, tables_dir)))


def comorbidity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays and stays with cancer per destination stratum and label."""
    return st.comorbidity_counts(strata_stats(StudyRun(spark, tables_dir)))


def stay_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays by length band per destination stratum and label."""
    return st.stay_length_bands(strata_stats(StudyRun(spark, tables_dir)))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio, mean and median cells of the emergency report's labels."""
    return rp.format_report(emergency_stats(StudyRun(spark, tables_dir)))


def _report_columns(report: DataFrame) -> DataFrame:
    return report.select("section_order", "section", "item_order", "item", "column", "cell")


def report_emergency_of(run: StudyRun) -> DataFrame:
    return _report_columns(rp.emergency_report(emergency_stats(run), LABEL_TITLES))


def report_emergency_detailed_of(run: StudyRun) -> DataFrame:
    return _report_columns(rp.emergency_report(emergency_stats(run, DETAILED_LABELS), LABEL_TITLES))


def report_all_inpatients_of(run: StudyRun) -> DataFrame:
    return _report_columns(rp.all_inpatients_report(inpatient_stats(run), ALL_INPATIENT_TITLES))


def report_by_destination_of(run: StudyRun) -> DataFrame:
    out = rp.destination_report(strata_stats(run, all_strata=True), LABEL_TITLES)
    return out.select("label", "section", "item", "stratum", "cell")


def _published(report: DataFrame, tables_dir: str, name: str) -> DataFrame:
    return published_table(report, f"{session_outputs(report.sparkSession, tables_dir)}/{name}")


def report_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive table of emergency inpatients, four labels judged on emergency coding."""
    return _published(report_emergency_of(StudyRun(spark, tables_dir)), tables_dir, "report_emergency")


def report_emergency_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emergency report with nine label columns."""
    return _published(report_emergency_detailed_of(StudyRun(spark, tables_dir)), tables_dir, "report_emergency_detailed")


def report_all_inpatients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive table of all inpatients, five labels judged on any coding."""
    return _published(report_all_inpatients_of(StudyRun(spark, tables_dir)), tables_dir, "report_all_inpatients")


def report_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive table of emergency-coded inpatients per destination after emergency."""
    return _published(report_by_destination_of(StudyRun(spark, tables_dir)), tables_dir, "report_by_destination")
