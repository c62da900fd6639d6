"""Named queries about patients beyond one stay: readmissions, the time without them, and patients to compare with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, labels_from_flags
from carepath.functions.times import DAY_MICROS, micros
from carepath.operators import cohort as co
from carepath.operators import followup, matching
from carepath.operators.labels import final_labels
from carepath.plans.study import StudyRun

CURVE_LABELS = ("VTE", "PE", "DVT_lower_limb", "DVT_other_location")


def inpatient_cohort(run: StudyRun) -> DataFrame:
    """Cohort stays of type I with their attributes and final labels (in any scope)."""
    s = run.study
    labelled = final_labels(run.cohort.select("visit_id", *(flag_col(n) for n in s.set_names)), s)
    labels = labelled.select("visit_id", labels_from_flags(s.label_names).alias("labels"))
    return co.filter_visit_type(run.eligible).join(labels, "visit_id")


def followed_stays(run: StudyRun) -> DataFrame:
    """Inpatient cohort stays with their end and the patient's next hospitalization."""
    start = micros(F.col("visit_start_date")).alias("start")
    index = inpatient_cohort(run).select("visit_id", "patient_id", "mode_sortie", "labels", start, followup.end_micros().alias("end"))
    return followup.next_stays(index, co.filter_visit_type(run.visits).select("visit_id", "patient_id", start))


def cohort_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inpatient cohort stay's next hospitalization, the days until then, and whether thromboembolism was coded again."""
    run = StudyRun(spark, tables_dir)
    again = run.all_stay_flags.select(F.col("visit_id").alias("next_visit_id"), F.lit(1).alias("again"))
    return (followed_stays(run).join(again, "next_visit_id", "left")
            .select("visit_id", "patient_id", "next_visit_id", ((F.col("next_start") - F.col("end")) / DAY_MICROS).alias("days_after"),
                    F.when(F.col("next_visit_id").isNotNull(), F.coalesce("again", F.lit(0))).alias("next_vte")))


def readmission_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long patients stay out of hospital after discharge: a survival curve for each diagnosis label.

    Stays without a next one count until the latest admission of the warehouse.
    """
    run = StudyRun(spark, tables_dir)
    last = F.lit(run.visits.agg(F.max(micros(F.col("visit_start_date")))).first()[0]).cast("long")
    until = F.coalesce("next_start", last) - F.col("end")
    times = (followed_stays(run).filter((F.col("end") <= last) & ~F.col("mode_sortie").eqNullSafe("6-DC"))
             .select(F.explode("labels").alias("label"), F.floor(until / DAY_MICROS).cast("int").alias("day"),
                     F.col("next_visit_id").isNotNull().cast("int").alias("event")))
    return followup.survival_curves(times.filter(F.col("label").isin(*CURVE_LABELS)))


def matched_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A comparison group: up to two stays of patients without thromboembolism for each inpatient cohort stay.

    Controls are eligible inpatient stays of patients none of whose stays has a
    record of the condition. They share the case's sex, entry mode and age in years.
    """
    run = StudyRun(spark, tables_dir)
    affected = run.visits.join(run.all_stay_flags.select("visit_id"), "visit_id", "left_semi").select("patient_id").distinct()
    profiles = (co.visit_demographics(co.filter_visit_type(run.eligible), run.wh.patients)
                .select("visit_id", "patient_id", "gender", "mode_entree", F.floor("age").cast("int").alias("age_years")))
    return matching.match_controls(profiles.join(run.cohort.select("visit_id"), "visit_id", "left_semi"),
                                   profiles.join(affected, "patient_id", "left_anti"), ("gender", "mode_entree", "age_years"))
