"""Named queries that check a warehouse and its units: audit, attrition, unclassified units, procedures, dated locations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import flag_col, in_codes, strip_namespace
from carepath.operators import audit
from carepath.operators import cohort as co
from carepath.operators.attrition import attrition, steps_reached
from carepath.operators.joins import bounded_broadcast
from carepath.operators.units import NOT_SPECIFIED
from carepath.plans.study import StudyRun
from carepath.sources import store
from carepath.spec import BROAD, NARROW

CRITERIA = ("all stays", "study period", "minimum age", "thromboembolism", "stay source", "inpatient", "emergency admission", "coded in emergency")


def unit_codes(run: StudyRun, **wanted) -> DataFrame:
    """One row for each unit code of the dimension, broadcast if there are few; ``wanted`` names the columns to add."""
    codes = run.dimension.groupBy("cd_ufr").agg(*(column.alias(name) for name, column in {"known": F.lit(1), **wanted}.items()))
    return bounded_broadcast(codes, run.dimension.count())


# -- extract audit ---------------------------------------------------------

def audit_extract(run: StudyRun, root: str) -> DataFrame:
    """Check every row of the four large tables; count the ``records`` of each ``table_name`` and ``problem``.

    Under ``root``, ``clean`` holds the sound rows of each table and
    ``quarantine`` the others with their problems: together the rows given.
    """
    wh, counts = run.wh, []
    stays = wh.raw("visits").select("encounter_num").distinct().withColumn("stay_known", F.lit(1))
    patients = wh.raw("patients").select("patient_num").distinct().withColumn("patient_known", F.lit(1))
    units = unit_codes(run)
    for table in ("visits", "movements", "diagnoses", "procedures"):
        rows = audit.count_copies(wh.raw(table))
        problems = {"no time": F.col("start_date").isNull()}
        if table == "visits":
            rows = rows.join(patients, "patient_num", "left")
            problems["unknown patient"] = F.col("patient_known").isNull()
        else:
            place = "concept_cd" if table == "movements" else "location_cd"
            rows = rows.withColumn("cd_ufr", strip_namespace(place)).join(stays, "encounter_num", "left").join(units, "cd_ufr", "left")
            problems |= {"unknown stay": F.col("stay_known").isNull(), "no unit": F.col("cd_ufr").isNull(),
                         "unknown unit": F.col("cd_ufr").isNotNull() & F.col("known").isNull()}
            if table != "movements":
                problems["malformed code"] = ~F.coalesce(F.contains("concept_cd", F.lit(":")), F.lit(False))
        marked = audit.mark_rows(rows, problems).select(*wh.raw(table).columns, "copies", "problems")
        marked = store.materialize(marked, run.work_folder, f"marked-{table}")
        audit.sound_rows(marked).write.mode("overwrite").parquet(os.path.join(root, "clean", f"{table}.parquet"))
        audit.broken_rows(marked).write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"{table}.parquet"))
        counts.append(audit.problem_counts(marked, list(problems)).select(F.lit(table).alias("table_name"), "problem", "records"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])


def audit_warehouse_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate a new extract before a study runs: broken rows per table and problem, set apart from the clean ones."""
    return audit_extract(StudyRun(spark, tables_dir), store.run_folder(spark, "audit"))


# -- attrition -------------------------------------------------------------

def cohort_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays and patients that each selection criterion leaves, for the broad and the narrow study."""
    run = StudyRun(spark, tables_dir)
    emergency = unit_codes(run, emergency=F.max((F.col("category") == BROAD.anchor_category).cast("int")))
    records = (co.retained_records(run.wh.diagnoses, BROAD).filter(in_codes("code", BROAD.codes(BROAD.index_set)) == 1)
               .withColumn("cd_ufr", strip_namespace("location_cd")).join(emergency, "cd_ufr", "left"))
    flags = []
    for study in (BROAD, NARROW):
        counts = F.col("diag_type").isin(*study.diag_types)
        if study.diag_source is not None:
            counts &= F.col("source") == study.diag_source
        flags += [F.max(counts).alias(f"coded_{study.name}"), F.max(counts & (F.col("emergency") == 1)).alias(f"emergency_{study.name}")]
    stays = run.visits.join(records.groupBy("visit_id").agg(*flags), "visit_id", "left")

    def reached(study):
        start = F.col("visit_start_date")
        period = (start >= F.lit(study.period_start).cast("timestamp_ntz")) & (start < F.lit(study.period_end).cast("timestamp_ntz"))
        return steps_reached([F.lit(True), period, F.col("age") > study.min_age, F.col(f"coded_{study.name}"), F.col("source") == study.stay_source,
                              F.col("type_visite") == "I", F.col("mode_entree") == "2-URG", F.col(f"emergency_{study.name}")])

    return attrition(stays, {study.name: reached(study) for study in (BROAD, NARROW)}, CRITERIA)


# -- units -----------------------------------------------------------------

def unclassified_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coding units without a department category and the cohort stays they affect: a worksheet for new overrides.

    Also exported as CSV among the session's outputs.
    """
    run = StudyRun(spark, tables_dir)
    classified = F.max((F.col("category") != NOT_SPECIFIED).cast("int"))
    names = bounded_broadcast(run.wh.concepts.groupBy("location_cd").agg(F.min("location_name").alias("location_name")), run.wh.row_count("concepts"))
    coded = (run.flagged_records.filter(F.col(flag_col(run.study.index_set)) == 1).select("visit_id", "location_cd").distinct()
             .withColumn("cd_ufr", strip_namespace("location_cd")).filter("cd_ufr IS NOT NULL")
             .join(unit_codes(run, classified=classified), "cd_ufr", "left").filter("coalesce(classified, 0) = 0"))
    stays = run.cohort.select("visit_id").join(run.eligible.select("visit_id", "mode_entree", "type_visite"), "visit_id")
    found = (coded.join(stays, "visit_id").groupBy("location_cd", "cd_ufr", "known", "mode_entree", "type_visite")
             .agg(F.count("*").alias("number_of_stays")).join(names, "location_cd", "left"))
    sheet = found.select("location_cd", "cd_ufr", "location_name", F.when(F.col("known") == 1, F.lit(NOT_SPECIFIED)).alias("category"), "mode_entree",
                         "type_visite", "number_of_stays", (F.col("number_of_stays") / run.cohort.count()).alias("percentage"))
    return store.published_table(sheet, os.path.join(store.session_outputs(spark, tables_dir), "unclassified_units"))


def procedure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures of each cohort stay per department where they were recorded."""
    run = StudyRun(spark, tables_dir)
    departments = unit_codes(run, departments=F.collect_set(F.struct("category", "sub_category")))
    records = (audit.count_copies(run.wh.raw("procedures")).withColumnRenamed("encounter_num", "visit_id")
               .join(run.cohort.select("visit_id"), "visit_id", "left_semi")
               .withColumn("cd_ufr", strip_namespace("location_cd")).join(departments, "cd_ufr", "left"))
    return (records.select("visit_id", "concept_cd", F.explode_outer("departments").alias("d"))
            .groupBy("visit_id", F.col("d.category").alias("category"), F.col("d.sub_category").alias("sub_category"))
            .agg(F.count("*").alias("procedures"), F.count_distinct("concept_cd").alias("distinct_codes")))


def locate_passages_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit passages with the department that their unit belonged to on that day.

    A unit's periods travel with its code, so the emergency unit's many passages
    are joined once and matched to periods in place.
    """
    run = StudyRun(spark, tables_dir)
    entry = F.struct("start_validity_date", "end_validity_date", F.struct("department", "activity", "category", "sub_category").alias("unit"))
    periods = unit_codes(run, periods=F.collect_set(entry))
    at = F.col("visit_detail_start_date")
    begun = lambda p: p["start_validity_date"].isNull() | (p["start_validity_date"].cast("timestamp_ntz") <= at)
    running = lambda p: p["end_validity_date"].isNull() | (p["end_validity_date"].cast("timestamp_ntz") > at)
    valid = F.array_distinct(F.transform(F.filter("periods", lambda p: at.isNotNull() & begun(p) & running(p)), lambda p: p["unit"]))
    passages = run.wh.movements.distinct().withColumn("cd_ufr", strip_namespace("concept_cd")).join(periods, "cd_ufr", "left")
    return (passages.select("visit_detail_id", "visit_id", "visit_detail_start_date", "cd_ufr", F.explode_outer(valid).alias("unit"),
                            F.coalesce("known", F.lit(0)).alias("unit_known"))
            .select("visit_detail_id", "visit_id", "visit_detail_start_date", "cd_ufr", "unit.*", "unit_known"))
