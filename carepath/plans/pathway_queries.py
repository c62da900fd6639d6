"""Named queries of care pathways: steps, path rewrites, flow graphs, strata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import replace_values
from carepath.functions.labels import DESTINATIONS, REPORT_RELABEL
from carepath.operators import pathways as pw
from carepath.plans.study import StudyRun


def rank_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort stay's located passages numbered 1..n (one null step when none)."""
    run = StudyRun(spark, tables_dir)
    ranked = pw.rank_steps(run.located_movements).select("visit_id", "step", "visit_detail_id", "category")
    return (run.cohort.select("visit_id").join(ranked, "visit_id", "left")
            .select("visit_id", F.coalesce("step", F.lit(1)).cast("int").alias("step"), "visit_detail_id",
                    "category"))


def final_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of each cohort stay's last located passage."""
    run = StudyRun(spark, tables_dir)
    return run.cohort.select("visit_id").join(run.steps.select("visit_id", "final_activity"),
                                              "visit_id", "left")


def pivot_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cohort stay: ordered steps, their number and the final activity."""
    stays = StudyRun(spark, tables_dir).stays
    return stays.select("visit_id", "steps", F.size("steps").cast("int").alias("n_steps"), "final_activity")


def final_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharge status of each cohort stay."""
    return StudyRun(spark, tables_dir).stays.select("visit_id", pw.final_status().alias("status"))


def _flagship(run: StudyRun) -> DataFrame:
    return pw.select_population(run.stays, "VTE", "I", "2-URG", diagnosed_in_emergency=True)


def anchor_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency-coded pathways with EMERGENCY as step 1."""
    pop = _flagship(StudyRun(spark, tables_dir))
    return pop.select("visit_id", pw.anchor_first_step(F.col("steps")).alias("steps"))


def skip_repeated_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored pathways with a repeated EMERGENCY at step 2 replaced by step 3."""
    pop = _flagship(StudyRun(spark, tables_dir))
    return pop.select("visit_id", pw.skip_repeated_anchor(pw.anchor_first_step(F.col("steps"))).alias("steps"))


def pool_minor_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored pathways with minor step-2 departments pooled into OTHER."""
    pop = _flagship(StudyRun(spark, tables_dir))
    steps = pw.pool_minor_departments(pw.skip_repeated_anchor(pw.anchor_first_step(F.col("steps"))))
    return pop.select("visit_id", steps.alias("steps"))


def close_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored pathways ended by the discharge status."""
    pop = _flagship(StudyRun(spark, tables_dir))
    return pop.select("visit_id", pw.closed_path(anchored=True).alias("path"))


def truncate_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed pathways cut to three steps, the last summarized."""
    pop = _flagship(StudyRun(spark, tables_dir))
    return pop.select("visit_id", pw.truncate_pathways(pw.closed_path(anchored=True), 3, True).alias("path"))


def collapse_short_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow paths with stays of two days or less collapsed at step 2."""
    pop = _flagship(StudyRun(spark, tables_dir))
    return pw.flow_paths(pop, anchored=True, short_stay_days=2.0)


def pathway_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship flow graph links: emergency inpatients coded with VTE in emergency."""
    return pw.flow_links(pw.flow_paths(_flagship(StudyRun(spark, tables_dir))))


def any_admission_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    pop = pw.select_population(StudyRun(spark, tables_dir).stays, "VTE", "I", None,
                               diagnosed_in_emergency=False)
    return pw.flow_paths(pop, anchored=False)


def pathway_flows_any_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow graph of all inpatient cohort stays, without emergency anchoring."""
    return pw.flow_links(any_admission_paths(spark, tables_dir))


def flow_nodes_any_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the any-admission flow graph with stable ids."""
    return pw.flow_nodes(any_admission_paths(spark, tables_dir))


def pathway_flows_emergency_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow graph of emergency inpatients whose first record was VTE coded in emergency."""
    pop = pw.select_population(StudyRun(spark, tables_dir).stays, "VTE", "I", "2-URG",
                               diagnosed_in_emergency=True, emergency_first=True)
    return pw.flow_links(pw.flow_paths(pop))


def pathway_flows_short_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship flow graph with short stays collapsed into one node."""
    return pw.flow_links(pw.flow_paths(_flagship(StudyRun(spark, tables_dir)), short_stay_days=2.0))


def flow_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of the flagship flow graph with stable ids."""
    return pw.flow_nodes(pw.flow_paths(_flagship(StudyRun(spark, tables_dir))))


def select_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency inpatients with PE coded in emergency and a cancer record."""
    pop = pw.select_population(StudyRun(spark, tables_dir).stays, "PE", "I", "2-URG",
                               diagnosed_in_emergency=True, with_cancer=True)
    return pop.select("visit_id")


def stay_strata(population: DataFrame) -> DataFrame:
    """Each stay in the overall EMERGENCY stratum and in its step-2 destination stratum."""
    path = F.transform(pw.closed_path(anchored=True), lambda x: replace_values(x, REPORT_RELABEL))
    second = F.get(path, 1)
    strata = F.when(second.isin(list(DESTINATIONS)), F.array(F.lit("EMERGENCY"), second)) \
        .otherwise(F.array(F.lit("EMERGENCY")))
    return population.withColumn("stratum", F.explode(strata))


def destination_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency-coded inpatients by department after emergency, plus EMERGENCY."""
    return stay_strata(_flagship(StudyRun(spark, tables_dir))).select("visit_id", "stratum")


def stay_sequence_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide department sequence of each cohort stay: one column per step.

    The width is the longest sequence of the run (one scalar aggregate),
    so no step is ever cut.
    """
    stays = StudyRun(spark, tables_dir).stays.select("visit_id", "steps", "final_activity")
    width = stays.agg(F.max(F.size("steps"))).first()[0] or 1
    return stays.select("visit_id", *[F.get("steps", k).alias(str(k + 1)) for k in range(width)],
                        "final_activity")
