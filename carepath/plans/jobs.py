"""Whole study jobs: extraction to stored datasets, and the figures sweep.

``extract_study`` builds the dimension and cohort of one study and writes its
three datasets (pathway table, profile counts, first-coded counts) under
``<root>/<study>``. The cohort's located records are stored once and feed all
three, and the stored pathway table feeds the profile counts, so no part of the
cohort is computed twice. Writing the datasets also cuts the lineage: the figures job
starts from the stored tables.

``generate_outputs`` runs the whole sweep of one study (ten labels × two
admission modes) as a handful of Spark jobs: each stay is expanded once into
its (label, admission) memberships, and flows and distributions are grouped
by those keys and written partitioned by them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.codes import has_label, replace_values
from carepath.functions.labels import FIRST_CODED_RELABEL
from carepath.operators import distributions as di
from carepath.operators import pathways as pw
from carepath.plans import distribution_queries as dq
from carepath.plans import report_queries as rq
from carepath.plans.study import StudyRun
from carepath.sources import store
from carepath.sources.tables import CatalogWarehouse, table_path
from carepath.spec import BROAD, NARROW, Study

NAMED_TABLES = ("patients", "visits", "movements", "diagnoses", "concepts")
DRILLDOWNS = ("SURGERY", "INTERNAL MEDICINE")


def extract_study(run: StudyRun, root: str) -> DataFrame:
    """Write the study's three datasets under ``root`` and return the stored pathway table."""
    version = store.new_version(run.spark, root, run.study.name)
    run.stays = version.write(run.stays, "pathways")
    profile, first = dq.profile_counts(run), dq.first_coded_counts_of(run)
    run_concurrently([lambda: version.write(profile, "profile_counts"),
                      lambda: version.write(first, "first_coded_counts")])
    version.publish()
    return run.stays


def extract_studies_from_catalog(spark: SparkSession, tables_dir: str, names: Mapping[str, str], root: str) -> DataFrame:
    """Extract both shipped studies from catalog tables; return all their stored pathways by ``study``.

    ``names`` gives the ``database.table`` of ``patients``, ``visits``,
    ``movements``, ``diagnoses`` and ``concepts``; the lookups are read from
    ``tables_dir``. A missing table or column fails before anything is written.
    """
    warehouse = CatalogWarehouse(spark, tables_dir, names)
    stays = [extract_study(StudyRun(spark, tables_dir, study, warehouse=warehouse), root)
             .select(F.lit(study.name).alias("study"), "*") for study in (BROAD, NARROW)]
    return stays[0].unionByName(stays[1])


class StoredStudy:
    """A study's tables read back from its stored datasets, shaped like ``StudyRun``."""

    def __init__(self, spark: SparkSession, root: str, study: Study = BROAD):
        self.spark = spark
        self.study = study
        version = store.published_version(spark, root, study.name)
        self.stays, self.profile_counts, self.first_coded_counts = map(version.read, store.STUDY_DATASETS)


def label_admissions(stays: DataFrame, labels, emergency_coded: bool = True) -> DataFrame:
    """Each inpatient row once per (label, admission) it belongs to.

    'emergency': admitted through emergency and, for flows, with the label
    coded in emergency (paths anchored); 'any': the label in any scope, any
    entry mode (not anchored).
    """
    inpatients = stays.filter(F.col("type_visite") == "I")
    options = []
    for label in labels:
        anyc = has_label("labels_any", label)
        em = anyc & (F.col("mode_entree") == "2-URG")
        if emergency_coded:
            em = em & has_label("labels_emergency", label)
        options.append(F.when(em, F.struct(F.lit(label).alias("label"), F.lit("emergency").alias("admission"))))
        options.append(F.when(anyc, F.struct(F.lit(label).alias("label"), F.lit("any").alias("admission"))))
    return inpatients.withColumn("_k", F.explode(F.array_compact(F.array(*options)))).select("*", "_k.*").drop("_k")


def sweep_paths(stays: DataFrame, labels, max_step: int = 3) -> DataFrame:
    """Flow path of every (label, admission, stay); a stay's two paths are built once, before it is repeated."""
    path = lambda anchored: pw.relabel_path(pw.truncate_pathways(pw.closed_path(anchored), max_step, True))
    built = stays.select("visit_id", "type_visite", "mode_entree", "labels_any", "labels_emergency", path(True).alias("anchored"), path(False).alias("free"))
    return label_admissions(built, labels).select(
        "label", "admission", "visit_id", F.when(F.col("admission") == "emergency", F.col("anchored")).otherwise(F.col("free")).alias("path"))


def sweep_distributions(profile_counts: DataFrame, labels, remove_emergency: bool = True) -> DataFrame:
    """Department distribution of every (label, admission) from the stored profile counts.

    A profile row already holds the stay's labels, stay type, entry mode and
    the department's ``labels_per_cat``, so the distribution is a sum of the
    profile counts; origin is judged on the swept label.
    """
    keyed = label_admissions(profile_counts, labels, emergency_coded=False)
    origin = F.lit(None).cast("string")
    for label in labels:
        origin = F.when(F.col("label") == label, di.coding_origin(label)).otherwise(origin)
    pairs = di.exclude_departments(keyed.withColumn("origin", origin), True, remove_emergency)
    return pairs.groupBy("label", "admission", "category", "sub_category", "origin").agg(
        F.sum("stays").cast("bigint").alias("stays"))


def first_coded_from_counts(first_coded_counts: DataFrame, mode_entree: str | None) -> DataFrame:
    """First-coded distribution of inpatients from the stored first-coded counts."""
    fc = first_coded_counts.filter(F.col("type_visite") == "I")
    if mode_entree is not None:
        fc = fc.filter(F.col("mode_entree") == mode_entree)
    fc = fc.withColumn("category", replace_values("category", FIRST_CODED_RELABEL))
    return fc.groupBy("category", "sub_category").agg(F.sum("stays").cast("bigint").alias("stays"))


def run_concurrently(tasks, max_workers: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs from driver threads.

    Each output of the sweep is small; submitting them together keeps the
    executors busy instead of running one short job after another. The
    first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def generate_outputs(stored: StoredStudy, out_root: str) -> DataFrame:
    """Write every report, flow graph and distribution of a stored study; return the flow links."""
    study_dir = os.path.join(out_root, stored.study.name)
    labels = stored.study.label_names
    tasks = []

    for name, report in (("report_emergency", rq.report_emergency_of(stored)),
                         ("report_emergency_detailed", rq.report_emergency_detailed_of(stored)),
                         ("report_all_inpatients", rq.report_all_inpatients_of(stored)),
                         ("report_by_destination", rq.report_by_destination_of(stored))):
        tasks.append(lambda r=report, n=name: store.export_csv(r, os.path.join(study_dir, "reports", n)))

    paths = sweep_paths(stored.stays, labels)
    links = pw.flow_links(paths, keys=("label", "admission"))
    nodes = pw.flow_nodes(paths, keys=("label", "admission"), label_name="node")
    for df, name in ((links, "flow_links"), (nodes, "flow_nodes")):
        tasks.append(lambda d=df, n=name: d.write.mode("overwrite").partitionBy("label", "admission")
                     .parquet(os.path.join(study_dir, n)))

    dist = sweep_distributions(stored.profile_counts, labels)
    tasks.append(lambda: dist.write.mode("overwrite").partitionBy("label", "admission").parquet(
        os.path.join(study_dir, "distributions", "all")))
    for category in DRILLDOWNS:
        sub = (dist.filter(F.col("category") == category)
               .groupBy("label", "admission", "sub_category", "origin")
               .agg(F.sum("stays").cast("bigint").alias("stays")))
        folder = os.path.join(study_dir, "distributions", category.replace(" ", "_").lower())
        tasks.append(lambda d=sub, f=folder: d.write.mode("overwrite").partitionBy("label", "admission").parquet(f))

    for admission, mode in (("emergency", "2-URG"), ("any", None)):
        fc = first_coded_from_counts(stored.first_coded_counts, mode)
        folder = os.path.join(study_dir, "first_coded", "VTE", admission)
        tasks.append(lambda d=fc, f=folder: store.export_csv(d, f))

    run_concurrently(tasks)
    return read_links(stored.spark, study_dir)


def read_links(spark: SparkSession, study_dir: str) -> DataFrame:
    # Declared, since a study without stays writes no file to infer it from.
    schema = "step int, source string, target string, stays bigint, label string, admission string"
    links = spark.read.schema(schema).parquet(os.path.join(study_dir, "flow_links"))
    return links.select("label", "admission", F.col("step").cast("int").alias("step"), "source", "target",
                        F.col("stays").cast("bigint").alias("stays"))


# -- named queries --------------------------------------------------------

def extract_broad(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    return extract_study(StudyRun(spark, tables_dir, BROAD), root)


def extract_study_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole extraction of the broad study; returns the stored pathway table."""
    return extract_broad(spark, tables_dir, store.run_folder(spark, "extract"))


def store_study_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the broad study's datasets and load the published pathway table back."""
    root = store.run_folder(spark, "store")
    extract_broad(spark, tables_dir, root)
    return StoredStudy(spark, root).stays


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the first-coded distribution as CSV and read it back."""
    path = os.path.join(store.run_folder(spark, "export"), BROAD.name, "first_coded", "VTE", "emergency")
    return store.read_exported_csv(spark, store.export_csv(dq.first_coded_distribution(spark, tables_dir), path))


def generate_study_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole figures job of the broad study, run on its freshly stored datasets."""
    root = store.run_folder(spark, "figures")
    extract_broad(spark, tables_dir, root)
    return generate_outputs(StoredStudy(spark, root, BROAD), os.path.join(root, "outputs"))


def publish_departments(run: StudyRun, root: str) -> DataFrame:
    """Department distributions of every label and admission mode, emergency departments kept.

    Exported as CSV under ``root`` for all departments, for surgery and for
    internal medicine, a file for each label and admission mode. A rerun with
    the same ``root`` replaces the files.
    """
    keys = ("label", "admission")
    dist = store.published_table(sweep_distributions(dq.profile_counts(run), run.study.label_names, remove_emergency=False),
                                 os.path.join(root, "departments", "all"), keys)
    for category in DRILLDOWNS:
        store.export_csv(dist.filter(F.col("category") == category),
                         os.path.join(root, "departments", category.replace(" ", "_").lower()), keys)
    return dist


def publish_department_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the broad study's department distributions among the session's outputs."""
    return publish_departments(StudyRun(spark, tables_dir), store.session_outputs(spark, tables_dir))


def publish_first_coded(run: StudyRun, root: str) -> DataFrame:
    """Departments where the condition was first coded, with shares.

    Exported under ``root`` as a CSV for each admission mode and table; a rerun
    with the same ``root`` replaces them.
    """
    return store.published_table(dq.first_coded_tables(run, DRILLDOWNS), os.path.join(root, "first_coded"), ("admission", "table_name"))


def publish_first_coded_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish where thromboembolism was first coded among the session's outputs."""
    return publish_first_coded(StudyRun(spark, tables_dir), store.session_outputs(spark, tables_dir))


def run_studies_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract both studies from tables found by name.

    The warehouse's files are registered in a database of their own, which is
    dropped when the studies are stored; the files stay.
    """
    root, database = store.run_folder(spark, "catalog"), f"warehouse_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}/database'")
    try:
        for name in NAMED_TABLES:
            spark.catalog.createTable(f"{database}.{name}", table_path(tables_dir, name), "parquet")
        return extract_studies_from_catalog(spark, tables_dir, {name: f"{database}.{name}" for name in NAMED_TABLES}, root)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
