"""Keep a study's stored datasets current without extracting every stay again.

Each cohort stay is stored with a fingerprint of the rows it was derived from:
the stay and its patient, its retained diagnosis records, its unit passages and
what the unit dimension says of their units. A refresh finds the present cohort,
compares fingerprints, and derives only the stays whose fingerprint is new; all
others are taken from the published version. The count datasets are summed up
again from the stored stays, so every dataset equals a full extraction.

The fingerprint takes each distinct row once, so repeated rows change nothing.
It holds 128 bits and the number of rows.
"""

from __future__ import annotations

from types import SimpleNamespace
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import strip_namespace
from carepath.operators import cohort as co
from carepath.plans import distribution_queries as dq
from carepath.plans.study import StudyRun
from carepath.sources import store

STAY_TABLES = ("pathways", "stay_departments", "first_coded")
MARKS = ("mark_a", "mark_b")
PRINT = ("visit_id", *MARKS, "n_rows")


def marks(kind: str, columns: list[str]) -> list[Column]:
    """Two independent hashes of a row; a null differs from any value and from a null in another column."""
    values = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(f"{kind} {mark}"), *values).alias(mark) for mark in MARKS]


def combined(rows: DataFrame, key: str) -> DataFrame:
    """One fingerprint per ``key`` from the marks of its distinct rows, in any order."""
    return rows.distinct().groupBy(key).agg(*(F.bit_xor(m).alias(m) for m in MARKS), F.count("*").alias("n_rows"))


def stay_prints(run: StudyRun) -> DataFrame:
    """The fingerprint of every cohort stay's input rows."""
    units = run.dimension.select("cd_ufr", *marks("unit", run.dimension.columns))
    units = combined(units, "cd_ufr").select("cd_ufr", F.concat_ws(" ", *MARKS, "n_rows").alias("unit"))
    stays = co.visit_demographics(run.eligible, run.wh.patients).join(run.cohort.select("visit_id"), "visit_id", "left_semi")
    records = run.flagged_records.withColumn("cd_ufr", strip_namespace("location_cd")).join(units, "cd_ufr", "left")
    passages = run.cohort_movements.withColumn("cd_ufr", strip_namespace("concept_cd")).join(units, "cd_ufr", "left")
    kinds = {f"stay {crc32(repr(run.study).encode())}": stays, "record": records, "passage": passages}
    rows = [df.select("visit_id", *marks(kind, sorted(df.columns))) for kind, df in kinds.items()]
    return combined(rows[0].unionByName(rows[1]).unionByName(rows[2]), "visit_id")


def read_cohort_once(run: StudyRun) -> None:
    """Store the cohort's retained records, from which fingerprints and datasets are then taken."""
    kept = run.flagged_records.join(run.cohort.select("visit_id"), "visit_id", "left_semi")
    run.flagged_records = store.materialize(kept, run.work_folder, "retained")


def restricted(run: StudyRun, stays: DataFrame) -> StudyRun:
    """The same study for some of its cohort stays only."""
    part = StudyRun(run.spark, run.wh.tables_dir, run.study, warehouse=run.wh)
    part.dimension, part.flagged_records = run.dimension, run.flagged_records
    part.cohort = store.materialize(run.cohort.join(stays, "visit_id", "left_semi"), part.work_folder, "cohort")
    part.cohort_movements = run.cohort_movements.join(stays, "visit_id", "left_semi")
    return part


def write_version(run: StudyRun, root: str, prints: DataFrame, kept: dict[str, DataFrame]) -> store.StudyVersion:
    """Write and publish all datasets: the stays of ``run`` and the rows ``kept`` from an earlier version."""
    version = store.new_version(run.spark, root, run.study.name)
    derived = dict(zip(STAY_TABLES, (run.stays, run.stay_departments, run.first_coded)))
    whole = {name: version.write(df.unionByName(kept[name]) if kept else df, name) for name, df in derived.items()}
    study = SimpleNamespace(stays=whole["pathways"], stay_departments=whole["stay_departments"], first_coded=whole["first_coded"])
    version.write(dq.profile_counts(study), "profile_counts")
    version.write(dq.first_coded_counts_of(study), "first_coded_counts")
    version.write(prints, "stay_prints")
    version.publish()
    return version


def extract_tracked(run: StudyRun, root: str) -> store.StudyVersion:
    """Extract the whole study under ``root`` together with what a later refresh needs."""
    read_cohort_once(run)
    return write_version(run, root, stay_prints(run), {})


def refresh_study(run: StudyRun, root: str) -> DataFrame:
    """Bring the datasets that ``extract_tracked`` stored under ``root`` up to date with the tables of ``run``.

    Returns every stay of the earlier or updated pathway table with its
    ``change``: ``added``, ``removed``, ``changed`` or ``unchanged``. Without
    new data the published version stays as it is.
    """
    earlier = store.published_version(run.spark, root, run.study.name)
    read_cohort_once(run)
    prints, known = store.materialize(stay_prints(run), run.work_folder, "prints"), earlier.read("stay_prints")
    stale = prints.join(known, list(PRINT), "left_anti").select("visit_id")
    outdated = known.join(prints, list(PRINT), "left_anti")
    if stale.isEmpty() and outdated.isEmpty():
        return stay_changes(earlier.read("pathways"), earlier.read("pathways"))
    current = prints.join(known, list(PRINT), "left_semi").select("visit_id")
    kept = {name: earlier.read(name).join(current, "visit_id", "left_semi") for name in STAY_TABLES}
    updated = write_version(restricted(run, stale), root, prints, kept)
    return stay_changes(earlier.read("pathways"), updated.read("pathways"))


def stay_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each stay's ``change`` between two pathway tables, with its later row, or the earlier one if it was removed."""
    row = lambda df, name: df.select("visit_id", F.struct(*(c for c in after.columns if c != "visit_id")).alias(name))
    change = (F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "added")
              .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("changed"))
    return (row(before, "before").join(row(after, "after"), "visit_id", "full")
            .select("visit_id", change.alias("change"), F.coalesce("after", "before").alias("row")).select("visit_id", "change", "row.*"))
