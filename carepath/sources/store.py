"""Study dataset storage and CSV export.

A study's datasets are Parquet tables under ``<root>/<study>/<version>``. A run
writes all of them to a new version and then publishes it by one small append
to ``<root>/<study>/published``. Readers take the version published last, so a
rerun replaces the datasets as a whole, and one that fails halfway changes
nothing. Earlier versions stay until their owner removes them. CSV exports keep
row labels as ordinary columns and write nulls as empty fields.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STUDY_DATASETS = ("pathways", "profile_counts", "first_coded_counts")


class StudyVersion:
    """One complete set of a study's datasets."""

    def __init__(self, spark: SparkSession, root: str, study: str, version: str):
        self.spark = spark
        self.study_dir = os.path.join(root, study)
        self.version = version

    def write(self, df: DataFrame, dataset: str) -> DataFrame:
        """Write one dataset and return it as stored."""
        df.write.parquet(os.path.join(self.study_dir, self.version, dataset))
        return self.read(dataset)

    def read(self, dataset: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.study_dir, self.version, dataset))

    def publish(self) -> None:
        """Make this the version that readers take."""
        row = self.spark.range(1).select(F.lit(time.time_ns()).alias("published_at"), F.lit(self.version).alias("version"))
        row.write.mode("append").parquet(os.path.join(self.study_dir, "published"))


def new_version(spark: SparkSession, root: str, study: str) -> StudyVersion:
    return StudyVersion(spark, root, study, f"version-{uuid.uuid4().hex[:12]}")


def published_version(spark: SparkSession, root: str, study: str) -> StudyVersion:
    """The version published last."""
    published = spark.read.parquet(os.path.join(root, study, "published"))
    return StudyVersion(spark, root, study, published.agg(F.max_by("version", "published_at")).first()[0])


def export_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> str:
    """Write ``df`` as one CSV file with a header, replacing an earlier export.

    With ``by`` there is one file, in its own folder, for each combination of
    those columns' values.

    The result of a report or distribution is small (one row per label,
    section or department), so it is written as a single part file that
    external tools can open directly. Leading and trailing spaces are kept.
    """
    (df.coalesce(1).write.mode("overwrite").partitionBy(*by)
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "")
     .csv(path))
    return path


def published_table(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a small result once, export it as CSV to ``path``, replacing an earlier export, and return it."""
    stored = materialize(df, run_folder(df.sparkSession, "published"), "table")
    export_csv(stored, path, by)
    return stored


def session_outputs(spark: SparkSession, tables_dir: str) -> str:
    """Where this session exports the tables of one warehouse; each rerun replaces them."""
    return os.path.join(shared_folder(spark), "carepath-outputs", f"{os.path.basename(tables_dir.rstrip('/'))}-{crc32(tables_dir.encode()):08x}")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text columns (empty fields become null)."""
    return (spark.read.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("inferSchema", "false")
            .csv(path))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) for outputs and checkpoints.

    Read from the session. Only a local session may leave it unset: a fresh
    local folder then becomes the checkpoint folder. On a cluster a local
    folder would scatter the files over the machines, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not is_local_master(sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="carepath-"))
    return sc.getCheckpointDir()


def is_local_master(master: str) -> bool:
    """True when driver and executors are one process on one machine."""
    return master == "local" or master.startswith("local[")


_run_folders: list[str] = []  # those named in this process


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    _run_folders.append(os.path.join(shared_folder(spark), "carepath-runs", f"{purpose}-{uuid.uuid4().hex[:12]}"))
    return _run_folders[-1]


@contextmanager
def temporary_run_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the run folders that are made inside the block when it ends."""
    held = len(_run_folders)
    try:
        yield
    finally:
        for folder in _run_folders[held:]:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _run_folders[held:]


def materialize(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder/name`` and read it back.

    This cuts the lineage of an intermediate used several times (the plan
    that reads it is a plain scan), and the read-back table carries real
    size statistics for join planning. ``folder`` is a fresh run folder under
    the cluster's shared folder, so the table survives executor loss.
    """
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
