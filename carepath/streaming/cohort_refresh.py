"""Keep the cohort's stay flags current while diagnosis records stream in.

The stream of diagnosis records goes through the same retention and code-set
flags as the batch cohort. A streaming aggregation keeps, per stay, the
maximum of every flag (its state survives restarts through the checkpoint).
In update mode each micro-batch emits only the stays whose flags changed;
``foreachBatch`` upserts them into the stay-flags table.

The table is a folder of parts. Each micro-batch adds ``changed/batch_id=<n>``
with the full current flags of the stays that changed in it. After every
``MERGE_EVERY`` batches, all parts are merged into ``whole/batch_id=<n>``, which
holds one row per stay and stands for everything up to that batch; readers take
the latest whole part and what changed since. A replayed batch (after a failure
between writing and committing) rewrites its own parts from earlier ones, so
nothing is applied twice; an empty batch writes nothing. Parts that a merge has
replaced stay until the table's owner removes them.

The aggregation state holds one small row per stay with a record in any code set
or of cancer (a VTE record may still arrive for it), so on large warehouses the
RocksDB state store provider (``spark.sql.streaming.stateStore.providerClass``)
keeps it off the JVM heap; records are never dropped as late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from carepath.functions.codes import flag_col
from carepath.operators import cohort as co
from carepath.sources.tables import RAW_SCHEMAS, scan_diagnoses
from carepath.spec import BROAD, Study


MERGE_EVERY = 50


def _flags(study: Study) -> list[str]:
    return [*study.set_names, co.CANCER]


def stream_stay_flags(records: DataFrame, study: Study = BROAD) -> DataFrame:
    """Streaming per-stay flag maxima over retained records (no filter yet)."""
    flagged = co.flag_records(co.retained_records(records, study), study)
    return co.stay_flags(flagged.filter(F.greatest(*(flag_col(n) for n in _flags(study))) == 1), study)


def upsert_batch(table_path: str, study: Study = BROAD, merge_every: int = MERGE_EVERY):
    """``foreachBatch`` writer: the changed stays of one micro-batch as its own part."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.filter(F.col(flag_col(study.index_set)) == 1).select(
            "visit_id", *[F.col(flag_col(n)).cast("int").alias(flag_col(n)) for n in _flags(study)])
        if changed.isEmpty():
            return
        (changed.write.mode("overwrite")
         .parquet(os.path.join(table_path, "changed", f"batch_id={int(batch_id)}")))
        if (batch_id + 1) % merge_every == 0:
            merge_parts(batch.sparkSession, table_path, int(batch_id), study)
    return write


def _read_parts(spark: SparkSession, path: str, study: Study) -> DataFrame:
    schema = "visit_id bigint, " + "".join(f"{flag_col(n)} int, " for n in _flags(study)) + "batch_id int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)  # nothing has been written there yet


def _latest_flags(spark: SparkSession, table_path: str, study: Study, before: int | None = None) -> DataFrame:
    """One row per stay: the latest whole part (only those of batches earlier than ``before``) and what changed since."""
    whole = _read_parts(spark, os.path.join(table_path, "whole"), study)
    if before is not None:
        whole = whole.filter(F.col("batch_id") < before)
    merged = whole.agg(F.max("batch_id")).first()[0]
    parts = _read_parts(spark, os.path.join(table_path, "changed"), study)
    if merged is not None:
        parts = parts.filter(F.col("batch_id") > merged).unionByName(whole.filter(F.col("batch_id") == merged))
    if before is not None:
        parts = parts.filter(F.col("batch_id") <= before)
    flags = F.struct(*[F.col(flag_col(n)) for n in _flags(study)])
    return parts.groupBy("visit_id").agg(F.max_by(flags, F.col("batch_id")).alias("f")).select("visit_id", "f.*")


def merge_parts(spark: SparkSession, table_path: str, batch_id: int, study: Study = BROAD) -> None:
    """Merge all parts up to ``batch_id`` into a whole one with one row per stay; repeating it changes nothing."""
    (_latest_flags(spark, table_path, study, before=batch_id).write.mode("overwrite")
     .parquet(os.path.join(table_path, "whole", f"batch_id={batch_id}")))


def read_stay_flags(spark: SparkSession, table_path: str, study: Study = BROAD) -> DataFrame:
    """Current stay flags, one row per stay."""
    return co.with_stay_labels(_latest_flags(spark, table_path, study), study)


def start_refresh(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                  study: Study = BROAD, max_files_per_trigger: int | None = None,
                  available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start the streaming refresh of the stay-flags table from a folder of diagnosis files."""
    reader = spark.readStream.schema(RAW_SCHEMAS["diagnoses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = scan_diagnoses(reader.parquet(source_dir))
    agg = stream_stay_flags(records, study)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(upsert_batch(table_path, study, merge_every)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cohort_stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh over the warehouse's diagnosis records and return the stay flags.

    The records are read as a file stream, the state and table live in a
    fresh folder under the cluster's shared checkpoint folder.
    """
    from carepath.sources.store import run_folder
    root = run_folder(spark, "cohort-stream")
    # A glob makes the file source accept the table whether it is one file or a folder of parts.
    source = os.path.join(tables_dir, "diagnoses.parquet*")
    query = start_refresh(spark, source, os.path.join(root, "stay_flags"), os.path.join(root, "checkpoint"), merge_every=1)
    query.awaitTermination()
    return read_stay_flags(spark, os.path.join(root, "stay_flags"))
