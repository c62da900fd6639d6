"""The streamed stay flags equal the batch ones, across restarts and empty batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from carepath.plans.cohort_queries import cohort_stay_flags
from carepath.sources.tables import RAW_SCHEMAS
from carepath.streaming import cohort_refresh as cr
from conftest import data_dir


def _rows(df):
    return sorted((r.visit_id, tuple(r.labels), r.visit_cancer) for r in df.collect())


def test_stream_matches_batch_across_restart(spark):
    src_dir = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    diag = spark.read.schema(RAW_SCHEMAS["diagnoses"]).parquet(os.path.join(src_dir, "diagnoses.parquet"))
    # Records arrive in shuffled order, in four files, repeated rows included.
    parts = diag.withColumn("_b", F.abs(F.hash("encounter_num", "concept_cd", "start_date")) % 4)
    table, ckpt = os.path.join(work, "stay_flags"), os.path.join(work, "checkpoint")
    for b in range(4):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(incoming, f"part{b}"))
        q = cr.start_refresh(spark, os.path.join(incoming, "*"), table, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
        if b == 1:
            # a restart with no new file changes nothing
            before = _rows(cr.read_stay_flags(spark, table))
            q = cr.start_refresh(spark, os.path.join(incoming, "*"), table, ckpt)
            q.awaitTermination()
            assert _rows(cr.read_stay_flags(spark, table)) == before
    assert _rows(cr.read_stay_flags(spark, table)) == _rows(cohort_stay_flags(spark, src_dir))


def test_merged_table_has_one_row_per_stay_and_survives_a_replay(spark, tmp_path):
    """Two stays change over five batches, merged after every second one; the fourth is replayed."""
    table, names = str(tmp_path / "flags"), [f"f_{n}" for n in cr._flags(cr.BROAD)]
    def batch(*stays):
        rows = [(visit, *(int(n in flags) for n in names)) for visit, flags in stays]
        return spark.createDataFrame(rows, "visit_id long, " + ", ".join(f"{n} int" for n in names))
    write = cr.upsert_batch(table, merge_every=2)
    batches = [batch((1, {"f_VTE"})), batch((1, {"f_VTE", "f_PE"}), (2, {"f_VTE"}), (3, {"f_cancer"})), batch((2, {"f_VTE", "f_cancer"})),
               batch((1, {"f_VTE", "f_PE", "f_cancer"})), batch()]
    for nth, rows in enumerate(batches):
        write(rows, nth)
    expected = [(1, ("VTE", "PE"), 1), (2, ("VTE",), 1)]
    assert _rows(cr.read_stay_flags(spark, table)) == expected
    whole = lambda: spark.read.parquet(f"{table}/whole/batch_id=3").select("visit_id").collect()
    assert sorted(r[0] for r in whole()) == [1, 2]
    write(batches[3], 3)
    assert _rows(cr.read_stay_flags(spark, table)) == expected and len(whole()) == 2
