"""Stored datasets and CSV exports read back unchanged; reruns replace them."""

from __future__ import annotations

import os
import tempfile

from carepath.sources import store


def test_readers_take_the_version_published_last(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([(1, ["A", None], None), (2, [], "x")], "id bigint, steps array<string>, s string")
    read = lambda: store.published_version(spark, root, "study").read("pathways")

    first = store.new_version(spark, root, "study")
    first.write(df, "pathways")
    first.publish()
    assert read().schema == df.schema and read().count() == 2

    rerun = store.new_version(spark, root, "study")
    rerun.write(df.filter("id = 2"), "pathways")
    assert read().count() == 2  # the rerun stopped here: nothing has changed
    rerun.publish()
    assert [tuple(r) for r in read().collect()] == [(2, [], "x")]


def test_csv_keeps_spaces_and_nulls(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    df = spark.createDataFrame([(" PNEUMOLOGY", None, 12), ("SURGERY", "ENT", 3)],
                               "category string, sub_category string, stays bigint")
    store.export_csv(df, path)
    store.export_csv(df, path)
    back = sorted(tuple(r) for r in store.read_exported_csv(spark, path).collect())
    assert back == [(" PNEUMOLOGY", None, "12"), ("SURGERY", "ENT", "3")]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
