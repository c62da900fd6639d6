"""Refreshed datasets equal a full extraction after rows were added, changed, withdrawn or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from carepath.plans import jobs, refresh
from carepath.plans.study import StudyRun
from carepath.sources import store
from carepath.sources.tables import Warehouse
from carepath.spec import BROAD


@pytest.fixture(scope="module")
def root(spark, small_dir) -> str:
    """Datasets of an earlier warehouse: some rows missing, some other, some withdrawn since."""
    earlier = Warehouse(spark, small_dir)
    visits, records, passages, directory = map(earlier.raw, ("visits", "diagnoses", "movements", "unit_directory"))
    withdrawn = visits.filter("encounter_num % 9 = 0").select(
        "encounter_num", F.lit("CLAIMS").alias("sourcesystem_cd"), F.lit("DP").alias("tval_char"), F.lit("CIM10:I269").alias("concept_cd"),
        "start_date", F.lit(None).cast("string").alias("location_cd"))
    earlier.replace("visits", visits.filter("encounter_num % 7 > 0").withColumn("mode_sortie", F.when(F.col("encounter_num") % 5 > 0, F.col("mode_sortie"))))
    earlier.replace("diagnoses", records.filter("encounter_num % 11 > 0").unionByName(withdrawn))
    earlier.replace("movements", passages.filter("instance_num % 13 > 0"))
    earlier.replace("unit_directory", directory.withColumn("cd_champ_pmsi", F.when(F.col("cd_uf").endswith("7"), "PSY").otherwise(F.col("cd_champ_pmsi"))))
    folder = store.run_folder(spark, "refresh-test")
    refresh.extract_tracked(StudyRun(spark, small_dir, warehouse=earlier), folder)
    return folder


def test_refresh_equals_a_full_extraction(spark, small_dir, root):
    before = store.published_version(spark, root, BROAD.name).read("pathways")
    changes = refresh.refresh_study(StudyRun(spark, small_dir), root)
    full = store.run_folder(spark, "full-test")
    jobs.extract_broad(spark, small_dir, full)
    refreshed, extracted = (store.published_version(spark, r, BROAD.name) for r in (root, full))
    for name in store.STUDY_DATASETS:
        assertDataFrameEqual(refreshed.read(name), extracted.read(name))
    assertDataFrameEqual(changes.filter("change <> 'removed'").drop("change"), extracted.read("pathways"))
    old, new = ({r["visit_id"]: r for r in df.collect()} for df in (before, extracted.read("pathways")))
    expected = {v: "removed" if v not in new else "added" if v not in old else "unchanged" if old[v] == new[v] else "changed" for v in {*old, *new}}
    assert {r["visit_id"]: r["change"] for r in changes.collect()} == expected and len(set(expected.values())) == 4


def test_repeated_rows_change_nothing(spark, small_dir, root):
    repeated = Warehouse(spark, small_dir)
    for name in ("diagnoses", "movements"):
        repeated.replace(name, repeated.raw(name).unionByName(repeated.raw(name)))
    refresh.refresh_study(StudyRun(spark, small_dir), root)
    version = store.published_version(spark, root, BROAD.name).version
    changes = refresh.refresh_study(StudyRun(spark, small_dir, warehouse=repeated), root)
    assert {r[0] for r in changes.select("change").distinct().collect()} == {"unchanged"}
    assert store.published_version(spark, root, BROAD.name).version == version


def test_only_stays_with_other_rows_are_derived(spark, small_dir):
    """A changed exit mode makes its stay stale, and no other."""
    run, other = StudyRun(spark, small_dir), Warehouse(spark, small_dir)
    visit = run.cohort.agg(F.min("visit_id")).first()[0]
    visits = other.raw("visits")
    other.replace("visits", visits.withColumn("mode_sortie", F.when(F.col("encounter_num") == visit, "another").otherwise(F.col("mode_sortie"))))
    prints = [refresh.stay_prints(r) for r in (run, StudyRun(spark, small_dir, warehouse=other))]
    assert [r["visit_id"] for r in prints[0].exceptAll(prints[1]).collect()] == [visit]
