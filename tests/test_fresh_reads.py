"""Queries read the tables as they are now, and fail or stay empty where they should."""

from __future__ import annotations

import os
import shutil

import pytest

from carepath.operators.distributions import department_totals
from carepath.plans import cohort_queries, dimension_queries, jobs
from carepath.sources import store


@pytest.fixture
def own_tables(small_dir, tmp_path):
    """A copy of the small tables that a test may change."""
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for name in os.listdir(small_dir):
        if os.path.isfile(os.path.join(small_dir, name)):
            shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    return folder


def replace(spark, path, change):
    new = change(spark.read.parquet(path)).toPandas()
    new.to_parquet(path, coerce_timestamps="us")
    spark.catalog.refreshByPath(path)


def test_cohort_follows_replaced_diagnoses(spark, own_tables):
    assert cohort_queries.build_cohort(spark, own_tables).count() > 0
    replace(spark, f"{own_tables}/diagnoses.parquet", lambda d: d.filter("tval_char = 'none'"))
    assert cohort_queries.build_cohort(spark, own_tables).count() == 0
    assert jobs.generate_study_outputs(spark, own_tables).count() == 0


def test_missing_column_fails_on_every_scan(spark, own_tables):
    assert dimension_queries.scan_patients(spark, own_tables).count() > 0
    replace(spark, f"{own_tables}/patients.parquet", lambda d: d.drop("sex_cd"))
    with pytest.raises(ValueError, match="sex_cd"):
        dimension_queries.scan_patients(spark, own_tables)


def test_empty_distribution_has_a_total(spark):
    empty = spark.createDataFrame([], "category string, stays bigint")
    assert [tuple(r) for r in department_totals(empty).collect()] == [("total", None, 0)]


def test_a_cluster_needs_a_shared_folder():
    assert store.is_local_master("local[8]") and store.is_local_master("local")
    assert not store.is_local_master("local-cluster[3,2,1024]") and not store.is_local_master("yarn")
