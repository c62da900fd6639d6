"""Catalog tables as input, and the tables that the figures job publishes."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from carepath.plans import distribution_queries as dq
from carepath.plans import jobs, pathway_queries
from carepath.sources import store

NAMED = ("patients", "visits", "movements", "diagnoses", "concepts")


@pytest.fixture
def catalog(spark, small_dir, tmp_path):
    """The small tables registered by name in a database of their own."""
    spark.sql(f"CREATE DATABASE published_test LOCATION '{tmp_path}/database'")
    for name in NAMED:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.saveAsTable(f"published_test.{name}")
    yield {name: f"published_test.{name}" for name in NAMED}
    spark.sql("DROP DATABASE published_test CASCADE")


def test_catalog_tables_give_the_folder_result(spark, small_dir, catalog, tmp_path):
    found = jobs.extract_studies_from_catalog(spark, small_dir, catalog, str(tmp_path / "studies"))
    broad = found.filter("study = 'broad'").drop("study")
    expected = jobs.extract_study_datasets(spark, small_dir)
    assert expected.count() > 0
    assert sorted(map(repr, broad.collect())) == sorted(map(repr, expected.collect()))
    narrow = found.filter("study = 'narrow'").select("visit_id")
    assert narrow.count() > 0 and narrow.join(broad, "visit_id", "left_anti").count() == 0

    none = spark.table("published_test.diagnoses").limit(0).toPandas()
    spark.createDataFrame(none, spark.table("published_test.diagnoses").schema).write.mode("overwrite").insertInto(
        "published_test.diagnoses", overwrite=True)
    assert jobs.extract_studies_from_catalog(spark, small_dir, catalog, str(tmp_path / "studies")).count() == 0


def test_missing_column_fails_before_anything_is_written(spark, small_dir, catalog, tmp_path):
    spark.table("published_test.concepts").drop("name_char").write.saveAsTable("published_test.short_concepts")
    root = str(tmp_path / "studies")
    with pytest.raises(ValueError, match="name_char"):
        jobs.extract_studies_from_catalog(spark, small_dir, catalog | {"concepts": "published_test.short_concepts"}, root)
    with pytest.raises(ValueError, match="no such table"):
        jobs.extract_studies_from_catalog(spark, small_dir, catalog | {"visits": "published_test.absent"}, root)
    assert not os.path.exists(root)


def test_first_coded_tables_by_hand(spark):
    rows = [(1, "SURGERY", "ENT", "I", "2-URG"), (2, "SURGERY", None, "I", None), (3, " PNEUMOLOGY", None, "I", "2-URG"),
            (4, "PEDIATRICS", None, "I", "2-URG"), (5, "SURGERY", "ENT", "J", "2-URG"), (6, "NOT SPECIFIED", None, "I", "8-DOM")]
    first_coded = spark.createDataFrame(rows, "visit_id long, category string, sub_category string, type_visite string, mode_entree string")
    found = dq.first_coded_tables(SimpleNamespace(first_coded=first_coded), jobs.DRILLDOWNS).collect()
    assert {tuple(r) for r in found} == {
        ("emergency", "general", "SURGERY", "ENT", 1, 0.5), ("emergency", "general", "PULMONOLOGY", None, 1, 0.5),
        ("emergency", "SURGERY", "SURGERY", "ENT", 1, 1.0),
        ("any", "general", "SURGERY", "ENT", 1, 0.25), ("any", "general", "SURGERY", None, 1, 0.25),
        ("any", "general", "PULMONOLOGY", None, 1, 0.25), ("any", "general", "NOT SPECIFIED", None, 1, 0.25),
        ("any", "SURGERY", "SURGERY", "ENT", 1, 0.5), ("any", "SURGERY", "SURGERY", None, 1, 0.5)}
    assert len(found) == 9


def test_department_tables_keep_emergency_and_export_csv(spark, small_dir):
    found = jobs.publish_department_tables(spark, small_dir)
    assert found.filter("category = 'EMERGENCY'").count() > 0
    keys = ["label", "category", "sub_category", "origin"]
    stays = {admission: {tuple(r[k] for k in keys): r["stays"] for r in found.filter(found.admission == admission).collect()}
             for admission in ("emergency", "any")}
    assert stays["emergency"] and all(n <= stays["any"][key] for key, n in stays["emergency"].items())


def test_exports_have_one_file_for_each_key(spark, tmp_path):
    table = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "part string, n int")
    path = store.export_csv(table, str(tmp_path / "csv"), ["part"])
    for part, rows in (("a", 2), ("b", 1)):
        files = [f for f in os.listdir(f"{path}/part={part}") if f.endswith(".csv")]
        assert len(files) == 1 and store.read_exported_csv(spark, f"{path}/part={part}").count() == rows


def test_any_admission_nodes_hold_every_link_end(spark, small_dir):
    nodes = {(r["step"], r["label"]) for r in pathway_queries.flow_nodes_any_admission(spark, small_dir).collect()}
    links = pathway_queries.pathway_flows_any_admission(spark, small_dir).collect()
    assert links and all({(r["step"], r["source"]), (r["step"] + 1, r["target"])} <= nodes for r in links)
