"""The audit loses no row: clean and quarantined rows together are the rows given."""

from __future__ import annotations

from collections import Counter

from carepath.operators import audit
from carepath.plans import warehouse_queries
from carepath.plans.study import StudyRun


def test_clean_and_quarantined_rows_are_the_input(spark, odd_dir, tmp_path):
    run = StudyRun(spark, odd_dir)
    counts = {(r["table_name"], r["problem"]): r["records"] for r in warehouse_queries.audit_extract(run, str(tmp_path)).collect()}
    for table in ("visits", "movements", "diagnoses", "procedures"):
        clean = spark.read.parquet(str(tmp_path / "clean" / f"{table}.parquet"))
        broken = spark.read.parquet(str(tmp_path / "quarantine" / f"{table}.parquet"))
        given = run.wh.raw(table)
        key = lambda df: Counter(map(repr, df.select(*given.columns).collect()))
        assert key(clean) + key(broken) == key(given)
        assert broken.count() == counts[table, "any"] > 0 and max(key(clean).values()) == 1
        listed = Counter(p for r in broken.select("problems").collect() for p in r["problems"])
        assert {p: n for (t, p), n in counts.items() if t == table and p != "any" and n} == dict(listed)


def test_many_copies_come_apart_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(audit, "CHUNK", 7)
    rows = spark.createDataFrame([("a", 1), ("b", 7), ("c", 8), ("d", 50), ("e", 0)], "x string, n long")
    assert Counter(r["x"] for r in audit.repeat(rows, rows["n"]).collect()) == {"a": 1, "b": 7, "c": 8, "d": 50}
