"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "visits", "movements", "diagnoses", "procedures", "concepts", "unit_directory",
          "department_category", "unit_overrides")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got == want:
        return None
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    lacking = list((w - g).elements())[:limit]
    return (f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
            f"  unexpected: {extra}\n  missing: {lacking}")
