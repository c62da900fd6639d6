"""Hand-worked pathway cases: anchoring, skipping, pooling, closing, truncation, short stays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepath.operators import pathways as pw

ED = "EMERGENCY"

# (steps in, anchored, final activity, exit mode, length of stay, threshold) -> steps out
CASES = [
    ([ED, "SURGERY"], True, None, "1-DOMI", 5.0, None, [ED, "SURGERY", "HOME"]),
    ([ED], True, None, "1-DOMI", 5.0, None, [ED, "HOME", None]),
    ([ED, ED], True, None, "1-DOMI", 5.0, None, [ED, "HOME", None]),
    ([ED, ED, "SURGERY"], True, None, "1-DOMI", 5.0, None, [ED, "SURGERY", "OTHER DEPARTMENT"]),
    ([ED, ED, ED], True, None, "1-DOMI", 5.0, None, [ED, ED, "OTHER DEPARTMENT"]),
    (["SURGERY"], True, None, "6-DC", 5.0, None, [ED, "DEATH", None]),
    ([None], True, None, "1-DOMI", 5.0, None, [ED, "HOME", None]),
    ([None], False, None, "1-DOMI", 5.0, None, ["OTHER", None, None]),
    ([None, "SURGERY"], False, None, "1-DOMI", 5.0, None, ["OTHER", "SURGERY", "HOME"]),
    (["SURGERY", None], False, None, "1-DOMI", 5.0, None, ["SURGERY", "HOME", None]),
    (["SURGERY", "NOT SPECIFIED"], False, None, "1-DOMI", 5.0, None, ["SURGERY", "NOT SPECIFIED", "HOME"]),
    (["NEPHROLOGY", "NEPHROLOGY"], False, None, "1-DOMI", 5.0, None, ["NEPHROLOGY", "OTHER", "HOME"]),
    ([ED, "REHABILITATION"], True, "SSR", "6-DC", 5.0, None, [ED, "REHABILITATION", "REHABILITATION"]),
    ([ED, " PNEUMOLOGY"], True, None, None, 5.0, None, [ED, "PULMONOLOGY", "OTHER DISCHARGE"]),
    ([ED], True, None, "6-DC", 2.0, 2.0, [ED, "HOSPIT -48H", None]),
    ([ED, "SURGERY"], True, None, "1-DOMI", None, 2.0, [ED, "SURGERY", "HOME"]),
]


@pytest.mark.parametrize("steps, anchored, activity, exit_mode, los, threshold, expected", CASES)
def test_flow_path(spark, steps, anchored, activity, exit_mode, los, threshold, expected):
    df = spark.createDataFrame(
        [(1, steps, activity, exit_mode, los)],
        "visit_id bigint, steps array<string>, final_activity string, mode_sortie string, length_of_stay double")
    out = pw.flow_paths(df, anchored=anchored, short_stay_days=threshold).collect()[0]["path"]
    assert list(out) == expected


def test_flow_links_skip_null_pairs_and_count_stays(spark):
    df = spark.createDataFrame(
        [(1, ["A", "B", None]), (2, ["A", "B", "C"]), (3, ["A", None, None]), (4, ["A", "B", "C"])],
        "visit_id bigint, path array<string>")
    links = {(r.step, r.source, r.target): r.stays for r in pw.flow_links(df).collect()}
    assert links == {(1, "A", "B"): 3, (2, "B", "C"): 2}
    nodes = [(r.node_id, r.step, r.label) for r in pw.flow_nodes(df).orderBy("node_id").collect()]
    assert nodes == [(0, 1, "A"), (1, 2, "B"), (2, 3, "C")]


def test_close_keeps_length_and_fills_gaps(spark):
    df = spark.createDataFrame([(["X", None, "Y", None, None],)], "steps array<string>")
    out = df.select(pw.close_pathways(F.col("steps"), F.lit("HOME")).alias("p")).collect()[0]["p"]
    assert list(out) == ["X", "OTHER", "Y", "HOME"]


def test_final_status_precedence(spark):
    rows = [("PSY", "6-DC"), ("SSR", "6-DC"), ("MCO", "1-DOMI"), ("MCO", "6-DC"), (None, None), ("SSR", "1-DOMI")]
    df = spark.createDataFrame(rows, "final_activity string, mode_sortie string")
    got = [r[0] for r in df.select(pw.final_status()).collect()]
    assert got == ["PSY", "SSR", "HOME", "DEATH", "OTHER DISCHARGE", "SSR"]


def test_steps_order_nulls_first_and_final_activity(spark):
    import datetime as dt
    t = dt.datetime
    rows = [(1, 10, t(2019, 1, 2), "B", "MCO"), (1, 11, None, "A", "SSR"), (1, 12, t(2019, 1, 1), None, "PSY"),
            (1, 13, t(2019, 1, 2), "C", "MCO2")]
    df = spark.createDataFrame(rows, "visit_id bigint, visit_detail_id bigint, visit_detail_start_date timestamp_ntz, "
                                     "category string, activity string")
    r = pw.stay_steps_and_final_activity(df).collect()[0]
    assert list(r["steps"]) == ["A", None, "B", "C"]
    # latest date wins, ties by the larger passage id; a null date never wins over a date
    assert r["final_activity"] == "MCO2"
