"""Next stays, survival curves, shared pathways and reach, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carepath.functions.times import DAY_MICROS, micros
from carepath.operators import followup
from carepath.plans import insight_queries

HOUR = DAY_MICROS // 24
STAYS = "visit_id long, patient_id long, start long, end long"


def test_next_stay_equals_brute_force(spark):
    """Patient 0 stands for one that very many stays share; hours make ties of starts and ends common."""
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 0, rng.randint(1, 40)]), start := rng.randrange(0, 400) * 6 * HOUR, rng.choice([None, start, start, start + rng.randrange(1, 90) * 6 * HOUR]))
            for i in range(900)] + [(900, 0, None, None), (901, 99, 5, 5)]
    stays = spark.createDataFrame(rows, STAYS)
    found = {r["visit_id"]: (r["next_start"], r["next_visit_id"]) for r in followup.next_stays(stays, stays.drop("end")).collect()}
    assert len(found) == len(rows)
    for visit, patient, start, end in rows:
        later = [(s, v) for v, p, s, _ in rows if p == patient and v != visit and None not in (s, end) and s > start and s >= end]
        assert found[visit] == min(later, default=(None, None))


def test_next_stay_of_nobody(spark):
    none = spark.createDataFrame([], STAYS)
    assert followup.next_stays(none, none.drop("end")).count() == 0


def test_end_of_a_stay(spark):
    noon = dt.datetime(2019, 3, 31, 12)
    lengths = {0.0: 0, 0.5: DAY_MICROS // 2, 2.0: 2 * DAY_MICROS, None: None, -1.0: None, float("nan"): None, float("inf"): None}
    rows = spark.createDataFrame([(noon, n) for n in lengths], "visit_start_date timestamp_ntz, length_of_stay double")
    start = (noon - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert [r[0] for r in rows.select(followup.end_micros()).collect()] == [None if n is None else start + n for n in lengths.values()]


def test_clock_time_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2019, 3, 31, 2, 30, 1, 5), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert [r[0] for r in rows.select(micros(F.col("t"))).collect()] == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_survival_by_hand(spark):
    # Five stays: events on days 2 and 4, one stay followed for 3 days only, the last one's event ends the curve.
    times = spark.createDataFrame([("a", 2, 1), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1), ("a", 9, 1), ("b", 1, 0)], "label string, day int, event int")
    found = [tuple(r) for r in followup.survival_curves(times).orderBy("day").collect()]
    assert found == [("a", 2, 5, 1, pytest.approx(0.8)), ("a", 4, 2, 1, pytest.approx(0.4)), ("a", 9, 1, 1, 0.0)]


@pytest.mark.parametrize("least", [2, 6, 1000])
def test_frequent_sequences_equal_brute_force(spark, least):
    rng = random.Random(3)
    paths = [[rng.choice(["A", "A", "B", " C", "D"]) for _ in range(rng.randint(0, 6))] for _ in range(40)] + [list("ABABABABABAB")] * 2
    counts = Counter(s for p in paths for s in {tuple(p[k] for k in places) for n in range(1, len(p) + 1) for places in combinations(range(len(p)), n)})
    found = insight_queries.frequent_sequences(spark.createDataFrame([(p,) for p in paths], "steps array<string>"), least).collect()
    assert {tuple(r["sequence"]): r["stays"] for r in found} == {s: n for s, n in counts.items() if n >= least}
    assert len(found) == len({tuple(r["sequence"]) for r in found})


def test_reach_of_periods_is_near_the_exact_count(spark):
    rng = random.Random(9)
    month = lambda m: dt.date(2018 + m // 12, m % 12 + 1, 1)
    rows = [(c, month(m), rng.randrange(9000), rng.randrange(30000)) for c, m in ((rng.choice("xy"), rng.randrange(6)) for _ in range(20000))] + [("z", month(2), 1, 1)] * 3
    records = spark.createDataFrame(rows, "category string, month date, patient long, visit long")
    sketch = lambda c: F.hll_sketch_agg(c, insight_queries.SKETCH_BITS)
    months = records.groupBy("category", "month").agg(sketch("patient").alias("patients"), sketch("visit").alias("stays"))
    exact = defaultdict(lambda: (set(), set()))
    for c, m, patient, visit in rows:
        for first, last in ((month(a), month(b)) for a in range(6) for b in range(a, 6)):
            if first <= m <= last:
                exact[c, first, last][0].add(patient)
                exact[c, first, last][1].add(visit)
    found = insight_queries.reach_of_periods(months, F.lit(month(0)), F.lit(month(5))).collect()
    assert {tuple(r)[:3] for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        patients, visits = exact[tuple(r)[:3]]
        assert r["approx_patients"] == pytest.approx(len(patients), rel=0.1) and r["approx_stays"] == pytest.approx(len(visits), rel=0.1)


def test_transfer_times_equal_sorted_durations(spark, small_dir):
    steps = defaultdict(list)
    from carepath.plans.pathway_queries import rank_steps
    from carepath.plans.study import StudyRun
    run = StudyRun(spark, small_dir)
    inpatients = {r[0] for r in run.eligible.filter("type_visite = 'I'").select("visit_id").collect()}
    starts = {(r["visit_id"], r["visit_detail_id"]): r["visit_detail_start_date"] for r in run.located_movements.collect()}
    for r in rank_steps(spark, small_dir).collect():
        if r["visit_id"] in inpatients and r["visit_detail_id"] is not None:
            steps[r["visit_id"]].append((r["step"], r["category"], starts[r["visit_id"], r["visit_detail_id"]]))
    hours = defaultdict(list)
    for held in steps.values():
        held.sort(key=lambda s: s[0])
        for (_, a, t), (_, b, u) in zip(held, held[1:]):
            if None not in (a, b, t, u):
                hours[a, b].append((u - t) / dt.timedelta(hours=1))
    found = insight_queries.transfer_times(spark, small_dir).collect()
    assert found and {(r["source"], r["target"]): r["transfers"] for r in found} == {k: len(v) for k, v in hours.items()}
    for r in found:
        held = sorted(hours[r["source"], r["target"]])
        for value, p in ((r["median_hours"], 0.5), (r["p90_hours"], 0.9)):
            low, high = int((p - 0.01) * (len(held) - 1)), -int(-(p + 0.01) * (len(held) - 1) // 1)
            assert held[low] - 1e-9 <= value <= held[min(high, len(held) - 1)] + 1e-9
