"""Controls for cases: every group gives what it can, evenly, whatever the order of rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from carepath.operators import matching
from carepath.plans import followup_queries
from carepath.plans.study import StudyRun

SCHEMA = "visit_id long, gender string, age int"


def check_groups(found, case_groups: dict, control_groups: dict) -> None:
    cases, controls = Counter(case_groups.values()), Counter(control_groups.values())
    assert len({r["control_visit_id"] for r in found}) == len(found)
    given, per_case = Counter(), Counter(r["case_visit_id"] for r in found)
    for r in found:
        group = tuple(r)[2:]
        assert case_groups[r["case_visit_id"]] == control_groups[r["control_visit_id"]] == group
        given[group] += 1
    for group, n in cases.items():
        held = [per_case[v] for v, g in case_groups.items() if g == group]
        assert given[group] == min(controls[group], 2 * n) and max(held) <= 2 and not (2 in held and 0 in held)


def test_groups_give_all_they_can(spark):
    """Made-up stays; one group is much larger than all others, and nulls form groups of their own."""
    rng = random.Random(4)
    group = lambda: rng.choice([("M", 50)] * 5 + [(None, 50), ("M", None), (None, None), ("W", 50), (" M", 50), ("W", rng.randint(20, 30))])
    cases, controls = {i: group() for i in range(700)}, {i: group() for i in range(1000, 2100)}
    rows = lambda groups: [(i, *g) for i, g in groups.items()]
    match = lambda a, b: matching.match_controls(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA), ("gender", "age")).collect()
    found = match(rows(cases), rows(controls))
    check_groups(found, cases, controls)
    assert set(found) == set(match(rows(cases)[::-1], rng.sample(rows(controls), len(controls))))
    assert match([], rows(controls)) == match(rows(cases), []) == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_controls_have_no_affected_stay(spark, request, folder):
    tables = request.getfixturevalue(folder)
    run = StudyRun(spark, tables)
    patient = {r["visit_id"]: r["patient_id"] for r in run.visits.collect()}
    affected = {patient.get(r["visit_id"]) for r in run.all_stay_flags.select("visit_id").collect()}
    sex = {r["patient_id"]: r["gender"] for r in run.wh.patients.collect()}
    cohort = {r["visit_id"] for r in run.cohort.select("visit_id").collect()}
    groups = {r["visit_id"]: (sex.get(r["patient_id"]), r["mode_entree"], int(r["age"])) for r in run.eligible.filter("type_visite = 'I'").collect()}
    check_groups(followup_queries.matched_controls(spark, tables).collect(), {v: g for v, g in groups.items() if v in cohort},
                 {v: g for v, g in groups.items() if patient[v] not in affected})
