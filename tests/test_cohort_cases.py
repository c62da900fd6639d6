"""Hand-worked cohort, attribution and step cases on a tiny warehouse built by the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from carepath.operators import pathways
from carepath.plans import attribution_queries, report_queries
from carepath.plans.study import StudyRun
from carepath.sources.tables import RAW_SCHEMAS

T = dt.datetime
D0 = T(2019, 1, 1)


def day(n: int) -> dt.datetime:
    return D0 + dt.timedelta(days=n)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    # A made-up warehouse for the test: invented units, patients, stays and codes.
    folder = str(tmp_path_factory.mktemp("mini-warehouse"))
    d = dt.date(2000, 1, 1)
    _write(spark, folder, "unit_directory", [
        ("010015", "020015", d, None, d, None, "URGENCES", "MCO"),
        ("010020", "020020", d, None, d, None, "CHIRURGIE", "MCO"),
        ("010030", "020030", d, None, d, None, "MEDECINE", "MCO"),
        ("010040", "020040", d, None, d, None, "CARDIO", "MCO"),
    ])
    _write(spark, folder, "department_category", [
        ("URGENCES", "1 000", "EMERGENCY", None), ("CHIRURGIE", None, "SURGERY", "GENERAL"),
        ("MEDECINE", "12", "INTERNAL MEDICINE", "GENERAL"), ("CARDIO", "3", "CARDIOVASCULAR", None),
    ])
    _write(spark, folder, "unit_overrides", [("099999 : NOWHERE (UF)", "99999", "OTHER", None, "2-URG", "I", 1, 0.1)])
    _write(spark, folder, "concepts", [("UFR:010015", "010015 : URGENCES (UF)")])
    _write(spark, folder, "patients", [(1, "M", "N")])
    visits = []
    for v in range(1, 11):
        start, age = D0, 50.0
        if v == 1:
            age = 18.0
        if v == 2:
            start = T(2020, 1, 1)
        visits.append((v, 1, "EHR", "I", "2-URG", "1-DOMI", 3.0, start, age))
    _write(spark, folder, "visits", visits)
    ed, sur = "UFR:010015", "UFR:010020"
    _write(spark, folder, "diagnoses", [
        (1, "EHR", "DP", "CIM10:I260", day(1), ed),
        (2, "EHR", "DP", "CIM10:I260", day(1), ed),
        (3, "EHR", "DP", "CIM10:I2699", day(1), ed),
        (4, "EHR", "DP", "CIM10:I260", day(1), sur), (4, "EHR", "DAS", "CIM10:D12", day(1), sur),
        (5, "EHR", "DP", "CIM10:I260", day(1), sur), (5, "EHR", "DAS", "CIM10:D37", day(1), sur),
        (6, "EHR", "DP", "CIM10:I801", day(1), ed), (6, "EHR", "DR", "CIM10:I260", day(2), sur),
        (7, "EHR", "DP", "CIM10:J18", day(1), ed), (7, "EHR", "DR", "CIM10:I260", day(2), ed),
        (8, "EHR", "DP", "CIM10:I260", day(5), ed), (8, "EHR", "DR", "CIM10:I260", day(3), sur),
        (9, "EHR", "DP", "CIM10:I260", day(1), None),
        (10, "EHR", "DP", "CIM10:I260", day(1), sur),
    ])
    _write(spark, folder, "movements", [
        (81, 8, day(1), ed), (82, 8, day(2), sur),
        (101, 10, day(1), "UFR:010030"), (102, 10, day(2), "UFR:010040"), (103, 10, day(3), "UFR:010030"),
    ])
    run = StudyRun(spark, folder)
    return {"folder": folder, "stays": {r.visit_id: r for r in run.stays.collect()},
            "first": {r.visit_id: r for r in run.first_coded.collect()}}


def test_eligibility_and_codes(mini):
    stays = mini["stays"]
    assert 1 not in stays          # age exactly 18
    assert 2 not in stays          # starts at the period end
    assert 3 not in stays          # I2699 is not a listed code
    assert stays[4].visit_cancer == 0   # D12 is not cancer
    assert stays[5].visit_cancer == 1   # D37 is


def test_precedence_is_per_scope(mini):
    s = mini["stays"][6]
    assert list(s.labels_any) == ["VTE", "PE"]
    assert "DVT_lower_limb" in s.labels_emergency and "PE" not in s.labels_emergency
    assert list(s.labels_emergency_first) == list(s.labels_emergency)


def test_emergency_first_needs_the_first_record(mini):
    s = mini["stays"][7]
    assert "PE" in s.labels_emergency
    assert list(s.labels_emergency_first) == []


def test_first_coded_by_department_entry(mini):
    assert mini["first"][8].category == "EMERGENCY"


def test_unlocated_record_is_not_specified(mini):
    assert (mini["first"][9].category, mini["first"][9].sub_category) == ("NOT SPECIFIED", "NOT SPECIFIED")


def test_return_to_a_unit_disappears(mini):
    assert list(mini["stays"][10].steps) == ["INTERNAL MEDICINE", "CARDIOVASCULAR"]
    assert list(mini["stays"][4].steps) == [None]


LOWER_LIMB = ["VTE", "DVT", "DVT_without_superficial", "DVT_lower_limb", "DVT_lower_limb_without_superficial"]


def values(rows, *columns):
    return sorted((tuple(r[c] for c in columns) for r in rows.collect()), key=repr)


def test_sets_coded_in_emergency(spark, mini):
    found = attribution_queries.flag_emergency_coded(spark, mini["folder"]).filter("visit_id BETWEEN 6 AND 9")
    assert values(found, "visit_id", "cim10", "category", "emergency_sets") == [
        (6, "I260", "SURGERY", []), (6, "I801", "EMERGENCY", LOWER_LIMB),
        (7, "I260", "EMERGENCY", ["VTE", "PE"]), (7, "J18", "EMERGENCY", []),
        (8, "I260", "EMERGENCY", ["VTE", "PE"]), (8, "I260", "SURGERY", []), (9, "I260", None, [])]


def test_every_record_tells_of_the_first_one(spark, mini):
    found = attribution_queries.first_record_flags(spark, mini["folder"]).filter("visit_id BETWEEN 6 AND 8")
    assert values(found, "visit_id", "cim10", "first_emergency_sets") == [
        (6, "I260", LOWER_LIMB), (6, "I801", LOWER_LIMB), (7, "I260", []), (7, "J18", []), (8, "I260", []), (8, "I260", [])]


def test_passages_carry_the_emergency_labels(spark, mini):
    found = attribution_queries.attach_emergency_flags(spark, mini["folder"]).filter("visit_id IN (6, 8, 10)")
    assert values(found, "visit_id", "visit_detail_id", "category", "labels_emergency", "labels_emergency_first") == [
        (10, 101, "INTERNAL MEDICINE", [], []), (10, 102, "CARDIOVASCULAR", [], []), (6, None, None, LOWER_LIMB, LOWER_LIMB),
        (8, 81, "EMERGENCY", ["VTE", "PE"], []), (8, 82, "SURGERY", ["VTE", "PE"], [])]


def test_detailed_emergency_report(spark, mini):
    cells = {(r["item"], r["column"]): r["cell"] for r in report_queries.report_emergency_detailed(spark, mini["folder"]).collect()}
    totals = {column: cell for (item, column), cell in cells.items() if item == "Total"}
    assert totals == {"VTE": "3", "PE (+/- DVT)": "2", "DVT": "1", "DVT without superficial": "1", "Lower limb DVT": "1",
                      "Lower limb DVT without superficial": "1", "DVT cerebral": "0", "DVT portal vein": "0",
                      "DVT non specific location": "0"}
    assert cells["Home", "VTE"] == "3 (100.0 %)" and cells["Death", "VTE"] == "0 (0.0 %)"
    assert cells["Mean(sd)", "DVT cerebral"] is None


def test_steps_with_equal_time_and_id_have_one_order(spark):
    rows = [(1, day(1), 7, "SURGERY", "MCO"), (1, day(1), 7, "GERIATRICS", "MCO"), (1, day(1), 7, None, "MCO")]
    passages = spark.createDataFrame(rows, "visit_id long, visit_detail_start_date timestamp_ntz, visit_detail_id long, "
                                           "category string, activity string")
    ranked = [r["category"] for r in pathways.rank_steps(passages).orderBy("step").collect()]
    assert ranked == pathways.stay_steps_and_final_activity(passages).first()["steps"] == [None, "GERIATRICS", "SURGERY"]
