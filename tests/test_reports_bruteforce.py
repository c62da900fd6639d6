"""Reports and study jobs checked against brute-force Python over the stay table."""

from __future__ import annotations

import os
import statistics
import tempfile

import numpy as np
import pytest

from carepath.plans import distribution_queries as dq
from carepath.plans import jobs
from carepath.plans import pathway_queries as pq
from carepath.plans import report_queries as rq
from carepath.plans.study import StudyRun
from carepath.sources import lookups
from conftest import data_dir

TITLES = {"VTE": "VTE", "PE": "PE (+/- DVT)", "DVT_lower_limb": "Lower limb DVT",
          "DVT_other_location": "DVT other location"}


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def _two(x):
    return str(float(np.round(x, 2)))


def _median_cell(values):
    q25, q50, q75 = np.percentile(values, [25, 50, 75])
    return f"{int(np.rint(q50))} [{int(np.rint(q25))}-{int(np.rint(q75))}]"


def test_emergency_report_cells(spark, tables):
    stays = [s for s in StudyRun(spark, tables).stays.collect()
             if s.type_visite == "I" and s.mode_entree == "2-URG"]
    got = {(r.section, r.item, r.column): r.cell for r in rq.report_emergency(spark, tables).collect()}
    for label, title in TITLES.items():
        members = [s for s in stays if label in s.labels_emergency]
        n = len(members)
        assert got[("Total", "Total", title)] == str(n)
        dead = sum(s.vital_status == "D" for s in members)
        assert got[("Last known vital status", "Dead", title)] == f"{dead} ({dead * 100 / n:.1f} %)"
        home = sum(s.mode_sortie == "1-DOMI" for s in members)
        assert got[("Hospital discharge mode", "Home", title)] == f"{home} ({home * 100 / n:.1f} %)"
        men = sum(s.gender == "M" for s in members)
        women = sum(s.gender == "W" for s in members)
        assert got[("Gender", "Ratio (men/women)", title)] == f"{men}/{women} ({_two(men / women)})"
        ages = [s.age for s in members if s.age is not None]
        assert got[("Age at visit (Years)", "Mean(sd)", title)] == \
            f"{_two(statistics.mean(ages))} ({_two(statistics.stdev(ages))})"
        lengths = [s.length_of_stay for s in members if s.length_of_stay is not None]
        assert got[("Length of stay (Days)", "Median[IQR]", title)] == _median_cell(lengths)


def test_destination_report_strata(spark, tables):
    strata = {}
    for r in pq.destination_strata(spark, tables).collect():
        strata.setdefault(r.stratum, set()).add(r.visit_id)
    stays = {s.visit_id: s for s in StudyRun(spark, tables).stays.collect()}
    got = {(r.label, r.section, r.item, r.stratum): r.cell for r in rq.report_by_destination(spark, tables).collect()}
    assert {k[3] for k in got} == {"EMERGENCY", "INTERNAL MEDICINE", "CARDIOVASCULAR", "INTENSIVE CARE",
                                  "GASTROENTEROLOGY", "SURGERY", "GERIATRICS", "PULMONOLOGY", "HOME"}
    for stratum, ids in strata.items():
        for label, title in TITLES.items():
            members = [stays[i] for i in ids if label in stays[i].labels_emergency]
            assert got[(title, "Total (no. of stays)", "", stratum)] == str(len(members))
            cancer = sum(s.visit_cancer == 1 for s in members)
            assert got[(title, "With cancer (no. of stays)", "", stratum)] == str(cancer)
            if members:
                short = sum(s.length_of_stay is not None and s.length_of_stay < 1 for s in members)
                assert got[(title, "Length of stay (no. of stays)", "<24h(%)", stratum)] == \
                    f"{short} ({round(short / len(members) * 100, 2)}%)"


def test_sweep_equals_single_outputs(spark, tables):
    sweep = jobs.generate_study_outputs(spark, tables)
    def part(label, admission):
        return sorted((r.step, r.source, r.target, r.stays)
                      for r in sweep.filter(f"label = '{label}' AND admission = '{admission}'").collect())
    assert part("VTE", "emergency") == sorted(map(tuple, pq.pathway_flows(spark, tables).collect()))
    assert part("VTE", "any") == sorted(map(tuple, pq.pathway_flows_any_admission(spark, tables).collect()))


def test_sweep_distribution_equals_query(spark, tables):
    run = StudyRun(spark, tables)
    dist = jobs.sweep_distributions(dq.profile_counts(run), run.study.label_names)
    got = sorted((r.category, r.sub_category, r.origin, r.stays)
                 for r in dist.filter("label = 'VTE' AND admission = 'emergency'").collect())
    want = sorted(map(tuple, dq.department_distribution(spark, tables).collect()))
    assert got == want


def test_sequence_export_matches_steps(spark, tables):
    wide = pq.stay_sequence_export(spark, tables).collect()
    steps = {s.visit_id: list(s.steps) for s in pq.pivot_pathways(spark, tables).collect()}
    width = max(len(v) for v in steps.values())
    for r in wide:
        row = [r[str(k + 1)] for k in range(width)]
        assert row[:len(steps[r.visit_id])] == steps[r.visit_id]
        assert all(x is None for x in row[len(steps[r.visit_id]):])


def test_export_round_trip(spark, tables):
    back = sorted((r.category, r.sub_category, r.stays) for r in jobs.export_report_csv(spark, tables).collect())
    want = sorted((r.category, r.sub_category, str(r.stays)) for r in dq.first_coded_distribution(spark, tables).collect())
    assert back == want


def test_lookup_csv_readers(spark):
    folder = tempfile.mkdtemp(prefix="lookups-")
    dep = os.path.join(folder, "departments.csv")
    # Made-up lookup rows with the traits of the shipped files: ';' separator, CRLF,
    # spaced thousands, empty sub-categories, a leading space and accents.
    with open(dep, "w", encoding="utf-8", newline="") as fh:
        fh.write("department;stay_count;category;sub_category\r\n"
                 "URGENCES NORD;9 730;EMERGENCY;\r\n"
                 "PNEUMOLOGIE SUD;12; PNEUMOLOGY;\r\n"
                 "MÉDECINE INTERNE;;INTERNAL MEDICINE;GENERAL\r\n")
    ov = os.path.join(folder, "overrides.csv")
    with open(ov, "w", encoding="utf-8-sig", newline="") as fh:
        fh.write("location_name,cd_ufr,category,sub_category,mode_entree,type_visite,Number of stays,Percentage\r\n"
                 "015157 : SOINS (UF),15157,OTHER,,2-URG,I,82,0.00357\r\n"
                 "015157 : SOINS (UF),15157,OTHER,,1-DIRECT,I,7,0.0003\r\n")
    rows = sorted(tuple(r) for r in lookups.read_department_csv(spark, dep).collect())
    assert rows == [("MÉDECINE INTERNE", "INTERNAL MEDICINE", "GENERAL"), ("PNEUMOLOGIE SUD", " PNEUMOLOGY", None),
                    ("URGENCES NORD", "EMERGENCY", None)]
    o = lookups.read_override_csv(spark, ov).collect()
    assert [tuple(r) for r in o] == [("15157", "OTHER", None)] * 2
