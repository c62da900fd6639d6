"""Hand-worked statistics and cell formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepath.operators import reports as rp
from carepath.operators import stats as st

SCHEMA = ("visit_id bigint, labels array<string>, vital_status string, mode_sortie string, mode_entree string, "
          "gender string, visit_cancer int, length_of_stay double, age double")


def _stays(spark, rows):
    """Made-up stays for the test."""
    return spark.createDataFrame(rows, SCHEMA)


def _row(i, los=None, out=None, sex=None, age=None):
    return (i, ["VTE"], None, out, "2-URG", sex, 0, los, age)


def test_median_and_mean(spark):
    stays = _stays(spark, [_row(1, 1.0), _row(2, 2.0), _row(3, 4.0), _row(4, 9.0), _row(5, None)])
    stats = st.label_statistics(stays, "labels", ["VTE", "PE"])
    q = {r.label: r for r in st.median_iqr(stats).filter("measure = 'length_of_stay'").collect()}
    assert (q["VTE"].q25, q["VTE"].q50, q["VTE"].q75) == (1.75, 3.0, 5.25)
    assert q["PE"].q50 is None
    cells = {(r.label, r.item): r.cell for r in rp.format_report(stats).collect()}
    assert cells[("VTE", "Length of stay Median[IQR]")] == "3 [2-5]"
    assert cells[("VTE", "Length of stay Mean(sd)")] == "4.0 (3.56)"
    assert cells[("PE", "Length of stay Mean(sd)")] is None


def test_length_bands(spark):
    stays = _stays(spark, [_row(1, 0.5), _row(2, 1.0), _row(3, 2.0), _row(4, 2.5), _row(5, None)])
    stats = st.label_statistics(stays, "labels", ["VTE"])
    bands = {r.band: (r.n, r.pct) for r in st.stay_length_bands(stats, ("label",)).collect()}
    assert bands == {"<24h": (1, 20.0), "24h-48h": (2, 40.0), ">48h": (1, 20.0)}


def test_discharge_availability(spark):
    stays = _stays(spark, [_row(1, out="1-DOMI"), _row(2, out="1-DOMI"), _row(3, out="6-DC"), _row(4, out=None)])
    stats = st.label_statistics(stays, "labels", ["VTE"])
    got = {r.item: (r.n, r.pct) for r in st.discharge_availability(stats).collect()}
    assert got == {"Available data": (3, 75.0), "Death": (1, 25.0), "Home": (2, 50.0), "Other discharge": (0, 0.0)}
    report = {(r.section, r.item): r.cell for r in rp.all_inpatients_report(stats, {"VTE": "VTE"}).collect()}
    assert report[("Hospital discharge mode", "Available data")] == "3 (75.0 %)"
    assert report[("Hospital discharge mode", "Death")] == "1 (25.0 %)"
    assert report[("Hospital discharge mode", "Home")] == "2 (50.0 %)"


def test_sex_ratio_cells(spark):
    stays = _stays(spark, [_row(i, sex=s) for i, s in enumerate(["M", "M", "M", "W", "W", "U"])])
    stats = st.label_statistics(stays, "labels", ["VTE"])
    r = st.sex_ratio(stats).collect()[0]
    assert (r.men, r.women, r.ratio) == (3, 2, 1.5)
    cells = {r.item: r.cell for r in rp.format_report(stats).collect()}
    assert cells["Ratio (men/women)"] == "3/2 (1.5)"
    by_dest = stats.withColumn("stratum", F.lit("EMERGENCY"))
    cells = {r.item: r.cell for r in rp.destination_report(by_dest, {}).collect()}
    assert cells["Ratio (men/women)"] == "1.5 (3/2)"


def test_empty_label_counts_zero(spark):
    stays = _stays(spark, [_row(1, 1.0)])
    stats = st.label_statistics(stays, "labels", ["PE"])
    r = stats.collect()[0]
    assert (r.n, r.dead, r.men) == (0, 0, 0)
    vs = {x.status: (x.n, x.pct) for x in st.vital_status_breakdown(stats).collect()}
    assert vs == {"Alive": (0, None), "Dead": (0, None)}


def test_cell_rounding_matches_python_formatting(spark):
    from carepath.functions import cells
    values = [i / 1000 for i in range(0, 20000, 7)] + [0.25, 0.35, 2.675, 1.005, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", cells.count_share(F.lit(1), "x").alias("share"), cells.round2_text("x").alias("r2"),
                    cells.count_share_compact(F.lit(1), "x").alias("compact")).collect()
    import numpy as np
    for r in got:
        assert r.share == f"1 ({r.x:.1f} %)"
        assert r.r2 == str(float(np.round(r.x, 2)))
        assert r.compact == f"1 ({round(r.x, 2)}%)"
