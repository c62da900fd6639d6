"""Hand-worked cases of the unit dimension."""

from __future__ import annotations

import datetime as dt

from carepath.operators import units as un

DIR_SCHEMA = ("cd_uf string, cd_us string, dt_deb_uf date, dt_fin_uf date, dt_deb_us date, dt_fin_us date, "
              "uf_lib_cc9 string, cd_champ_pmsi string")


def test_pad_unit_codes(spark):
    df = spark.createDataFrame([("123", "X", None), ("1234", "X", None), ("12345", "X", None), ("1234567", "X", None)],
                               "cd_ufr string, category string, sub_category string")
    assert [r.cd_ufr for r in un.pad_unit_codes(df).collect()] == ["123", "001234", "012345", "1234567"]


def test_overrides_and_rehabilitation(spark):
    # Made-up directory, lookup and override rows for the test.
    d = dt.date(2000, 1, 1)
    directory = spark.createDataFrame([
        ("010001", "020001", d, None, d, None, "CHIRURGIE ORL", "MCO"),
        ("010002", "020002", d, None, d, None, "SOINS DE SUITE", "MCO"),
        ("010003", "020003", d, None, d, None, "nan", None),
    ], DIR_SCHEMA)
    lookup = spark.createDataFrame([("CHIRURGIE ORL", "SURGERY", "ENT"), ("SOINS DE SUITE", "SSR", None)],
                                   "department string, category string, sub_category string")
    overrides = spark.createDataFrame([("10001", "REHABILITATION", None), ("10001", "REHABILITATION", None),
                                       ("99999", "NOT SPECIFIED", None)],
                                      "cd_ufr string, category string, sub_category string")
    rows = {(r.cd_ufr): r for r in un.build_unit_dimension(directory, lookup, overrides).collect()}
    assert (rows["010001"].category, rows["010001"].sub_category, rows["010001"].activity) == \
        ("REHABILITATION", "ENT", "SSR")
    # service level of the same unit is not overridden
    assert rows["020001"].category == "SURGERY"
    # SSR becomes REHABILITATION and keeps its activity
    assert (rows["010002"].category, rows["010002"].activity) == ("REHABILITATION", "MCO")
    assert rows["010002"].sub_category == "NOT SPECIFIED"
    # 'nan' and null are unspecified
    assert (rows["010003"].department, rows["010003"].activity, rows["010003"].category) == \
        ("NOT SPECIFIED", "NOT SPECIFIED", "NOT SPECIFIED")
    # an override code unknown to the directory is appended
    assert (rows["099999"].department, rows["099999"].activity, rows["099999"].category) == \
        ("nan", "NOT SPECIFIED", "NOT SPECIFIED")
    assert len(rows) == 7


def test_stack_keeps_repeats(spark):
    d = dt.date(2000, 1, 1)
    directory = spark.createDataFrame([("010001", "020001", d, None, d, None, "A", "MCO")] * 2, DIR_SCHEMA)
    assert un.stack_unit_levels(directory).count() == 4
