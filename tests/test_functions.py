import datetime as dt

import pytest

from nearmiss.functions import geo, temporal, text


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((0.0, 0.0), (0.0, 0.0), 0.0),
        ((0.0, 0.0), (1.0, 0.0), 69.097585),
        ((0.0, 0.0), (0.0, 180.0), 12437.565316),
        ((40.7580, -73.9855), (40.6413, -73.7781), 13.530183),
    ],
)
def test_haversine_values(spark, a, b, expected):
    got = _one(spark, geo.haversine_miles("a", "b", "c", "d"), "a double, b double, c double, d double", [(*a, *b)])
    assert got[0] == pytest.approx(expected, abs=1e-6)


def test_haversine_missing_and_symmetric(spark):
    rows = [(None, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, float("nan"))]
    assert _one(spark, geo.haversine_miles("a", "b", "c", "d"), "a double, b double, c double, d double", rows) == [None] * 3
    pts = [(40.1, -74.2, -33.9, 151.2), (89.9, 10.0, -89.9, -170.0), (0.0, 179.9, 0.0, -179.9)]
    fwd = _one(spark, geo.haversine_miles("a", "b", "c", "d"), "a double, b double, c double, d double", pts)
    rev = _one(spark, geo.haversine_miles("c", "d", "a", "b"), "a double, b double, c double, d double", pts)
    assert fwd == pytest.approx(rev)
    assert all(x >= 0 for x in fwd)


def test_calendar_parts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 1, 3, 10, 0, 0),), (dt.datetime(2016, 2, 29, 0, 0, 0),)], "ts timestamp_ntz"
    )
    out = temporal.with_calendar_features(df, "ts").collect()
    assert [(r.ts_day_of_week, r.ts_hour_of_day, r.ts_month_of_year) for r in out] == [(7, 10, 1), (1, 0, 2)]


def test_duration_floors_each_end(spark):
    rows = [
        (dt.datetime(2016, 1, 1, 0, 0, 0, 900000), dt.datetime(2016, 1, 1, 0, 0, 1, 100000)),
        (dt.datetime(2016, 1, 1, 0, 1, 0), dt.datetime(2016, 1, 1, 0, 0, 0)),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 500000)),
        (None, dt.datetime(2016, 1, 1)),
    ]
    got = _one(spark, temporal.duration_seconds("p", "d"), "p timestamp_ntz, d timestamp_ntz", rows)
    assert got == [1, -60, 1, None]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("01/05/2016", dt.datetime(2016, 1, 5)),
        ("1/5/2016", dt.datetime(2016, 1, 5)),
        ("02/30/2016", None),
        ("6/30/16", None),
        ("2016-03-12", None),
        ("N/A", None),
        ("", None),
        (" 1/5/2016", None),
        ("13/01/2016", None),
        (None, None),
    ],
)
def test_parse_month_day_year(spark, value, expected):
    assert _one(spark, temporal.parse_month_day_year("s"), "s string", [(value,)]) == [expected]


@pytest.mark.parametrize(
    "value,expected",
    [("9:05", 545), ("09:05", 545), ("0:00", 0), ("23:59", 1439), ("24:00", None), ("7:5", None), ("9:05 ", None), (None, None)],
)
def test_minute_of_day(spark, value, expected):
    assert _one(spark, temporal.minute_of_day("s"), "s string", [(value,)]) == [expected]


@pytest.mark.parametrize(
    "value,expected",
    [("1.0", 1), ("1", 1), ("-2.0", -2), ("1.5", None), ("NaN", None), ("abc", None), ("", None), ("3e9", None), (None, None)],
)
def test_whole_number(spark, value, expected):
    assert _one(spark, text.whole_number_int("s"), "s string", [(value,)]) == [expected]


def test_normalize_name_examples(spark):
    raws = ["tpep_pickup_datetime", "Lpep_dropoff_datetime", "NUMBER OF PERSONS KILLED", "Trip_type ", "﻿VendorID", ""]
    want = ["pickup_datetime", "dropoff_datetime", "number_of_persons_killed", "trip_type_", "﻿vendorid", ""]
    assert [text.normalize_name(r) for r in raws] == want
    got = _one(spark, text.normalize_name_col("s"), "s string", [(r,) for r in raws])
    assert got == want
