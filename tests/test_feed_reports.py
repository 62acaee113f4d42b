import datetime as dt

import numpy as np

from nearmiss.functions.temporal import parse_month_day_year
from nearmiss.operators import quality
from nearmiss.operators.drift import MEASURES, monthly_drift
from nearmiss.sources import feeds


def test_date_with_a_line_end_is_unreadable(spark):
    rows = spark.createDataFrame([("3/12/2016\n",), ("3/12/2016",)], "d string")
    assert [r[0] is None for r in rows.select(parse_month_day_year("d")).collect()] == [True, False]


def test_csv_files_with_other_column_order_are_read_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",Latitude,Longitude\n0,40.5,-73.5\n")
    (tmp_path / "b.csv").write_text("LONGITUDE,LATITUDE\n-74.5,41.5\n")
    rows = feeds.read_csv_by_name(spark, str(tmp_path), lambda r: r.select("latitude", "longitude", "source_file"))
    assert sorted(map(tuple, rows.collect())) == [("40.5", "-73.5", "a.csv"), ("41.5", "-74.5", "b.csv")]


def test_a_csv_file_may_be_a_folder_of_parts(spark, tmp_path):
    (tmp_path / "a b.csv").mkdir()
    (tmp_path / "a b.csv" / "part-0.csv").write_text("Latitude,Longitude\n40.5,-73.5\n")
    (tmp_path / "a b.csv" / "part-1.csv").write_text("Latitude,Longitude\n40.6,-73.6\n")
    (tmp_path / "b.csv").write_text("Latitude,Longitude\n41.5,-74.5\n")

    def read(only=None):
        rows = feeds.read_csv_by_name(spark, str(tmp_path), lambda r: r.select("latitude", "source_file"), only)
        return sorted(map(tuple, rows.collect()))

    assert read() == [("40.5", "a b.csv"), ("40.6", "a b.csv"), ("41.5", "b.csv")]
    assert read({"a b.csv"}) == read()[:2]


def test_copies_and_late_rows_add_up(spark, tiny):
    raw = {"yellow": spark.read.parquet(f"{tiny}/yellow_trips.parquet")}
    rows = raw["yellow"].count()
    assert quality.unique_trips(raw).agg({"copies": "sum"}).first()[0] == rows
    twice = {"yellow": raw["yellow"].union(raw["yellow"])}
    assert quality.unique_trips(twice).count() == quality.unique_trips(raw).count()
    first = quality.late_rows(raw).orderBy("file_month").first()
    assert first.rows_to_redo == 0


GREEN = (
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, trip_distance double, source_file string"
)


def trip(start, minutes, miles, file, longitude=-74.0, latitude=40.7):
    """A made-up trip of the green feed."""
    return start, start + dt.timedelta(minutes=minutes), longitude, latitude, -74.0, 40.7, miles, file


def test_drift_agrees_with_exact_distributions(spark, small):
    raw = spark.read.parquet(f"{small}/green_trips.parquet")
    got = {(r.month.month, r.measure): r for r in monthly_drift({"green": raw}).collect()}
    assert len(got) == 12 * len(MEASURES)
    rows = raw.selectExpr("int(substring(source_file, -6, 2)) m", "trip_distance", "hour(lpep_pickup_datetime) h").toPandas()
    for measure, column in (("trip_distance", "trip_distance"), ("pickup_datetime_hour_of_day", "h")):
        for month in range(1, 13):
            now, before = (np.sort(rows[column][rows.m == m].to_numpy()) for m in (month, month - 1))
            r = got[month, measure]
            assert r["values"] == len(now)
            assert (now < r.median).mean() <= 0.502 and (now > r.median).mean() <= 0.502
            if month == 1:
                assert r.gap is None
            else:
                at = np.union1d(now, before)
                shares = [np.searchsorted(x, at, side="right") / len(x) for x in (now, before)]
                assert abs(r.gap - np.abs(shares[0] - shares[1]).max()) <= 0.002


def test_drift_of_missing_values_and_months(spark):
    day, nan = dt.datetime(2016, 1, 5, 7), float("nan")
    rows = [trip(day, 5, m, "g_2016-01.csv") for m in (1.0, 2.0)] + [trip(day, 5, 9.0, "g_2016-03.csv", None, nan)]
    table = spark.createDataFrame([*rows, trip(day, 5, 2.0, "g_2016-04.csv"), trip(day, 5, 2.0, "none.csv")], GREEN)
    got = {(r.month and r.month.month, r.measure): (r["values"], r.median, r.gap) for r in monthly_drift({"green": table}).collect()}
    assert got[3, "trip_distance"] == (1, 9.0, 1.0) and got[4, "trip_distance"] == (1, 2.0, 1.0)
    assert got[3, "pickup_latitude"] == got[3, "pickup_longitude"] == (0, None, None)
    assert got[4, "pickup_latitude"] == (1, 40.7, None) and got[None, "label"] == (1, 300.0, None)


def test_late_rows_and_what_they_make_stale(spark):
    jan, feb = dt.datetime(2016, 1, 5, 7), dt.datetime(2016, 2, 6, 7)
    rows = [trip(jan, 5, 1.0, "g_2016-01.csv")] * 3 + [trip(jan, 5, 1.0, "g_2016-02.csv")] * 2
    rows += [trip(feb, 5, 1.0, "g_2016-02.csv"), trip(feb, 5, 1.0, "g_2016-03.csv"), trip(jan, 5, 1.0, "no-month.csv")]
    got = {r.file_month and r.file_month.month: r for r in quality.late_rows({"green": spark.createDataFrame(rows, GREEN)}).collect()}
    assert {m: (r.late_rows, r.late_days, r.rows_to_redo) for m, r in got.items()} == {
        None: (0, 0, 0), 1: (0, 0, 0), 2: (2, 1, 3), 3: (1, 1, 1)
    }
    assert got[2].oldest_day == jan.date() and got[1].oldest_day is None


def test_hot_spot_days_count_trips_of_the_block(spark):
    day = dt.datetime(2016, 1, 5)
    places = [(40.705, -74.005), (40.705, -74.005), (40.735, -74.005), (float("nan"), 1.0)]
    accidents = spark.createDataFrame([(i, *p, day) for i, p in enumerate(places)], "accident_id long, latitude double, longitude double, accident_timestamp timestamp_ntz")
    starts = [(-74.005, 40.705), (-74.015, 40.715), (-74.025, 40.705), (-74.005, 40.725), (None, 40.705)]
    trips = spark.createDataFrame([trip(day, 5, 1.0, "a", *p) for p in starts], GREEN).withColumnRenamed("lpep_pickup_datetime", "pickup_datetime")
    got = {r.cell_lat: (r.accidents, r.trips, r.pairs) for r in quality.hotspot_days(trips, accidents).collect()}
    assert got == {4070: (2, 2, 4), 4073: (1, 1, 1)}
