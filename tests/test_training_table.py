"""The training table and its counts on a few trips with known neighbours."""

import datetime as dt

import pytest

from nearmiss.functions.temporal import parse_month_day_year
from nearmiss.operators.summary import approx_daily_volume
from nearmiss.plans.features import feature_vector_rows, training_table
from tests.test_neighbors import ACC_SCHEMA, TRIP_SCHEMA


@pytest.fixture(scope="module")
def trips_and_accidents(spark):
    """Trip 1 has five accidents on its day, trip 2 has two, trip 3 lacks a distance."""
    start = dt.datetime(2016, 1, 3, 10)
    later = dt.datetime(2016, 1, 4, 10)
    trips = [
        (1, start, start + dt.timedelta(minutes=10), -74.0, 40.0, -73.9, 40.1, 2.5),
        (2, later, later + dt.timedelta(minutes=20), -74.0, 40.0, -73.9, 40.1, 3.5),
        (3, start, start + dt.timedelta(minutes=10), -74.0, 40.0, -73.9, 40.1, None),
    ]
    accidents = [(i, "01/03/2016", "9:00", 40.0 + i / 100, -74.0, i, 10 * i) for i in range(1, 6)]
    accidents += [(i, "01/04/2016", "9:00", 40.0 + i / 1000, -74.0, i, 0) for i in (10, 20)]
    located = spark.createDataFrame(accidents, ACC_SCHEMA).withColumn("accident_timestamp", parse_month_day_year("date"))
    return spark.createDataFrame(trips, TRIP_SCHEMA), located


def test_empty_slots_are_filled(trips_and_accidents, workspace):
    rows = {r.trip_id: r for r in training_table(*trips_and_accidents, workspace, rate=1.0).collect()}
    assert set(rows) == {1, 2}
    assert [rows[2][f"number_of_persons_injured_{i}"] for i in range(1, 6)] == [10, 20, 99999, 99999, 99999]
    assert (rows[1].label, rows[2].label) == (600, 1200)


def test_literal_table_keeps_only_complete_rows(trips_and_accidents, workspace):
    rows = training_table(*trips_and_accidents, workspace, rate=1.0, literal=True).collect()
    assert [r.trip_id for r in rows] == [1]


def test_vector_slots_follow_the_columns(trips_and_accidents, workspace):
    table = training_table(*trips_and_accidents, workspace, rate=1.0).where("trip_id = 1")
    row = feature_vector_rows(table).first()
    assert len(row.features) == 26 and row.label == 600
    assert row.features[:5] == [-74.0, 40.0, -73.9, 40.1, 2.5]
    assert [round(x, 4) for x in row.features[5:10]] == [0.691, 1.382, 2.0729, 2.7639, 3.4549]
    assert row.features[10:20] == [10.0, 20.0, 30.0, 40.0, 50.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_estimated_volume_of_few_trips_is_exact(spark):
    days = [dt.datetime(2016, 1, 3, 8), dt.datetime(2016, 1, 3, 9), dt.datetime(2016, 1, 4), None]
    rows = spark.createDataFrame([(1, days[0]), (1, days[1]), (2, days[1]), (3, days[2]), (4, days[3])], "id long, at timestamp_ntz")
    got = {r.window_start.day: r.approx_distinct for r in approx_daily_volume(rows, "at", "id").collect()}
    assert got == {3: 2, 4: 1}
