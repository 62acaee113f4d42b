import datetime as dt

import pytest
from pyspark.sql import functions as F

from nearmiss.sources import feeds


def test_normalize_headers_and_validation(spark):
    layouts = spark.createDataFrame(
        [
            (1, "yellow", "VendorID,tpep_pickup_datetime,Tpep_Dropoff_Datetime,pickup_longitude,pickup_latitude,"
             "dropoff_longitude,dropoff_latitude,trip_distance"),
            (2, "green", "lpep_pickup_datetime,Trip_distance,Trip_distance"),
            (3, "collisions", ""),
            (4, "collisions", ",DATE,TIME,LATITUDE,LONGITUDE,NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED"),
        ],
        "layout_id long, feed string, header string",
    )
    names = feeds.normalize_headers(layouts).orderBy("layout_id", "position").collect()
    assert [(r.layout_id, r.position, r.name) for r in names if r.layout_id == 1][:3] == [
        (1, 1, "vendorid"),
        (1, 2, "pickup_datetime"),
        (1, 3, "dropoff_datetime"),
    ]
    assert not [r for r in names if r.layout_id == 3]
    assert [(r.position, r.raw_name) for r in names if r.layout_id == 4][0] == (1, "")
    checks = {r.layout_id: r for r in feeds.validate_layouts(layouts).collect()}
    assert checks[1].ok and checks[1].missing == [] and checks[1].duplicated == []
    assert not checks[2].ok and checks[2].duplicated == ["trip_distance"]
    assert "dropoff_datetime" in checks[2].missing
    assert checks[3].missing == sorted(feeds.COLLISION_COLUMNS) and checks[3].duplicated == []
    assert checks[4].ok


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`tpep_pickup_datetime` int, `PICKUP_DATETIME` int")
    with pytest.raises(feeds.LayoutError):
        feeds.normalize_columns(df)


def test_union_by_name_not_position(spark):
    y = spark.createDataFrame([(1, 2.0)], "VendorID int, trip_distance double")
    g = spark.createDataFrame([(3.0, 4, "x")], "Trip_distance double, VendorID int, trip_type string")
    rows = feeds.union_feeds(y, g).collect()
    assert [tuple(r) for r in rows] == [(1, 2.0), (4, 3.0)]


def test_text_conformance(spark):
    # Made-up text cells: a bad coordinate, a count written as 1.0 and a fraction.
    text = spark.createDataFrame(
        [("01/05/2016", "9:05", "n/a", "-74.0", "1.0", "0.5")],
        "date string, time string, latitude string, longitude string, "
        "number_of_persons_injured string, number_of_persons_killed string",
    )
    row = feeds.conform_collisions(text).collect()[0]
    assert row.latitude is None and row.longitude == -74.0
    assert row.number_of_persons_injured == 1 and row.number_of_persons_killed is None
    assert row.date == "01/05/2016"


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("2016-01-01 00:00:00",)], "pickup_datetime string")
    with pytest.raises(feeds.LayoutError):
        feeds.conform_trips(df)


def test_trip_ids_unique_and_stable(spark, tiny):
    y = spark.read.parquet(f"{tiny}/yellow_trips.parquet")
    g = spark.read.parquet(f"{tiny}/green_trips.parquet")
    trips = feeds.load_trips([y, g])
    stats = trips.agg(F.count("*").alias("n"), F.count_distinct("trip_id").alias("d"), F.count("trip_id").alias("nn")).first()
    assert stats.n == y.count() + g.count() == stats.d == stats.nn
    again = feeds.load_trips([y.repartition(7), g])
    assert trips.orderBy("trip_id").limit(50).collect() == feeds.load_trips([y, g]).orderBy("trip_id").limit(50).collect()
    assert again.count() == stats.n


def test_accidents_dedupe_and_parse(spark):
    raw = spark.createDataFrame(
        [
            (7, "01/05/2016", "9:05", 40.0, -74.0, 1.0, 0.0),
            (7, "01/05/2016", "9:05", 40.0, -74.0, 1.0, 0.0),
            (8, "6/30/16", None, None, -74.0, None, 1.0),
            (9, None, "8:00", 40.0, -74.0, 0.0, 0.0),
        ],
        "unique_key long, date string, time string, latitude double, longitude double, "
        "number_of_persons_injured double, number_of_persons_killed double",
    )
    acc = {r.accident_id: r for r in feeds.load_accidents(raw).collect()}
    assert sorted(acc) == [7, 8, 9]
    assert acc[7].accident_timestamp == dt.datetime(2016, 1, 5) and acc[7].number_of_persons_injured == 1
    assert acc[8].accident_timestamp is None and acc[8].number_of_persons_injured is None
    bad = {r.accident_id: r.reason for r in feeds.bad_dates(feeds.load_accidents(raw)).collect()}
    assert bad == {8: "unparseable", 9: "missing"}


def test_trip_ids_unique_across_files(spark, tiny, tmp_path):
    y = spark.read.parquet(f"{tiny}/yellow_trips.parquet")
    folder = str(tmp_path / "yellow")
    y.repartition(3).write.parquet(folder)
    multi = spark.read.parquet(folder)
    assert len(multi.inputFiles()) > 1
    trips = feeds.load_trips([multi, spark.read.parquet(f"{tiny}/green_trips.parquet")])
    n = trips.count()
    assert n == trips.select("trip_id").distinct().count() == y.count() + spark.read.parquet(f"{tiny}/green_trips.parquet").count()
