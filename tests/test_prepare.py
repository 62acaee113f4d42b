import math

from pyspark.sql import functions as F

from nearmiss.operators import prepare


def test_sample_and_split_rates_and_independence(spark):
    ids = spark.range(0, 200_000).withColumnRenamed("id", "trip_id")
    n = 200_000
    kept = prepare.sample_trips(ids)
    k = kept.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    split = prepare.with_split(ids)
    train = split.where(F.col("split") == "train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    kept_train = prepare.with_split(kept).where(F.col("split") == "train").count()
    assert abs(kept_train - 0.7 * k) <= 4 * math.sqrt(0.21 * k)
    assert prepare.sample_trips(ids.repartition(5)).orderBy("trip_id").collect() == kept.orderBy("trip_id").collect()


def test_drop_and_fill(spark):
    df = spark.createDataFrame(
        [(1, 1.0, None, None), (2, float("nan"), 3.0, 1), (3, 2.0, float("nan"), None), (4, 1.5, 2.0, 0)],
        "trip_id long, trip_distance double, pickup_to_accident_1 double, number_of_persons_killed_1 int",
    )
    kept = prepare.drop_incomplete(df, ["trip_distance"])
    assert sorted(r.trip_id for r in kept.collect()) == [1, 3, 4]
    assert prepare.drop_incomplete(df, None).count() == 1
    filled = prepare.fill_missing(kept, ["pickup_to_accident_1", "number_of_persons_killed_1"]).orderBy("trip_id").collect()
    got = [(r.pickup_to_accident_1, r.number_of_persons_killed_1) for r in filled]
    assert got == [(99999.0, 99999), (99999.0, 99999), (2.0, 0)]


def test_label_outliers_reasons(spark):
    import datetime as dt

    t0 = dt.datetime(2016, 3, 12, 8, 0, 0)
    rows = [
        (1, t0, t0, 1.0),
        (2, t0, t0 - dt.timedelta(seconds=60), 1.0),
        (3, t0, t0 + dt.timedelta(days=2), 5.0),
        (4, t0, t0 + dt.timedelta(minutes=30), 2000.0),
        (5, t0, t0 + dt.timedelta(minutes=6), 20.0),
        (6, t0, t0 + dt.timedelta(minutes=30), 10.0),
        (7, None, t0, 1.0),
    ]
    trips = spark.createDataFrame(
        [(i, p, d, -74.0, 40.7, -73.9, 40.8, m) for i, p, d, m in rows],
        "trip_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
        "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, trip_distance double",
    )
    out = {r.trip_id: r for r in prepare.label_outliers(trips).collect()}
    assert {i: r.reason for i, r in out.items()} == {
        1: "non_positive_duration",
        2: "non_positive_duration",
        3: "longer_than_a_day",
        4: "absurd_distance",
        5: "too_fast",
    }
    assert out[5].speed_mph == 200.0 and out[1].speed_mph is None
