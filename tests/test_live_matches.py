"""Trips and accidents that arrive late on either side. All rows are made up."""

import datetime as dt

from nearmiss.streaming.matching import follow_accident_matches, fresh_accident_matches

TRIPS = "pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double"
ACCIDENTS = "accident_id long, accident_moment timestamp_ntz, latitude double, longitude double"
NIGHT = dt.datetime(2016, 1, 31, 23, 50)


def trip(minutes=0, lat=40.7, days=0):
    return NIGHT + dt.timedelta(days=days, minutes=minutes), -74.0, lat


def accident(i, minutes=0, lat=40.7, days=0):
    return i, NIGHT + dt.timedelta(days=days, minutes=minutes), lat, -74.0


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_matches_don_t_depend_on_the_order_of_arrival(spark, tmp_path):
    table, checkpoint, folders = f"{tmp_path}/table", f"{tmp_path}/checkpoint", (f"{tmp_path}/trips", f"{tmp_path}/accidents")
    arrivals = [
        ([trip(0), trip(29), trip(29), trip(30), trip(-1), trip(5, None), trip(5, float("nan"))], []),
        ([trip(0, days=20)], [accident(1), accident(2, lat=40.7072), accident(3, lat=40.7073), accident(4, lat=None)]),
        ([trip(10), trip(12, 40.8)], [accident(5, days=20), accident(6, 5)]),
        # Rows far later on both sides: what happened before is forgotten.
        ([trip(days=400)], [accident(7, days=400)]),
        ([trip(1)], [accident(8)]),
    ]
    seen = ([], [])
    for step, arrived in enumerate(arrivals):
        streams = []
        for folder, schema, new, old in zip(folders, (TRIPS, ACCIDENTS), arrived, seen, strict=True):
            spark.createDataFrame(new, schema).write.mode("append").parquet(folder)
            streams.append(spark.readStream.schema(schema).parquet(folder))
            if step < 4:
                old.extend(new)
        follow_accident_matches(*streams, table, checkpoint)
    got = rows_of(spark.read.parquet(table))
    at_once = fresh_accident_matches(spark.createDataFrame(seen[0], TRIPS), spark.createDataFrame(seen[1], ACCIDENTS))
    assert got == rows_of(at_once)
    pairs = sorted((r[0], int((r[2] - NIGHT).total_seconds()) // 60) for r in got)
    day = 24 * 60
    # Accident 2 is just within half a mile, 3 just outside; a repeated trip matches twice.
    first = [(i, m) for i in (1, 2) for m in (0, 10, 29, 29)]
    assert pairs == sorted([*first, (5, 20 * day), (6, 10), (6, 29), (6, 29), (6, 30), (7, 400 * day)])
