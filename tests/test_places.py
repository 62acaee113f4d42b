"""Joins by place and time: cells, speeds around accidents, black spots. All rows are made up."""

import datetime as dt
import math
import random
from statistics import median

from pyspark.sql import functions as F

from nearmiss.operators.black_spots import black_spots
from nearmiss.operators.connect import connected_groups
from nearmiss.operators.en_route import accidents_on_the_way
from nearmiss.operators.neighbors import located_accidents, same_day_pairs
from nearmiss.operators.recovery import recovered_points
from nearmiss.operators.traffic import traffic_before_pickup

NAN = float("nan")
ACCIDENTS = (
    "accident_id long, time string, latitude double, longitude double, accident_timestamp timestamp_ntz, "
    "number_of_persons_injured int, number_of_persons_killed int"
)
TRIPS = (
    "trip_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, trip_distance double"
)


def miles(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 3959.0 * math.asin(math.sqrt(min(1.0, h))), 6)


def accidents(spark, points, time="12:00", day=dt.datetime(2016, 3, 12)):
    return spark.createDataFrame([(i, time, *p, day, 1, 0) for i, p in enumerate(points)], ACCIDENTS)


def odd_places(rng, n, spread):
    """Points close together, some around a pole, the antimeridian and the equator."""
    centres = [(40.7, -74.0), (89.9995, 10.0), (-89.9, 0.0), (10.0, 180.0), (0.0, -180.0), (0.0, 0.0)]
    points = []
    for _ in range(n):
        lat, lon = rng.choice(centres)
        lon += rng.uniform(-spread, spread) * (200 if abs(lat) > 89 else 1)
        points.append((max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))), (lon + 180) % 360 - 180))
    return points


def test_connected_groups_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1040)] + [(5, 5)]
    random.Random(2).shuffle(chain)
    groups = {r.node: r.leader for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert groups == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(1000, 1040))}


def expected_spots(points, radius=0.05, least=5):
    near = [[j for j, b in enumerate(points) if miles(a, b) <= radius] for a in points]
    core = [len(x) >= least for x in near]
    spot = {}
    for i in range(len(points)):
        if core[i] and i not in spot:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in spot:
                    spot[j] = i
                    todo += [k for k in near[j] if core[k]]
    for i, a in enumerate(points):
        cores = [(miles(a, points[j]), j) for j in near[i] if core[j]]
        if not core[i] and cores:
            spot[i] = -1 - min(cores)[1]
    return {i: (spot.get(i) if spot.get(i, 0) >= 0 else spot[-1 - spot[i]], core[i]) for i in range(len(points))}


def test_black_spots_equal_brute_force(spark):
    rng = random.Random(3)
    points = odd_places(rng, 500, 0.0012) + [(40.7, -74.0)] * 7 + [(41.0, -74.0)] * 3
    points += [(40.8 + i * 0.0006, -73.9) for i in range(40)] + [(40.8 + i * 0.0006, -73.9) for i in range(40)] * 4
    got = {r.accident_id: (r.black_spot, r.core) for r in black_spots(accidents(spark, [*points, (NAN, 1.0)])).collect()}
    assert got == expected_spots(points) | {len(points): (None, False)}
    assert {s for s, _ in got.values() if s is not None} and None in {s for s, _ in got.values()}


def test_missing_points_come_from_the_same_place(spark):
    rows = [
        (1, 1.0, 10.0, "Main  St ", "OAK AVE", "1"), (2, 3.0, 30.0, "oak ave", "main st", "1"), (2, 3.0, 30.0, "oak ave", "main st", "1"),
        (3, None, 99.0, " MAIN st", "Oak Ave", "2"), (4, NAN, 99.0, "main st", None, "1 "), (5, None, None, "", "", ""),
        (6, None, None, None, None, "9"), (7, 8.0, 80.0, None, None, "1"), (8, 0.0, 0.0, "", "", ""),
    ]
    table = spark.createDataFrame(
        rows, "unique_key long, latitude double, longitude double, on_street_name string, cross_street_name string, zip_code string"
    )
    got = {r.accident_id: (r.latitude, r.longitude, r.source) for r in recovered_points(table).collect()}
    assert got == {
        1: (1.0, 10.0, "report"), 2: (3.0, 30.0, "report"), 3: (2.0, 20.0, "crossing"), 4: (3.0, 30.0, "zip_code"),
        5: (None, None, "none"), 6: (None, None, "none"), 7: (8.0, 80.0, "report"), 8: (0.0, 0.0, "report"),
    }


def test_recent_traffic_ends_within_the_hour_before_a_pickup(spark):
    midnight = dt.datetime(2016, 3, 12)

    def trip(i, end, minutes, distance=3.0, lat=40.705, lon=-74.005):
        end = midnight + dt.timedelta(seconds=end)
        return i, end - dt.timedelta(minutes=minutes), end, lon, lat, 0.0, 0.0, distance

    asked = trip(0, 600, 10)
    rows = [
        asked, trip(1, 0, 10), trip(2, -1, 10), trip(3, -1, 10), trip(4, -3600, 20, 1.0), trip(5, -3601, 10),
        trip(6, -5, 10, lat=40.715), trip(7, -5, 10, 0.0), trip(8, -5, 1, 9.0), trip(9, -5, 10, lat=None), trip(10, -5, 0),
        trip(11, -5, 10, lon=NAN),
    ]
    got = {r.trip_id: (r.recent_trips, r.recent_mph) for r in traffic_before_pickup(spark.createDataFrame(rows, TRIPS)).collect()}
    # Trips 2, 3 and 4 ended from an hour to a second before the pickup at midnight.
    assert got[0] == (3, 7.0 / (40 / 60)) and got[6] == (0, None)
    assert got[9] == got[11] == (None, None) and len(got) == len(rows)


def test_accidents_on_the_way_equal_all_pairs_in_both_directions(spark):
    rng = random.Random(5)
    noon = dt.datetime(2016, 3, 12, 0, 20)
    ends = list(zip(odd_places(rng, 150, 0.05), odd_places(rng, 150, 0.05), strict=True))
    trips = [(i, noon + dt.timedelta(minutes=rng.randrange(-90, 90)), noon, a[1], a[0], b[1], b[0], 1.0) for i, (a, b) in enumerate(ends)]
    trips += [(200, noon, noon, None, 40.7, -74.0, 40.7, 1.0), (201, noon, noon, -74.0, 40.7, NAN, 40.7, 1.0)]
    places = odd_places(rng, 150, 0.05)
    moments = [dt.timedelta(minutes=rng.randrange(0, 90)) for _ in places]
    table = spark.createDataFrame(
        [(i, f"{m.seconds // 3600}:{m.seconds // 60 % 60:02d}", *p, dt.datetime(2016, 3, 12), i % 3, None)
         for i, (p, m) in enumerate(zip(places, moments, strict=True))], ACCIDENTS,
    )
    rows = spark.createDataFrame(trips, TRIPS)
    swapped = rows.select("trip_id", "pickup_datetime", "dropoff_datetime", *(
        F.col(f"{other}_{part}").alias(f"{end}_{part}")
        for end, other in (("pickup", "dropoff"), ("dropoff", "pickup")) for part in ("longitude", "latitude")
    ), "trip_distance")
    found = {}
    for way in (rows, swapped):
        got = accidents_on_the_way(way, table, trips_per_task=20).collect()
        found[way] = {r.trip_id: (r.accidents_on_way, r.injured_on_way, r.killed_on_way) for r in got}
        assert len(got) == len(trips)
    assert found[rows] == found[swapped]
    assert found[rows][200] == found[rows][201] == (None, None, None)
    for i, (a, b) in enumerate(ends):
        met = [
            j for j, (p, m) in enumerate(zip(places, moments, strict=True))
            if dt.timedelta(0) <= trips[i][1] - dt.datetime(2016, 3, 12) - m < dt.timedelta(hours=1)
            and miles(a, p) + miles(p, b) - miles(a, b) <= 0.25
        ]
        assert found[rows][i] == (len(met), sum(j % 3 for j in met), 0)

def test_accidents_of_a_busy_hour_are_compared_without_a_row_per_pair(spark):
    hour = dt.datetime(2016, 3, 12, 8)
    trips = spark.range(400).select(
        F.col("id").alias("trip_id"), F.lit(hour).cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit(hour).cast("timestamp_ntz").alias("dropoff_datetime"), F.lit(-74.0).alias("pickup_longitude"),
        F.lit(40.7).alias("pickup_latitude"), F.lit(-74.0).alias("dropoff_longitude"), F.lit(40.8).alias("dropoff_latitude"),
        F.lit(7.0).alias("trip_distance"),
    )
    table = spark.createDataFrame(
        [(i, "7:30", 40.7 + i / 3000, -74.0, dt.datetime(2016, 3, 12), 1, 0) for i in range(300)], ACCIDENTS
    )
    way = accidents_on_the_way(trips, table, trips_per_task=50)
    assert {tuple(r)[-3:] for r in way.collect()} == {(300, 300, 0)}
    assert "FlatMapCoGroupsInArrow" in way._jdf.queryExecution().toString()
