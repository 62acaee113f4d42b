"""Recent accidents between the pickup and the drop-off of a trip."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearmiss.functions.geo import EARTH_RADIUS_MILES, usable_point
from nearmiss.functions.temporal import add_minutes
from nearmiss.operators.cell_search import _miles as miles_between
from nearmiss.operators.cell_search import _on_sphere as on_sphere
from nearmiss.operators.partitioning import split_hot_keys, task_count
from nearmiss.operators.slowdown import time_slot, timed_accidents
from nearmiss.sources.feeds import TRIP_COLUMNS

# Pairs of a trip and an accident that are looked at together, so that memory does not grow with an hour.
_PAIRS_AT_ONCE = 500_000


def passed_accidents(detour: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that counts, for each trip of a group, the accidents of the group on its way.

    Such an accident is at most as far from the pickup as the drop-off is, plus
    half the detour. Straight lines through the globe, which are shorter than the
    way and need no trigonometry per pair, say which accidents may be on it; only
    those get exact distances. Trips that pass none are left out.
    """

    def count(trips: pa.Table, events: pa.Table) -> pa.Table:
        plat, plon, dlat, dlon, start = (
            trips[c].to_numpy()
            for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", "pickup_datetime")
        )
        lat, lon, moment, until, injured, killed = (
            events[c].to_numpy() for c in ("latitude", "longitude", "accident_moment", "accident_end", "injured", "killed")
        )
        ends = [np.stack(on_sphere(*end), 1) for end in ((plat, plon), (dlat, dlon))]
        places = np.stack(on_sphere(lat, lon), 1)
        straight = miles_between(plat, plon, dlat, dlon)
        # The thousandth of a mile covers rounding, here and of the detour.
        way = (straight + detour + 0.001) / EARTH_RADIUS_MILES
        reach = (straight + detour / 2 + 0.001) / EARTH_RADIUS_MILES
        totals = np.zeros((3, trips.num_rows))
        # Trips of similar length and place are looked at together, so accidents far from all of them are skipped.
        length = np.ceil(np.log2(reach))
        order = np.lexsort((ends[0][:, 1], np.floor(ends[0][:, 2] / 2.0**length), length))
        step = min(250, max(1, _PAIRS_AT_ONCE // max(events.num_rows, 1)))
        for first in range(0, trips.num_rows if events.num_rows else 0, step):
            some = order[first : first + step]
            starts, most = ends[0][some], reach[some].max()
            near = np.flatnonzero(((places >= starts.min(0) - most) & (places <= starts.max(0) + most)).all(1))
            lines = np.zeros((len(some), len(near)))
            for end in ends:
                gap = end[some] @ places[near].T
                np.subtract(1.0, gap, out=gap)
                lines += np.sqrt(np.maximum(gap, 0.0, out=gap), out=gap)
            trip, event = np.nonzero(lines <= way[some, None] / np.sqrt(2.0))
            trip, event = some[trip], near[event]
            recent = (moment[event] <= start[trip]) & (start[trip] < until[event])
            trip, event = trip[recent], event[recent]
            there = miles_between(plat[trip], plon[trip], lat[event], lon[event])
            onward = miles_between(lat[event], lon[event], dlat[trip], dlon[trip])
            passed = np.round(there + onward - straight[trip], 6) <= detour
            trip, event = trip[passed], event[passed]
            for total, people in zip(totals, (None, injured[event], killed[event])):
                total += np.bincount(trip, people, trips.num_rows)
        met = np.flatnonzero(totals[0])
        counts = [pa.array(total[met].astype(np.int64)) for total in totals]
        return pa.table([trips["trip_id"].take(pa.array(met)), *counts], ["trip_id", "accidents_on_way", "injured_on_way", "killed_on_way"])

    return count


def accidents_on_the_way(
    trips: DataFrame, accidents: DataFrame, *, detour: float = 0.25, minutes: int = 60, trips_per_task: int = 50_000
) -> DataFrame:
    """Count for each trip the accidents of the last ``minutes`` that lie between its two ends.

    An accident is on the way if passing it makes the straight trip at most
    ``detour`` miles longer. Adds ``accidents_on_way``, ``injured_on_way`` and
    ``killed_on_way`` to the trips: 0 if there are none, null if a coordinate of
    the trip is missing.

    Trips and accidents meet by the hour, and those of an hour are compared as
    arrays, so that no pair becomes a row. An hour with many trips is spread over
    several tasks.
    """
    located = usable_point("pickup_latitude", "pickup_longitude") & usable_point("dropoff_latitude", "dropoff_longitude")
    ends = trips.where(located & F.col("pickup_datetime").isNotNull()).select(
        "trip_id", "pickup_datetime", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
        time_slot(F.col("pickup_datetime"), minutes).alias("slot"),
    )
    people = accidents.select(
        "accident_id", F.col("number_of_persons_injured").alias("injured"), F.col("number_of_persons_killed").alias("killed")
    )
    own = time_slot(F.col("accident_moment"), minutes)
    events = timed_accidents(accidents).where(usable_point("latitude", "longitude")).join(people, "accident_id")
    events = events.select(
        "accident_moment", add_minutes("accident_moment", F.lit(minutes)).alias("accident_end"), "latitude", "longitude",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("injured", "killed")), F.explode(F.array(own, own + 1)).alias("slot"),
    )

    spark = trips.sparkSession
    # With fewer partitions than Spark's setting, grouping would shuffle again.
    n_parts = max(task_count(spark, trips.count(), trips_per_task), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends, events, keys = split_hot_keys(ends, events, ["slot"], "trip_id", trips_per_task)
    ends, events = (rows.repartition(n_parts, *keys).groupBy(*keys) for rows in (ends, events))
    names = ["accidents_on_way", "injured_on_way", "killed_on_way"]
    schema = T.StructType([trips.schema["trip_id"], *(T.StructField(c, T.LongType()) for c in names)])
    met = ends.cogroup(events).applyInArrow(passed_accidents(detour), schema)
    counted = met.groupBy("trip_id").agg(*(F.sum(c).alias(c) for c in names))
    counts = [F.when(located, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in counted.columns[1:]]
    return trips.join(counted, "trip_id", "left").select("trip_id", *TRIP_COLUMNS, *counts)
