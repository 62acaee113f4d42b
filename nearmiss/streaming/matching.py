"""Match trips with fresh accidents near their pickup while both still arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmiss.functions.geo import haversine_miles, usable_point
from nearmiss.operators.cells import cells_within, own_cell
from nearmiss.operators.partitioning import session_settings
from nearmiss.operators.slowdown import time_slot
from nearmiss.streaming.ingest import append_to_parquet

#: Waiting rows are kept on the executors' disks, since months of trips don't fit in their memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


def _event_time(wall_clock: str) -> Column:
    """A wall-clock time as event time, read as UTC so that no clock change shifts it."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(wall_clock)))


def fresh_accident_matches(
    trips: DataFrame,
    accidents: DataFrame,
    *,
    miles: float = 0.5,
    minutes: int = 30,
    trips_late: str = "93 days",
    accidents_late: str = "62 days",
) -> DataFrame:
    """Pairs of a trip and an accident at most ``minutes`` before its pickup and ``miles`` from it.

    Both sides may be streams, tables, or one of each, and the pairs are the
    same. ``accidents`` has ``accident_id``, ``accident_moment``, ``latitude``
    and ``longitude``. Repeated trips match each; rows without a point or time
    match nothing.

    In a stream either row of a pair may come first and waits for the other.
    ``trips_late`` and ``accidents_late`` say how far a row's time may lie
    behind the latest one seen on its side. Rows that are older than that on
    both sides are forgotten, and come too late if they arrive.
    """
    trips = trips.where(usable_point("pickup_latitude", "pickup_longitude") & F.col("pickup_datetime").isNotNull())
    starts = trips.select(
        "pickup_datetime", "pickup_longitude", "pickup_latitude", _event_time("pickup_datetime").alias("picked_up"),
        time_slot(F.col("pickup_datetime"), minutes).alias("slot"),
        own_cell("pickup_latitude", "pickup_longitude", miles).alias("cell"),
    ).withWatermark("picked_up", trips_late)

    own = time_slot(F.col("accident_moment"), minutes)
    events = accidents.where(usable_point("latitude", "longitude") & F.col("accident_moment").isNotNull()).select(
        "accident_id", "accident_moment", "latitude", "longitude", _event_time("accident_moment").alias("happened"),
        F.explode(F.array(own, own + 1)).alias("near_slot"),
    )
    events = events.withColumn("near_cell", F.explode(cells_within("latitude", "longitude", miles, miles)))
    events = events.withWatermark("happened", accidents_late)

    distance = haversine_miles("pickup_latitude", "pickup_longitude", "latitude", "longitude")
    in_time = F.expr(f"picked_up >= happened AND picked_up < happened + INTERVAL {int(minutes)} MINUTES")
    same_place = (F.col("slot") == F.col("near_slot")) & (F.col("cell") == F.col("near_cell"))
    return starts.join(events, same_place & in_time).withColumn("pickup_to_accident", distance).where(
        F.round("pickup_to_accident", 6) <= miles
    ).select("accident_id", "accident_moment", "pickup_datetime", "pickup_longitude", "pickup_latitude", "pickup_to_accident")


def follow_accident_matches(trips: DataFrame, accidents: DataFrame, table: str, checkpoint: str, **options) -> None:
    """Add the matches of all rows that arrived since the last run to a Parquet table, each once.

    Both inputs are streams. Progress and waiting rows live in ``checkpoint``.
    ``options`` are those of :func:`fresh_accident_matches`.
    """
    with session_settings(trips.sparkSession, DISK_STATE):
        append_to_parquet(fresh_accident_matches(trips, accidents, **options), table, checkpoint)
