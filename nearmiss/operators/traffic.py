"""How fast traffic was moving around a pickup just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearmiss.operators.prepare import MAX_SPEED_MPH, MAX_TRIP_SECONDS, with_label
from nearmiss.operators.quality import grid_line
from nearmiss.sources.feeds import TRIP_COLUMNS

HOUR = 3_600_000_000
SUMS = {"trips": "recent_trips", "miles": "recent_miles", "seconds": "recent_seconds"}


def traffic_before_pickup(trips: DataFrame) -> DataFrame:
    """Add to each trip the trips that ended in the hour before its pickup and had started in the same cell.

    ``recent_trips`` is their number and ``recent_mph`` their miles over their
    hours, null if there are none. Only trips with a plausible duration and
    speed count; every trip with a pickup point gets both columns. Cells
    measure 0.01 degrees. Both columns are null without a pickup point.

    Sums run along the time within each cell and hour. A trip reads the sum at
    its pickup and takes off the sum an hour earlier, so no pairs are formed and
    a busy cell is spread over as many tasks as it has hours.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'"), F.col("at"))
    rows = with_label(trips).withColumns({"cy": grid_line("pickup_latitude"), "cx": grid_line("pickup_longitude")})
    rows = rows.where("cy is not null and cx is not null")
    plausible = (
        F.col("label").between(1, MAX_TRIP_SECONDS) & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= F.col("label") * MAX_SPEED_MPH / 3600)
    )
    ended = rows.where(plausible).select("cy", "cx", F.col("dropoff_datetime").alias("at"), "trip_distance", "label")
    ended = ended.withColumn("at", micros).select(
        "cy", "cx", "at", F.explode(F.array(F.floor(F.col("at") / HOUR), F.floor(F.col("at") / HOUR) + 1)).alias("hour"),
        F.lit(1).alias("trips"), F.col("trip_distance").alias("miles"), F.col("label").alias("seconds"),
    )
    asked = rows.select("trip_id", "cy", "cx", F.col("pickup_datetime").alias("at")).withColumn("at", micros)
    asked = asked.where("at is not null").withColumn("hour", F.floor(F.col("at") / HOUR)).select(
        "trip_id", "cy", "cx", "hour", F.inline(F.array(
            F.struct(F.col("at").alias("at"), F.lit(1).alias("sign")), F.struct((F.col("at") - HOUR).alias("at"), F.lit(-1).alias("sign"))
        ))
    )
    earlier = Window.partitionBy("cy", "cx", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    along = asked.unionByName(ended, allowMissingColumns=True).select(
        "trip_id", "sign", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in SUMS)
    )
    recent = along.where("sign is not null").groupBy("trip_id").agg(
        *(F.sum(F.col(c) * F.col("sign")).alias(name) for c, name in SUMS.items())
    )
    mph = F.when(F.col("recent_trips") > 0, F.col("recent_miles") / (F.col("recent_seconds") / 3600))
    return trips.join(recent, "trip_id", "left").select("trip_id", *TRIP_COLUMNS, "recent_trips", mph.alias("recent_mph"))
