"""Places where accidents pile up: clusters by density, whatever their shape."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmiss.functions.geo import haversine_miles, usable_point
from nearmiss.operators.cells import cells_within, own_cell
from nearmiss.operators.connect import connected_groups
from nearmiss.operators.neighbors import located_accidents
from nearmiss.sources.workspace import written


def black_spots(accidents: DataFrame, *, radius: float = 0.05, least: int = 5) -> DataFrame:
    """Group accidents that lie close together, and tell them from scattered ones.

    An accident is core when at least ``least`` accidents, itself included, lie
    within ``radius`` miles. Core accidents that a chain of close core
    accidents connects form one black spot, which is named by its lowest core
    id. Any other accident within reach of a core one joins the spot of the
    nearest (at equal distance, of the lowest id). Returns ``accident_id``,
    ``black_spot`` (null for scattered accidents) and ``core``, one row per
    located accident. Accidents at NaN are scattered.

    Accidents at one point are counted there and go on as one. Cells are so
    small that all points in a cell are close to each other. A cell with
    ``least`` accidents therefore holds core ones only and is one link of the
    chain, without any of its pairs being formed; only points in thin cells are
    counted pair by pair.
    """
    size = radius / math.sqrt(2) * 0.9999
    located = located_accidents(accidents).select(
        "accident_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude")
    )
    points = located.where(usable_point("latitude", "longitude")).groupBy("latitude", "longitude").agg(F.min("accident_id").alias("point"), F.count(F.lit(1)).alias("n"))
    points = written(points.withColumn("cell", own_cell("latitude", "longitude", size)), "points")
    dense = points.groupBy("cell").agg((F.sum("n") >= least).alias("dense"))
    points = written(points.join(dense, "cell"), "points")

    around = points.where("not dense").select(
        F.col("point").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("n").alias("others"),
        F.explode(cells_within("latitude", "longitude", radius, size)).alias("cell"),
    )
    miles = F.round(haversine_miles("latitude", "longitude", "lat", "lon"), 6)
    # Each thin point with every point within reach, itself included.
    near = written(
        around.join(points, "cell").withColumn("miles", miles).where(F.col("miles") <= radius)
        .select("other", "others", "point", "n", "dense", "miles"),
        "near",
    )
    thin_cores = near.groupBy(F.col("other").alias("point")).agg(F.sum("n").alias("within")).where(F.col("within") >= least)
    thin_cores = written(thin_cores.select("point"), "cores")
    cores = written(
        points.where("dense").select("point", "cell", "latitude", "longitude").unionByName(
            points.where("not dense").join(thin_cores, "point").select("point", "cell", "latitude", "longitude")
        ),
        "cores",
    )

    # All core points of a cell are close to each other, so cells are what chains connect.
    cells = cores.groupBy("cell").agg(F.min("point").alias("node"))
    reach = cores.select(
        F.col("cell").alias("from"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.explode(cells_within("latitude", "longitude", radius, size)).alias("cell"),
    ).where(F.struct("from.cy", "from.cx") < F.struct("cell.cy", "cell.cx"))
    touching = reach.join(cores, "cell").where(miles <= radius).select("from", "cell").distinct()
    links = touching.join(cells, "cell").select(F.col("from").alias("cell"), F.col("node").alias("b")).join(cells, "cell")
    groups = connected_groups(links.select("node", "b")).toDF("node", "leader")
    spots = cores.join(cells, "cell").join(groups, "node", "left").select(
        "point", F.coalesce("leader", "node").alias("black_spot"), F.lit(True).alias("core")
    )
    spots = written(spots, "spots")

    edge = (
        near.join(spots, "point")
        .groupBy(F.col("other").alias("point")).agg(F.min_by("black_spot", F.struct("miles", "point")).alias("black_spot"))
        .join(spots.select("point"), "point", "left_anti")
        .withColumn("core", F.lit(False))
    )
    found = spots.unionByName(edge)
    by_point = points.join(found, "point", "left").select("latitude", "longitude", "black_spot", "core")
    return located.join(by_point, ["latitude", "longitude"], "left").select(
        "accident_id", "black_spot", F.coalesce("core", F.lit(False)).alias("core")
    )
