"""Reports on copies, late rows and hot spots in the trip and accident tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmiss.sources.feeds import conform_trips, normalize_columns

CELLS_PER_DEGREE = 100


def file_month() -> Column:
    """First day of the month that ``source_file`` names as yyyy-MM; null if it names none."""
    return F.try_to_date(F.concat(F.regexp_extract("source_file", "([0-9]{4}-[0-9]{2})", 1), F.lit("-01")), "yyyy-MM-dd")


def unique_trips(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per set of trip rows that are equal in every column but ``source_file``.

    ``source_file`` is the first in text order and ``copies`` their number.
    Copies meet by a hash of all columns, so no feed needs a key, and partial
    counts keep a row with very many copies from meeting in one task.
    """
    parts = []
    for name, raw in feeds.items():
        rows = normalize_columns(raw)
        same = [c for c in rows.columns if c != "source_file"]
        once = rows.groupBy(*same).agg(
            F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies")
        )
        parts.append(conform_trips(once, ["source_file", "copies"]).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def late_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and file month: rows whose pickup lies before that month, and earlier rows of the same days.

    ``rows_to_redo`` counts the rows that files of earlier months had already
    brought for the days of the late rows. Rows are first counted per file
    month and day, so only those small counts are joined.
    """
    parts = []
    for name, raw in feeds.items():
        parts.append(
            conform_trips(normalize_columns(raw), ["source_file"]).groupBy(
                F.lit(name).alias("feed"), file_month().alias("file_month"), F.to_date("pickup_datetime").alias("day")
            ).agg(F.count(F.lit(1)).alias("rows"))
        )
    counts = reduce(DataFrame.unionByName, parts)
    late = F.col("day") < F.col("file_month")
    sizes = counts.groupBy("feed", "file_month").agg(
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).alias("late_rows"),
        F.count(F.when(late, 1)).alias("late_days"),
        F.min(F.when(late, F.col("day"))).alias("oldest_day"),
    )
    before = counts.select(
        "feed", "day", F.col("file_month").alias("earlier_month"), F.col("rows").alias("earlier_rows")
    )
    redo = counts.where(late).join(before, ["feed", "day"]).where("earlier_month < file_month")
    redo = redo.groupBy("feed", "file_month").agg(F.sum("earlier_rows").alias("rows_to_redo"))
    return sizes.join(redo, ["feed", "file_month"], "left").select(
        *sizes.columns, F.coalesce("rows_to_redo", F.lit(0)).alias("rows_to_redo")
    )


def grid_line(degrees: str) -> Column:
    """Grid line at or below a coordinate; null for NaN and infinity, which have no cell."""
    scaled = F.col(degrees) * CELLS_PER_DEGREE
    return F.when(F.abs(scaled) < 1e15, F.floor(scaled))


def hotspot_days(trips: DataFrame, accidents: DataFrame) -> DataFrame:
    """Per day and cell of 0.01 degrees with an accident: accidents, trips picked up in its 3 x 3 block, and pairs.

    Trips and accidents are counted per cell before anything is joined, so a
    crowded cell is a single row.
    """
    def counted(rows: DataFrame, day: str, latitude: str, longitude: str, name: str) -> DataFrame:
        cells = rows.select(F.to_date(day).alias("day"), grid_line(latitude).alias("cell_lat"), grid_line(longitude).alias("cell_lon"))
        return cells.dropna().groupBy("day", "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias(name))

    hot = counted(accidents, "accident_timestamp", "latitude", "longitude", "accidents")
    near = counted(trips, "pickup_datetime", "pickup_latitude", "pickup_longitude", "trips")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    block = near.withColumn("up", F.explode(steps)).withColumn("right", F.explode(steps)).groupBy(
        "day", (F.col("cell_lat") + F.col("up")).alias("cell_lat"), (F.col("cell_lon") + F.col("right")).alias("cell_lon")
    ).agg(F.sum("trips").alias("trips"))
    found = hot.join(block, ["day", "cell_lat", "cell_lon"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    return found.withColumn("pairs", F.col("accidents") * F.col("trips"))
