"""Counts and volume series over the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and exact row count, rows of nulls included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _day_start(ts: str) -> F.Column:
    return F.to_date(F.col(ts)).cast("timestamp_ntz")


def daily_volume(df: DataFrame, ts_col: str, id_col: str, unique: bool = False) -> DataFrame:
    """Distinct ids per calendar day of ``ts_col``; days without rows are absent.

    ``window_start`` is the day's midnight.  The distinct count is planned as
    a partial aggregate on (day, id) first, so a hot day is spread by id
    before the final per-day count.  ``unique`` says that no id occurs twice:
    then rows are counted, and only one small count per day is shuffled.
    """
    ids = F.count(id_col) if unique else F.count_distinct(id_col)
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(_day_start(ts_col).alias("window_start"))
        .agg(ids.alias("count_distinct"))
    )


def approx_daily_volume(df: DataFrame, ts_col: str, id_col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per day (relative error ~``rsd``).

    One small sketch per day and partition; no shuffle of the ids themselves.
    """
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(_day_start(ts_col).alias("window_start"))
        .agg(F.approx_count_distinct(id_col, rsd).alias("approx_distinct"))
    )


def ingest_file_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and source file: rows, pickups in the file's month, earlier,
    later, and rows without a usable pickup point.

    ``feeds`` maps a feed name to its raw table (normalised or not); the file
    month is the ``yyyy-MM`` in ``source_file``.
    """
    from nearmiss.sources.feeds import normalize_columns

    parts = []
    for feed, raw in feeds.items():
        df = normalize_columns(raw)
        month = F.try_to_date(
            F.concat(F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1), F.lit("-01")), "yyyy-MM-dd"
        )
        start = month.cast("timestamp_ntz")
        end = F.add_months(month, 1).cast("timestamp_ntz")
        ts = F.col("pickup_datetime")
        no_point = F.col("pickup_latitude").isNull() | F.col("pickup_longitude").isNull()
        parts.append(
            df.groupBy(F.lit(feed).alias("feed"), "source_file").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when((ts >= start) & (ts < end), 1)).alias("in_month"),
                F.count(F.when(ts < start, 1)).alias("earlier"),
                F.count(F.when(ts >= end, 1)).alias("later"),
                F.count(F.when(no_point, 1)).alias("no_pickup_point"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def feature_coverage(features: DataFrame, k: int = 5, prefix: str = "pickup_to_accident") -> DataFrame:
    """Per pickup month: trips, trips with all k neighbours, trips with none,
    and the mean distance to the nearest accident.

    A drop in coverage or a jump in distance shows a feed problem (missing
    collision exports, a broken date format) before it reaches the model.
    """
    filled = sum(F.when(F.col(f"{prefix}_{i}").isNotNull(), 1).otherwise(0) for i in range(1, k + 1))
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("month")
    return (
        features.where(F.col("pickup_datetime").isNotNull())
        .groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(filled == k, 1)).alias("full_neighbours"),
            F.count(F.when(filled == 0, 1)).alias("no_neighbours"),
            F.avg(f"{prefix}_1").alias("mean_nearest_miles"),
        )
    )
