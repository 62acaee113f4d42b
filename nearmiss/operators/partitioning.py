"""Partition counts for steps whose cost is not visible in their input size.

A neighbour search fans each query row out to many candidate pairs, so the
shuffle that feeds it is small while the work after it is large.  Adaptive
execution sizes partitions by shuffled bytes and would coalesce such a
shuffle into very few tasks; a repartition with an explicit count is left as
it is.  The count scales with the number of rows and never drops below the
cluster's default parallelism.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.sources.workspace import written


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    base = spark.sparkContext.defaultParallelism
    return max(base, math.ceil(max(rows, 1) / max(rows_per_task, 1)))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def day_salts(keys: DataFrame, day_col: str, rows_per_task: int) -> DataFrame:
    """Per day, how many salt buckets its rows need: ``ceil(rows / rows_per_task)``.

    One row per calendar day, so the table is small by construction and can
    be broadcast.  A hot day (even a third of all rows) is spread over as many
    tasks as its size needs, while ordinary days keep a single bucket.
    """
    buckets = F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task)).cast("int")
    return keys.groupBy(F.col(day_col).alias("_salt_day")).agg(buckets.alias("_salts"))


def split_hot_keys(
    many: DataFrame, few: DataFrame, keys: list[str], row_key: str, rows_per_task: int, weight: str | None = None, least: int = 1
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Prepare a join on ``keys`` so that a key with many rows spreads over several tasks.

    Returns both sides and the columns to join on. The rows of a key with over
    ``rows_per_task`` rows in ``many`` are dealt out by ``row_key``; the rows of
    ``few`` are copied for each share. ``weight`` names a column of ``many`` that
    says for how many rows each row counts, ``least`` the fewest shares of a key.
    The table of such keys is stored, so that Spark knows its size when it joins it.

    ``few`` often holds copies of its rows for several keys. Spark's estimates
    don't see them and would have the driver collect all of them for a broadcast,
    so the sides are to be merged.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    tasks = F.greatest(F.ceil(rows / F.lit(rows_per_task)), F.lit(least)).cast("int")
    hot = written(many.groupBy(keys).agg(tasks.alias("_tasks")).where("_tasks > 1"), "hot-keys")
    if hot.isEmpty():
        return many, few.hint("merge"), keys
    shares = F.coalesce("_tasks", F.lit(1))
    many = many.join(hot, keys, "left").withColumn("_share", F.pmod(F.xxhash64(row_key), shares).cast("int"))
    few = few.join(hot, keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return many.drop("_tasks"), few.drop("_tasks").hint("merge"), [*keys, "_share"]
