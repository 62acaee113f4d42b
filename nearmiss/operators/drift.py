"""How the values of a monthly feed move from one file to the next."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearmiss.functions.temporal import with_calendar_features
from nearmiss.operators.prepare import with_label
from nearmiss.operators.quality import file_month
from nearmiss.sources.feeds import conform_trips, normalize_columns
from nearmiss.sources.workspace import written

MEASURES = (
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_distance", "label",
    "pickup_datetime_day_of_week", "pickup_datetime_hour_of_day",
)
#: Size of the sketches: ranks read from one are off by less than 0.0005 of all values.
SKETCH_SIZE = 16_384
#: A month goes into the comparison as so many of its values, evenly spaced by rank.
STEPS = 2_000


def _quantiles(sketch: str, ranks: Column) -> Column:
    return F.call_function("kll_sketch_get_quantile_double", F.col(sketch), ranks)


def _largest_gaps(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per row of two arrays of ``STEPS`` values: the largest difference in the share of values up to any number."""
    sides = F.array(*(F.struct(F.col(c).alias("points"), F.lit(w).alias("weight")) for c, w in (("now", 1), ("before", -1))))
    points = pairs.select(*keys, F.inline(sides)).select(*keys, "weight", F.explode("points").alias("value"))
    steps = points.groupBy(*keys, "value").agg(F.sum("weight").alias("step"))
    ahead = steps.withColumn("ahead", F.sum("step").over(Window.partitionBy(*keys).orderBy("value")))
    return ahead.groupBy(*keys).agg((F.max(F.abs("ahead")) / STEPS).alias("gap"))


def monthly_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """Compare each monthly file with the feed's file before it, measure by measure.

    One row per feed, month with rows and measure in ``MEASURES``: ``values``
    (rows that have one; repeats count, nulls and NaN don't), their ``median``,
    and ``gap``, the largest difference between the two months' shares of
    values up to any number (0: alike, 1: apart). It is within 0.002 of the
    exact one. ``gap`` is null for a first month and where either month has no
    values. Rows whose file name holds no month have a null month and are a
    group of their own, which comes first.

    Every task sketches its rows and the sketches merge, so no month is sorted
    or gathered in one place.
    """
    parts = []
    for name, raw in feeds.items():
        rows = with_label(with_calendar_features(conform_trips(normalize_columns(raw), ["source_file"]), "pickup_datetime"))
        values = [F.col(m).cast("double").alias(m) for m in MEASURES]
        parts.append(rows.select(F.lit(name).alias("feed"), file_month().alias("month"), *values))
    usable = {m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES}
    months = reduce(DataFrame.unionByName, parts).groupBy("feed", "month").agg(
        *(F.count(v).alias(f"n_{m}") for m, v in usable.items()),
        *(F.call_function("kll_sketch_agg_double", v, F.lit(SKETCH_SIZE)).alias(f"sketch_{m}") for m, v in usable.items()),
    )
    each = F.array(
        *(F.struct(F.lit(m).alias("measure"), F.col(f"n_{m}").alias("values"), F.col(f"sketch_{m}").alias("sketch")) for m in MEASURES)
    )
    keys = ["feed", "month", "measure"]
    middles = F.lit((np.arange(STEPS) + 0.5) / STEPS)
    before = Window.partitionBy("feed", "measure").orderBy("month")
    rows = written(
        months.select("feed", "month", F.inline(each)).select(
            *keys, "values",
            F.when(F.col("values") > 0, _quantiles("sketch", F.lit(0.5))).alias("median"),
            F.when(F.col("values") > 0, _quantiles("sketch", middles)).alias("now"),
        ).withColumn("before", F.lag("now").over(before)),
        "drift",
    )
    gaps = _largest_gaps(rows.where("now is not null and before is not null"), keys)
    same = [F.equal_null(f"r.{k}", f"g.{k}") for k in keys]
    return rows.alias("r").join(gaps.alias("g"), same, "left").select("r.feed", "r.month", "r.measure", "values", "median", "gap")
