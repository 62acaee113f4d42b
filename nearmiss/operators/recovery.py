"""Points for accidents that were reported without one, from other reports of the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmiss.functions.geo import usable_point
from nearmiss.operators.slowdown import grouped_medians
from nearmiss.sources.feeds import normalize_columns


def _place_text(name: str) -> Column:
    """A text in lower case without outer or repeated spaces; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(F.col(name).cast("string")), " +", " "))
    return F.when(text != "", text)


def _median_points(reported: DataFrame, place: str) -> DataFrame:
    """The median latitude and longitude of the reports at each place."""
    known = reported.where(F.col(place).isNotNull())
    sides = [grouped_medians(known, [place], c).select(place, F.col("median").alias(f"{place}_{c}")) for c in ("latitude", "longitude")]
    return sides[0].join(sides[1], place)


def recovered_points(collisions: DataFrame, key: str = "unique_key") -> DataFrame:
    """Every accident with a point, taken from other reports where its own is missing.

    Returns ``accident_id``, ``latitude``, ``longitude`` and ``source``. An
    accident with both coordinates keeps them (``report``). Any other gets the
    median point of the reports at the same crossing, the two street names in
    either order (``crossing``), or else with the same zip code (``zip_code``),
    or none (``none``). Recovered points never serve to recover others. Street
    names and zip codes agree whatever their case and spacing; missing ones
    match nothing. A report that the feed repeats counts once.
    """
    rows = normalize_columns(collisions).dropDuplicates([key])
    one, other = _place_text("on_street_name"), _place_text("cross_street_name")
    both = one.isNotNull() & other.isNotNull()
    rows = rows.select(
        F.col(key).cast("long").alias("accident_id"), "latitude", "longitude",
        F.when(both, F.struct(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))).alias("crossing"),
        _place_text("zip_code").alias("zip_code"),
    )
    usable = usable_point("latitude", "longitude")
    reported = rows.where(usable)
    found = rows.where(~usable).drop("latitude", "longitude")
    for place in ("crossing", "zip_code"):
        found = found.join(_median_points(reported, place), place, "left")
    source = F.when(F.col("crossing_latitude").isNotNull(), "crossing").when(F.col("zip_code_latitude").isNotNull(), "zip_code")
    found = found.select(
        "accident_id",
        *(F.coalesce(f"crossing_{c}", f"zip_code_{c}").alias(c) for c in ("latitude", "longitude")),
        F.coalesce(source, F.lit("none")).alias("source"),
    )
    return reported.select("accident_id", "latitude", "longitude", F.lit("report").alias("source")).unionByName(found)
