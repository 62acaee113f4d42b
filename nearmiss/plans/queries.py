"""Named jobs over a source folder, one function per report or table.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
raw feeds as Parquet (``yellow_trips``, ``green_trips``, ``collisions``,
``feed_layouts``), and returns a lazy DataFrame.  Tables that must not change
between jobs (trips with their ids, accidents, the training table, the fitted
model) are staged once in the session's workspace and reused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearmiss.functions.geo import haversine_miles
from nearmiss.ml import model as M
from nearmiss.operators import neighbors as N
from nearmiss.operators import black_spots, drift, en_route, prepare, quality, recovery, summary, traffic
from nearmiss.plans import features as FT
from nearmiss.plans.tables import Sources
from nearmiss.sources import feeds
from nearmiss.sources.feeds import TRIP_COLUMNS

TRIP_TABLE_COLUMNS = ["trip_id", *TRIP_COLUMNS]


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# -- loading -----------------------------------------------------------------


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw header field of each known feed layout and its project name."""
    return feeds.normalize_headers(_src(spark, source_dir).raw("feed_layouts"))


def validate_feed_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per layout: declared columns missing after normalising, colliding names."""
    return feeds.validate_layouts(_src(spark, source_dir).raw("feed_layouts"))


def union_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow and green feeds stacked by name over their shared columns."""
    s = _src(spark, source_dir)
    return feeds.union_feeds(s.raw("yellow_trips"), s.raw("green_trips"))


def load_trip_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed trips table with stored 64-bit ids."""
    return _src(spark, source_dir).trips()


def load_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed accidents table, one row per report number."""
    return _src(spark, source_dir).accidents()


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, distinct trip ids and null trip ids of the trips table."""
    return (
        _src(spark, source_dir)
        .trips()
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("trip_id").alias("distinct_ids"),
            F.count(F.when(F.col("trip_id").isNull(), 1)).alias("null_ids"),
        )
    )


def parse_accident_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct accident date text and the midnight it names (or null)."""
    return feeds.distinct_date_parses(_src(spark, source_dir).raw("collisions"))


def bad_collision_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents quarantined for a missing or unreadable date (stored side table)."""
    return _src(spark, source_dir).bad_dates()


def ingest_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed trip file: rows, in-month, earlier and later pickups, no point."""
    s = _src(spark, source_dir)
    return summary.ingest_file_summary({"yellow": s.raw("yellow_trips"), "green": s.raw("green_trips")})


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count of each raw table."""
    s = _src(spark, source_dir)
    return summary.row_counts({t: s.raw(t) for t in ("yellow_trips", "green_trips", "collisions")})


# -- scalar features ---------------------------------------------------------


def haversine_trip_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle miles between each trip's pickup and drop-off points."""
    t = _src(spark, source_dir).trips()
    return t.withColumn(
        "great_circle_miles",
        haversine_miles("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    )


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day of week, hour and month of both trip timestamps."""
    return prepare.with_calendar(_src(spark, source_dir).trips())


def trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with their duration label in whole seconds."""
    return prepare.with_label(_src(spark, source_dir).trips())


def sample_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of the stored trips."""
    return prepare.sample_trips(_src(spark, source_dir).trips())


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip labelled 'train' (70%) or 'test', independent of the sample."""
    return prepare.with_split(_src(spark, source_dir).trips())


# -- accidents and pairs -----------------------------------------------------


def located_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents with both coordinates and a parsed date."""
    return N.located_accidents(_src(spark, source_dir).accidents())


def same_day_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with every located accident of its pickup date."""
    s = _src(spark, source_dir)
    return N.same_day_pairs(s.trips(), s.accidents())


def pair_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-day pairs with the pickup-to-accident distance in miles."""
    s = _src(spark, source_dir)
    return N.pair_distances(s.trips(), s.accidents())


def distance_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's same-day accidents numbered nearest first, ties by id."""
    s = _src(spark, source_dir)
    return N.ranked_pairs(s.trips(), s.accidents())


def nearest_topk_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's accidents up to shared rank 5."""
    s = _src(spark, source_dir)
    return N.nearest_pairs_with_ties(s.trips(), s.accidents(), index=s.accident_index)


def daily_pair_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: trips, located accidents and the pairs they would make."""
    s = _src(spark, source_dir)
    return N.daily_pair_fanout(s.trips(), s.accidents())


# -- neighbour features (grid search) ----------------------------------------


def nearest_accident_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip: distance, deaths and injuries of the 5 nearest same-day accidents."""
    s = _src(spark, source_dir)
    return N.nearest_accident_features(s.trips(), s.accidents(), s.workspace, index=s.accident_index())


def nearest_accident_features_rank_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """As nearest_accident_features with shared ranks that leave empty slots."""
    s = _src(spark, source_dir)
    return N.nearest_accident_features(s.trips(), s.accidents(), s.workspace, ties=True, index=s.accident_index())


def nearest_accidents_before_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbour features counting only accidents at or before the pickup."""
    s = _src(spark, source_dir)
    index = s.accident_index(before_event=True)
    return N.nearest_accident_features(s.trips(), s.accidents(), s.workspace, before_event=True, index=index)


def nearest_accidents_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbour features of the drop-off point on the drop-off date."""
    s = _src(spark, source_dir)
    return N.nearest_accident_features(s.trips(), s.accidents(), s.workspace, end="dropoff", index=s.accident_index())


def approx_nearest_accident_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbour features naming each slot's accident.

    The grid search is exact, so it meets any error allowance; it scores
    only the pairs of each query's 3x3 block on dense days.
    """
    s = _src(spark, source_dir)
    return N.nearest_accident_features(s.trips(), s.accidents(), s.workspace, with_ids=True, index=s.accident_index())


def nearest_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's 5 nearest same-day accidents as rows."""
    s = _src(spark, source_dir)
    return N.nearest_accident_rows(s.trips(), s.accidents(), s.workspace, index=s.accident_index())


def rank_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared-rank neighbours as wide rows, for trips with any candidate."""
    s = _src(spark, source_dir)
    return N.rank_pivot(s.trips(), s.accidents(), s.workspace, index=s.accident_index())


def trip_neighbour_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by number of filled neighbour slots, 0 to 5."""
    return N.neighbour_counts(nearest_accident_features(spark, source_dir))


def accidents_within_radius(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip: same-day accidents within 2 miles and their casualties."""
    s = _src(spark, source_dir)
    return N.accidents_within_radius(s.trips(), s.accidents(), 2.0)


def accidents_on_the_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents of the last hour between the pickup and the drop-off of each trip."""
    s = _src(spark, source_dir)
    return en_route.accidents_on_the_way(s.trips(), s.accidents())


def traffic_before_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip: number and speed of the trips around its pickup that ended in the hour before."""
    return traffic.traffic_before_pickup(_src(spark, source_dir).trips())


def recovered_accident_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents without coordinates get a point from other reports of the same place."""
    return recovery.recovered_points(_src(spark, source_dir).raw("collisions"))


def accident_black_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places where accidents pile up, and which accidents belong to them."""
    return black_spots.black_spots(_src(spark, source_dir).accidents())


# -- null handling over all trips -------------------------------------------


def _all_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return FT.neighbour_calendar_rows(s.trips(), s.accidents(), s.workspace, index=s.accident_index())


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows with every trip value and calendar part present."""
    return prepare.drop_incomplete(_all_rows(spark, source_dir), prepare.required_columns())


def drop_incomplete_all_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows with no null or NaN in any column."""
    return prepare.drop_incomplete(_all_rows(spark, source_dir), None)


def fill_sentinel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete feature rows with neighbour gaps set to 99999."""
    return prepare.fill_missing(drop_incomplete(spark, source_dir))


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.with_label(fill_sentinel(spark, source_dir)).select(*FT.FEATURE_TABLE_COLUMNS)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 26 model inputs of every complete row, as one array, with the label."""
    return FT.feature_vector_rows(_model_rows(spark, source_dir))


def index_categoricals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorical model inputs (at most 20 values) and their ordinal indices."""
    rows = _model_rows(spark, source_dir)
    return M.category_table(spark, M.fit_categories(M.assemble(rows)), M.feature_columns(rows))


# -- volumes -----------------------------------------------------------------


def daily_trip_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trips per calendar day of pickup."""
    return summary.daily_volume(_src(spark, source_dir).trips(), "pickup_datetime", "trip_id", unique=True)


def daily_accident_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accidents per calendar day of the parsed date."""
    return summary.daily_volume(_src(spark, source_dir).accidents(), "accident_timestamp", "accident_id")


def approx_daily_trip_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trips per day (HyperLogLog++)."""
    return summary.approx_daily_volume(_src(spark, source_dir).trips(), "pickup_datetime", "trip_id")


def approx_feature_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the all-trips feature table without building it.

    The feature table has exactly one row per stored trip, so the count of
    the trips table (answered from Parquet metadata) is the count.
    """
    return _src(spark, source_dir).trips().agg(F.count(F.lit(1)).alias("rows"))


# -- the model ---------------------------------------------------------------


# -- data quality ------------------------------------------------------------


def unique_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip rows without their copies, with the number of copies."""
    s = _src(spark, source_dir)
    return quality.unique_trips({"yellow": s.raw("yellow_trips"), "green": s.raw("green_trips")})


def late_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that arrive after their pickup's month, and what they make stale."""
    s = _src(spark, source_dir)
    return quality.late_rows({"yellow": s.raw("yellow_trips"), "green": s.raw("green_trips")})


def monthly_feed_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a month's trip file differs from the one before in the values the model learns from."""
    s = _src(spark, source_dir)
    return drift.monthly_drift({"yellow": s.raw("yellow_trips"), "green": s.raw("green_trips")})


def accident_hotspot_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and nearby pickups per day and grid cell."""
    s = _src(spark, source_dir)
    return quality.hotspot_days(s.trips(), s.accidents())


def feature_coverage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month: trips, full and empty neighbour sets, mean nearest miles."""
    return summary.feature_coverage(nearest_accident_features(spark, source_dir))


def trip_label_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips with an impossible duration or speed, and why."""
    return prepare.label_outliers(_src(spark, source_dir).trips())
