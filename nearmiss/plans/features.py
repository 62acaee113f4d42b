"""Feature tables: neighbour, calendar and label columns, then null handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearmiss.functions.temporal import calendar_columns
from nearmiss.operators import prepare
from nearmiss.operators.neighbors import NEIGHBOURS, nearest_accident_features, slot_columns
from nearmiss.sources.feeds import TRIP_COLUMNS
from nearmiss.sources.workspace import Workspace


def feature_table_columns(k: int = NEIGHBOURS) -> list[str]:
    """Columns of a training table with k neighbour slots, in order."""
    return ["trip_id", *TRIP_COLUMNS, *slot_columns(k=k), *calendar_columns(), "label"]


FEATURE_TABLE_COLUMNS = feature_table_columns()


def neighbour_calendar_rows(
    trips: DataFrame, accidents: DataFrame, workspace: Workspace, ties: bool = False, index=None, k: int = NEIGHBOURS
) -> DataFrame:
    """Nearest-accident columns plus the six calendar columns, one row per trip."""
    feats = nearest_accident_features(trips, accidents, workspace, k=k, ties=ties, index=index)
    return prepare.with_calendar(feats)


def training_table(
    trips: DataFrame,
    accidents: DataFrame,
    workspace: Workspace,
    *,
    literal: bool = False,
    rate: float = prepare.SAMPLE_RATE,
    index=None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """The model's training table, built from a sample of the trips.

    Trips are sampled *before* the neighbour search, so the expensive join
    only sees the sample.  Then calendar columns and the label are added.

    * default: drop rows missing a trip value or calendar part, then write
      99999 into empty neighbour slots;
    * ``literal=True``: shared ranks for equal distances, and drop every row
      with a null or NaN anywhere (so only trips with five complete
      neighbours survive and the fill finds nothing to fill).
    """
    sampled = prepare.sample_trips(trips, rate)
    rows = neighbour_calendar_rows(sampled, accidents, workspace, ties=literal, index=index, k=k)
    rows = prepare.with_label(rows).select(*feature_table_columns(k))
    if literal:
        rows = prepare.drop_incomplete(rows, None)
    else:
        rows = prepare.drop_incomplete(rows, prepare.required_columns())
    return prepare.fill_missing(rows, slot_columns(k=k))


def feature_vector_rows(model_table: DataFrame) -> DataFrame:
    """Assembled 26-slot feature arrays with the label."""
    from nearmiss.ml.model import assemble

    return assemble(model_table).select(F.col("features_array").alias("features"), "label")
