"""Sampling, splitting, labels and null handling for the training table.

Sample and split draw a uniform number from a hash of the row's key and a
salt, so they are repeatable over the stored table, independent of
partitioning, and survive task retries unchanged.  The two use different
salts, so the sample is not all on one side of the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearmiss.functions.temporal import calendar_columns, duration_seconds, with_calendar_features
from nearmiss.operators.neighbors import slot_columns
from nearmiss.sources.feeds import TRIP_COLUMNS

# Share of trips kept before the neighbour join.
SAMPLE_RATE = 0.1
# Share of training rows in the split.
TRAIN_SHARE = 0.7
# Code written into numeric gaps that remain after the null drop.
MISSING_CODE = 99999

SAMPLE_SALT = "sample:1"
SPLIT_SALT = "split:1"

_TWO_32 = 4294967296.0


def uniform_draw(key: Column | str, salt: str) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``salt`` (64-bit xxhash)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(2**32)).cast("double") / F.lit(_TWO_32)


def sample_trips(trips: DataFrame, rate: float = SAMPLE_RATE, salt: str = SAMPLE_SALT, key: str = "trip_id") -> DataFrame:
    """Keep each row independently with probability ``rate``."""
    return trips.where(uniform_draw(key, salt) < F.lit(rate))


def split_column(train: float = TRAIN_SHARE, salt: str = SPLIT_SALT, key: str = "trip_id") -> Column:
    """``'train'`` with probability ``train``, else ``'test'``."""
    return F.when(uniform_draw(key, salt) < F.lit(train), F.lit("train")).otherwise(F.lit("test"))


def with_split(df: DataFrame, train: float = TRAIN_SHARE, salt: str = SPLIT_SALT, key: str = "trip_id") -> DataFrame:
    return df.withColumn("split", split_column(train, salt, key))


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label``: whole seconds from pickup to drop-off; zero and negative kept."""
    return df.withColumn("label", duration_seconds("pickup_datetime", "dropoff_datetime"))


def with_calendar(df: DataFrame) -> DataFrame:
    return with_calendar_features(with_calendar_features(df, "pickup_datetime"), "dropoff_datetime")


def required_columns() -> list[str]:
    """The seven trip columns and six calendar columns a row must have."""
    return [*TRIP_COLUMNS, *calendar_columns()]


def drop_incomplete(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any required column.

    ``required=None`` drops on every column, as a literal ``na.drop()`` does:
    then any trip with an empty neighbour slot is lost as well.
    """
    return df.na.drop(how="any", subset=required)


def fill_missing(df: DataFrame, columns: list[str] | None = None, code: int = MISSING_CODE) -> DataFrame:
    """Replace nulls and NaNs in the numeric ``columns`` with ``code``."""
    return df.na.fill(code, subset=columns or slot_columns())


# Label range checks: longest plausible trip, fastest plausible average speed
# and the longest plausible metered distance.
MAX_TRIP_SECONDS = 86_400
MAX_SPEED_MPH = 100.0
MAX_TRIP_MILES = 1_000.0


def label_outliers(trips: DataFrame) -> DataFrame:
    """Trips whose duration label or implied speed cannot be right, with the reason.

    Reasons are checked in a fixed order: ``non_positive_duration``,
    ``longer_than_a_day``, ``absurd_distance``, ``too_fast``.  Kept apart
    (not dropped) so the model's label can be range-checked before training.
    """
    labelled = with_label(trips)
    hours = F.col("label") / F.lit(3600.0)
    speed = F.when(F.col("label") > 0, F.col("trip_distance") / hours)
    reason = (
        F.when(F.col("label") <= 0, F.lit("non_positive_duration"))
        .when(F.col("label") > MAX_TRIP_SECONDS, F.lit("longer_than_a_day"))
        .when(F.col("trip_distance") > MAX_TRIP_MILES, F.lit("absurd_distance"))
        .when(speed > MAX_SPEED_MPH, F.lit("too_fast"))
    )
    return (
        labelled.select("trip_id", "pickup_datetime", "trip_distance", "label", speed.alias("speed_mph"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
