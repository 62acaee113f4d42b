"""Calendar parts, durations and date/time text parsing.

All timestamps are wall-clock ``timestamp_ntz`` values, so none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accident dates: one or two digit month and day, four digit year, nothing else.
MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Accident times: hour 0-23 in one or two digits, ':', minute 00-59.
HOUR_MINUTE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts: Column | str) -> Column:
    """ISO day of week, Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def with_calendar_features(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``{ts}_day_of_week``, ``{ts}_hour_of_day`` and ``{ts}_month_of_year``."""
    ts = F.col(ts_col)
    return df.withColumns(
        {
            f"{ts_col}_day_of_week": day_of_week(ts),
            f"{ts_col}_hour_of_day": F.hour(ts).cast("int"),
            f"{ts_col}_month_of_year": F.month(ts).cast("int"),
        }
    )


def calendar_columns(ts_cols=("pickup_datetime", "dropoff_datetime")) -> list[str]:
    """Names of the calendar columns added for the given timestamp columns."""
    return [f"{c}_{part}" for c in ts_cols for part in ("day_of_week", "hour_of_day", "month_of_year")]


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))
    one = F.lit(1_000_000)
    return ((micros - F.pmod(micros, one)) / one).cast("long")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, each end floored to a second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def parse_month_day_year(text: Column | str) -> Column:
    """Midnight of an ``M/d/yyyy`` date, or null for any other text or a day
    that does not exist (``02/30/2016``, ``6/30/16``, ``2016-03-12``, ``N/A``)."""
    text = _col(text)
    ok = text.rlike(MONTH_DAY_YEAR)
    year = F.regexp_extract(text, MONTH_DAY_YEAR, 3).cast("int")
    month = F.regexp_extract(text, MONTH_DAY_YEAR, 1).cast("int")
    day = F.regexp_extract(text, MONTH_DAY_YEAR, 2).cast("int")
    zero = F.lit(0)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, zero, zero, zero))


def minute_of_day(text: Column | str) -> Column:
    """Minutes after midnight of an ``H:mm`` time text, or null."""
    text = _col(text)
    ok = text.rlike(HOUR_MINUTE)
    hours = F.regexp_extract(text, HOUR_MINUTE, 1).cast("int")
    minutes = F.regexp_extract(text, HOUR_MINUTE, 2).cast("int")
    return F.when(ok, hours * 60 + minutes)


def add_minutes(ts: Column | str, minutes: Column) -> Column:
    """``ts`` plus a whole number of minutes (null if either is null)."""
    return F.timestamp_add("MINUTE", minutes, _col(ts))
