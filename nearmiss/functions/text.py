"""Header normalisation and text-to-number conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed-specific prefixes removed from header names, in the order they are removed.
HEADER_PREFIXES = ("tpep_", "lpep_")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(raw: str) -> str:
    """Project column name of a raw header field.

    Lower-case, delete every ``tpep_`` and then every ``lpep_``, turn each
    space into ``_``.  Nothing is trimmed, so a byte order mark or a trailing
    space survives and makes the name visibly wrong instead of silently right.
    """
    name = raw.lower()
    for prefix in HEADER_PREFIXES:
        name = name.replace(prefix, "")
    return name.replace(" ", "_")


def normalize_name_col(raw: Column | str) -> Column:
    """:func:`normalize_name` as a Spark expression over a column of names."""
    name = F.lower(_col(raw))
    for prefix in HEADER_PREFIXES:
        name = F.replace(name, F.lit(prefix), F.lit(""))
    return F.replace(name, F.lit(" "), F.lit("_"))


def whole_number_int(value: Column | str) -> Column:
    """Integer of a value that reads as a whole number, else null.

    Accepts numbers and text such as ``'1'`` and ``'1.0'``; a fraction, NaN,
    infinity, a value outside the int range or other text gives null.  Text is
    read through double first, because ``try_cast('1.0' as int)`` is null.
    """
    d = _col(value).try_cast("double")
    whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) <= F.lit(2147483647.0)) & (d == F.round(d, 0))
    return F.when(whole, d.cast("int"))

