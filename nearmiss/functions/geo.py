"""Great-circle distance as a native Spark expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used for every distance in the project.
EARTH_RADIUS_MILES = 3959.0

# Miles per degree of latitude on that sphere (R * pi / 180).
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Great-circle distance in miles between two points given in degrees.

    ``2R * asin(sqrt(h))`` with ``h = sin^2(dlat/2) + cos(lat1) cos(lat2)
    sin^2(dlon/2)``, ``h`` capped at 1 against rounding.  The result is null
    when any coordinate is null or NaN.  Built from JVM math functions, so it
    stays inside whole-stage code generation.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.radians(lat2 - lat1) / 2.0
    half_dlmb = F.radians(lon2 - lon1) / 2.0
    h = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlmb), 2)
    any_nan = F.isnan(lat1) | F.isnan(lon1) | F.isnan(lat2) | F.isnan(lon2)
    capped = F.when(h > F.lit(1.0), F.lit(1.0)).otherwise(h)
    return F.when(~any_nan & h.isNotNull(), F.lit(2.0 * radius) * F.asin(F.sqrt(capped)))


def usable_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present and not NaN (0.0 counts as present)."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
