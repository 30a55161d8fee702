"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used by the directory's distance search.
EARTH_RADIUS_MILES = 3958.7613

# Miles per degree of latitude on that sphere (2·pi·R / 360).
MILES_PER_DEGREE = 69.09341


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    c = _col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Haversine miles between two points; null unless all four are finite.

    ``2R * asin(min(1, sqrt(h)))`` with
    ``h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``.  Without the
    guard, ``least(1, NaN)`` would silently place unlocated rows on the far
    side of the Earth.
    """
    lat1, lon1, lat2, lon2 = (_col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    distance = 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
    finite = is_finite(lat1) & is_finite(lon1) & is_finite(lat2) & is_finite(lon2)
    return F.when(finite, distance)
