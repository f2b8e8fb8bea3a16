"""Great-circle and flat-earth distances with built-in trigonometry.

Spark has no distance function, so the haversine and the equirectangular
approximations are written with plain column math; everything stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.7714
# Metres per degree of latitude on that sphere.
M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def valid_point(lat, lon) -> Column:
    """Both coordinates present and inside [-90, 90] x [-180, 180]."""
    la, lo = _c(lat), _c(lon)
    return (la.isNotNull() & lo.isNotNull() & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0))


def wrapped_dlon_deg(lon1, lon2) -> Column:
    """lon2 - lon1 wrapped into [-180, 180] degrees."""
    d = _c(lon2) - _c(lon1)
    return F.when(d > 180.0, d - 360.0).when(d < -180.0, d + 360.0).otherwise(d)


def arc_distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine great-circle distance in metres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(wrapped_dlon_deg(lon1, lon2))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def plane_distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Equirectangular (flat-earth) distance in metres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(wrapped_dlon_deg(lon1, lon2))
    x = dlon * F.cos((p1 + p2) / 2)
    return F.lit(EARTH_RADIUS_M) * F.sqrt(x * x + dlat * dlat)


def round_half_down(d: Column) -> Column:
    """Whole units with halves rounded down (2.5 -> 2, 2.51 -> 3), for d >= 0."""
    return F.ceil(d - F.lit(0.5)).cast("bigint")


def bounding_box(lat: float, lon: float, radius_m: float) -> Column:
    """Cheap pre-filter on raw lat/lon columns named `lat` and `lon` that
    never drops a point within `radius_m` of (lat, lon).  Comparisons on the
    raw columns reach the Parquet reader as pushed filters."""
    dlat = radius_m / M_PER_DEG * 1.0001 + 1e-9
    lat_lo, lat_hi = lat - dlat, lat + dlat
    box = F.col("lat").between(lat_lo, lat_hi)
    if lat_lo <= -90.0 or lat_hi >= 90.0:
        return box  # the circle holds a pole: every longitude qualifies
    cos_min = min(math.cos(math.radians(lat_lo)), math.cos(math.radians(lat_hi)))
    dlon = dlat / max(cos_min, 1e-12)
    if dlon >= 180.0:
        return box
    lon_lo, lon_hi = lon - dlon, lon + dlon
    if lon_lo < -180.0:
        return box & (F.col("lon").between(-180.0, lon_hi) | (F.col("lon") >= lon_lo + 360.0))
    if lon_hi > 180.0:
        return box & (F.col("lon").between(lon_lo, 180.0) | (F.col("lon") <= lon_hi - 360.0))
    return box & F.col("lon").between(lon_lo, lon_hi)
