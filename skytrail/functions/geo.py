"""Great-circle distance as a native Column expression (no Python UDF)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the distance rule.
EARTH_RADIUS_M = 6_371_000.0


def _col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Distance in metres: 2R·asin(√a), a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2), a capped at 1.

    The cap uses ``when`` rather than ``least`` so that a NULL coordinate stays NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def latitude_reach_deg(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """Largest latitude difference (degrees) of two points within ``radius_m``: |Δφ| ≤ d/R.

    A slightly widened bound is returned so that rounding never excludes a point on
    the circle; the exact distance test follows it.
    """
    return math.degrees(radius_m / earth_radius_m) * (1 + 1e-9) + 1e-12


def longitude_reach_deg(lat_deg: float, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float | None:
    """Largest longitude difference (degrees) of points within ``radius_m`` of latitude ``lat_deg``.

    ``None`` when the circle reaches a pole, so every longitude qualifies.
    """
    delta = radius_m / earth_radius_m
    phi = math.radians(lat_deg)
    if abs(phi) + delta >= math.pi / 2:
        return None
    reach = math.asin(min(1.0, math.sin(delta) / math.cos(phi)))
    return math.degrees(reach) * (1 + 1e-9) + 1e-12
