"""Distance join: pair every centre with the points within a radius, without a cross join.

Points are bucketed into a latitude/longitude grid whose cells are as wide as the
radius. Each centre is expanded to the cells its search circle can touch, using
the exact bounding reach of a circle on the sphere (|Δφ| ≤ d/R; |Δλ| ≤
asin(sin(d/R)/cos φ), or every longitude when the circle reaches a pole). The
pairs then come from an equi-join on the cell, followed by the exact haversine
test. Candidate pairs are therefore limited to neighbouring cells instead of all
centre-point pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrail.functions.geo import EARTH_RADIUS_M, haversine_m, latitude_reach_deg
from skytrail.workspace import written_table


def _cell(x: Column, offset: float, size: float) -> Column:
    return F.floor((x + F.lit(offset)) / F.lit(size)).cast("long")


def within_distance(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    centre_lat: str = "lat",
    centre_lon: str = "long",
    point_lat: str = "latitude",
    point_lon: str = "longitude",
) -> DataFrame:
    """All (centre, point) pairs at most ``radius_m`` apart, with ``distance_m``.

    The result has every centre column, every point column and ``distance_m``;
    column names of the two sides must not clash. Rows with a NULL coordinate
    never pair.
    """
    reach = latitude_reach_deg(radius_m)
    size = max(reach, 1e-6)
    # Longitude cells divide 360 exactly, so cell numbers wrap cleanly at the date line.
    n_lon = int(math.ceil(360.0 / size))
    lon_size = 360.0 / n_lon
    delta = radius_m / EARTH_RADIUS_M

    clat, clon = F.col(centre_lat), F.col(centre_lon)
    phi = F.radians(clat)
    polar = F.abs(phi) + F.lit(delta) >= F.lit(math.pi / 2)
    lon_reach = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(delta)) / F.cos(phi)))) * F.lit(1 + 1e-9) + F.lit(1e-12)
    lon_lo = _cell(clon - lon_reach, 180.0, lon_size)
    lon_hi = _cell(clon + lon_reach, 180.0, lon_size)
    all_lon = polar | (lon_hi - lon_lo + 1 >= F.lit(n_lon))
    lon_cells = F.when(all_lon, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda c: F.pmod(c, F.lit(n_lon).cast("long")))
    )
    lat_cells = F.sequence(_cell(clat - F.lit(reach), 90.0, size), _cell(clat + F.lit(reach), 90.0, size))

    expanded = (
        centres.where(clat.isNotNull() & clon.isNotNull())
        .withColumn("__lat_cell", F.explode(lat_cells))
        .withColumn("__lon_cell", F.explode(lon_cells))
    )
    bucketed = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()).select(
        "*",
        _cell(F.col(point_lat), 90.0, size).alias("__p_lat_cell"),
        F.pmod(_cell(F.col(point_lon), 180.0, lon_size), F.lit(n_lon).cast("long")).alias("__p_lon_cell"),
    )
    joined = expanded.join(
        bucketed,
        (expanded["__lat_cell"] == bucketed["__p_lat_cell"]) & (expanded["__lon_cell"] == bucketed["__p_lon_cell"]),
        "inner",
    )
    dist = haversine_m(clat, clon, F.col(point_lat), F.col(point_lon))
    out_cols = [c for c in centres.columns] + [c for c in points.columns]
    return (
        joined.withColumn("distance_m", dist)
        .where(F.col("distance_m") <= F.lit(float(radius_m)))
        .select(*out_cols, "distance_m")
    )


def nearest_point(
    centres: DataFrame, points: DataFrame, key: str, value: Column, first_radius_m: float = 50_000, growth: float = 4.0
) -> DataFrame:
    """The nearest point of every centre, however far away: ``key``, ``distance_m`` and ``value``.

    ``centres`` has ``lat`` and ``long`` and one row per ``key``; equally near points go by ``value``. The
    search starts with a small circle. Every centre with a point in it is done, since nothing outside can be
    nearer; the others go on with a larger circle, up to the whole globe. So a circle only grows where points
    are rare, and each round is an equi-join on grid cells. Centres or points without a position, and all
    centres if there are no points, are left out.
    """
    waiting = centres.select(key, "lat", "long").dropna()
    points = points.select(value.alias("value"), "latitude", "longitude").dropna()
    found, radius, farthest = [], first_radius_m, math.pi * EARTH_RADIUS_M
    while True:
        nearest = F.min(F.struct("distance_m", "value")).alias("nearest")
        done = written_table(within_distance(waiting, points, min(radius, farthest)).groupBy(key).agg(nearest), "nearest_point")
        found.append(done)
        waiting = written_table(waiting.join(done, key, "left_anti"), "nearest_point")
        if radius >= farthest or waiting.isEmpty():
            return reduce(DataFrame.unionByName, found).select(key, "nearest.*")
        radius *= growth
