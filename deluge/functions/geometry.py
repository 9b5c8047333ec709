"""Geometry as column expressions: Albers equal-area projection, ring areas, point in ring.

Point lists are ``array<struct<x, y>>`` in lon/lat degrees with closed
rings.  Everything here is a built-in higher-order array expression
(``transform``, ``zip_with``, ``aggregate``), so projecting a boundary or
testing a cell centre against a study area stays inside the JVM and
whole-stage code generation.

Projection: Albers equal-area conic on the GRS80 ellipsoid, central
meridian -96, standard parallels 29.5 and 45.5, latitude of origin 23, no
false easting or northing (the usual continental equal-area grid).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 semi-major axis (m) and squared eccentricity.
GRS80_A = 6378137.0
GRS80_E2 = 0.006694380022900787
# Albers parameters: central meridian, standard parallels, latitude of origin (degrees).
ALBERS_LON0, ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0 = -96.0, 29.5, 45.5, 23.0


def _q(phi: float) -> float:
    e = math.sqrt(GRS80_E2)
    s = math.sin(phi)
    return (1 - GRS80_E2) * (s / (1 - GRS80_E2 * s * s) - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - GRS80_E2 * s * s)


_P1, _P2, _P0 = (math.radians(v) for v in (ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0))
ALBERS_N = (_m(_P1) ** 2 - _m(_P2) ** 2) / (_q(_P2) - _q(_P1))
ALBERS_C = _m(_P1) ** 2 + ALBERS_N * _q(_P1)
ALBERS_RHO0 = GRS80_A * math.sqrt(ALBERS_C - ALBERS_N * _q(_P0)) / ALBERS_N


def _q_col(lat: Column) -> Column:
    e = math.sqrt(GRS80_E2)
    s = F.sin(F.radians(lat))
    return (1 - GRS80_E2) * (s / (1 - GRS80_E2 * s * s) - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))


def valid_lonlat(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull() & lon.between(-180, 180) & lat.between(-90, 90)


def albers(lon: Column, lat: Column) -> tuple[Column, Column]:
    """(x, y) metres of lon/lat degrees; null outside +-180 / +-90."""
    rho = GRS80_A * F.sqrt(ALBERS_C - ALBERS_N * _q_col(lat)) / ALBERS_N
    theta = ALBERS_N * F.radians(lon - ALBERS_LON0)
    ok = valid_lonlat(lon, lat)
    return F.when(ok, rho * F.sin(theta)), F.when(ok, ALBERS_RHO0 - rho * F.cos(theta))


# Latitude from authalic latitude: coefficients of sin 2b, sin 4b and sin 6b, in powers of the squared eccentricity.
AUTHALIC_SERIES = (GRS80_E2 / 3 + 31 * GRS80_E2 ** 2 / 180 + 517 * GRS80_E2 ** 3 / 5040,
                   23 * GRS80_E2 ** 2 / 360 + 251 * GRS80_E2 ** 3 / 3780, 761 * GRS80_E2 ** 3 / 45360)


def albers_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """(lon, lat) degrees of Albers metres; NaN beyond the poles."""
    up = ALBERS_RHO0 - y
    q = (ALBERS_C - (x * x + up * up) * (ALBERS_N / GRS80_A) ** 2) / ALBERS_N
    b = F.asin(q / _q(math.pi / 2))
    lat = b
    for k, c in enumerate(AUTHALIC_SERIES, 1):
        lat = lat + c * F.sin(2 * k * b)
    # one Newton step takes the series' last fraction of a millimetre away
    s2 = F.sin(lat) * F.sin(lat)
    slope = 2 * (1 - GRS80_E2) * F.cos(lat) / ((1 - GRS80_E2 * s2) * (1 - GRS80_E2 * s2))
    exact = lat + F.when(F.cos(lat) > 1e-9, (q - _q_col(F.degrees(lat))) / slope).otherwise(0.0)
    return ALBERS_LON0 + F.degrees(F.atan2(x, up)) / ALBERS_N, F.degrees(exact)


def project_points(pts: Column) -> Column:
    """A point list projected to Albers metres, element by element."""
    def one(p):
        x, y = albers(p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"))
    return F.transform(pts, one)


def signed_area(pts: Column) -> Column:
    """Shoelace area of a closed ring (positive when counter-clockwise), in squared input units."""
    n = F.size(pts)
    a, b = F.slice(pts, 1, n - 1), F.slice(pts, 2, n - 1)
    cross = F.zip_with(a, b, lambda p, q: p["x"] * q["y"] - q["x"] * p["y"])
    return F.aggregate(cross, F.lit(0.0), lambda acc, v: acc + v) / 2


def ring_area_sqkm(pts_lonlat: Column) -> Column:
    """Equal-area size of a lon/lat ring in square kilometres."""
    return F.abs(signed_area(project_points(pts_lonlat))) / 1e6


def ring_is_valid(pts: Column) -> Column:
    """Non-null, closed, at least four points, every coordinate within lon +-180 and lat +-90."""
    n = F.size(pts)
    first, last = F.try_element_at(pts, F.lit(1)), F.try_element_at(pts, F.lit(-1))
    coords_ok = F.forall(pts, lambda p: F.coalesce(valid_lonlat(p["x"], p["y"]), F.lit(False)))
    return F.coalesce(pts.isNotNull() & (n >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])
                      & coords_ok, F.lit(False))


def bbox(pts: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of a point list."""
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def point_in_ring(x: Column, y: Column, pts: Column) -> Column:
    """Whether (x, y) lies inside a closed ring (even-odd crossing rule)."""
    n = F.size(pts)
    edges = F.zip_with(F.slice(pts, 1, n - 1), F.slice(pts, 2, n - 1), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))

    def crosses(e):
        straddles = (e["ay"] > y) != (e["by"] > y)
        xint = e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
        return straddles & (x < xint)

    hits = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return (hits % 2) == 1


def grid_cell(x: Column, y: Column, size: float) -> Column:
    """Id of the ``size``-degree grid cell that holds a point."""
    return F.floor(y / size).cast("long") * F.lit(1 << 20) + F.floor(x / size).cast("long")


def grid_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Ids of the ``size``-degree grid cells a box touches, for grid-bucketed spatial joins."""
    c0, c1 = F.floor(xmin / size).cast("long"), F.floor(xmax / size).cast("long")
    r0, r1 = F.floor(ymin / size).cast("long"), F.floor(ymax / size).cast("long")
    return F.flatten(F.transform(F.sequence(r0, r1), lambda r: F.transform(
        F.sequence(c0, c1), lambda c: r * F.lit(1 << 20) + c)))
