"""Constants of the WGS84 ellipsoid, edges of geometries, planar inside tests and areas."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening; mean Earth radius (m).
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
MEAN_RADIUS = 6371008.8
# Smallest radius of curvature of the ellipsoid (meridional, at the equator):
# no two points are closer than this radius times their angular separation.
MIN_CURVATURE_RADIUS = WGS84_A * (1.0 - WGS84_E2)


def explode_edges(df: DataFrame, geom_col: str, keys: list[str]) -> DataFrame:
    """(keys, part, x1, y1, x2, y2, ar): one row per edge of every geometry; `ar` marks polygon edges.

    A point gives one zero-length edge.
    """
    ring_edges = (
        "transform(sequence(0, greatest(size(r) - 2, 0)), i -> named_struct('part', k, 'x1', r[i].x, 'y1', r[i].y, "
        "'x2', r[least(i + 1, size(r) - 1)].x, 'y2', r[least(i + 1, size(r) - 1)].y, 'ar', p.dim = 2))"
    )
    return df.select(*keys, F.expr(f"inline(flatten(transform(`{geom_col}`.parts, (p, k) -> flatten(transform(p.rings, r -> {ring_edges})))))"))


def planar_crosses_east(px: Column, py: Column) -> Column:
    """1 when the planar polygon edge (x1,y1)-(x2,y2) crosses the ray east of (px, py)."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    xcross = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    return F.when(F.col("ar") & straddles & (px < xcross), F.lit(1)).otherwise(F.lit(0))


def planar_on_edge(px: Column, py: Column, tol: float = 1e-12) -> Column:
    """True when (px, py) lies on the planar edge (within `tol` of the line, inside its box)."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    in_box = (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return F.col("ar") & in_box & (F.abs(cross) <= F.lit(tol))


def _authalic_strip(lat_deg: Column) -> Column:
    """Area (m^2) per radian of longitude between the equator and latitude `lat_deg` on WGS84."""
    e = math.sqrt(WGS84_E2)
    b2 = (WGS84_A * (1.0 - WGS84_F)) ** 2
    s = F.sin(F.radians(lat_deg))
    return F.lit(b2) * (s / (F.lit(2.0) * (F.lit(1.0) - F.lit(WGS84_E2) * s * s))
                        + F.log((F.lit(1.0) + F.lit(e) * s) / (F.lit(1.0) - F.lit(e) * s)) / F.lit(4.0 * e))


def ellipsoid_area_m2(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Area (m^2) on the WGS84 ellipsoid per key, from polygon edges (x1, y1, x2, y2, ar).

    The area is the ring integral of the strip area over longitude, summed by
    the trapezoid rule per edge; it is exact for edges along meridians and
    parallels (grid cells) and close for short edges otherwise.  Shells and
    holes take the sign of their orientation, so each part's shell is counted
    positive and its holes negative.
    """
    dl = F.radians(F.col("x2") - F.col("x1"))
    term = dl * (_authalic_strip(F.col("y1")) + _authalic_strip(F.col("y2"))) / F.lit(2.0)
    e = edges.where(F.col("ar")).withColumn("__t", term)
    return e.groupBy(*keys).agg(F.abs(F.sum("__t")).alias("area_m2"))
