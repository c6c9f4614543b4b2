"""A multi-level longitude/latitude tile grid for equi-join based spatial joins.

Level L has square tiles of 360 / 2**(16 - L) degrees: level 0 tiles are
about 0.0055 degrees (600 m), level 16 is one tile for the whole Earth.
Longitude tile numbers wrap around the 180 degree meridian; latitude tile
numbers are clamped at the poles.

Two join patterns are built on it (Patel and DeWitt's partition based
spatial-merge join, with a level per object so that tile counts stay small):

* within-distance joins: a probe's radius gives its level.  For every such level
  in use, a geometry's box is widened by the level's distance allowance and
  registered at the first level, from there up, where it covers few tiles.  The
  probe looks up its one tile at each of these meeting levels, so a pair is met
  in exactly one tile and needs no de-duplication.
* box-overlap joins: one side registers at its own level (at most 2 x 2 tiles),
  the other side at every level in use; a pair is kept only in the tile that
  holds the lower-left corner of the two boxes' intersection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfence.functions.geodesy import MIN_CURVATURE_RADIUS

TOP_LEVEL = 16
# Distance allowance of a level: a probe whose radius is at most this many
# metres per degree of tile size is answered at that level.
METRES_PER_TILE_DEGREE = 110_000.0
# Safety factor on the allowance, for the ellipsoid's varying curvature.
_MARGIN_SAFETY = 1.01
# A widened box is registered at a level where it spans at most this many tile
# sides, so in at most (FIT + 1) ** 2 tiles, whatever its size.
FIT = 4


def tile_deg(level: Column | int) -> Column:
    lv = F.lit(level) if isinstance(level, int) else level
    return F.lit(360.0) / F.pow(F.lit(2.0), F.lit(TOP_LEVEL) - lv)


def _ntx(level: Column) -> Column:
    return F.pow(F.lit(2.0), F.lit(TOP_LEVEL) - level).cast("long")


def _nty(level: Column) -> Column:
    return F.ceil(F.lit(180.0) / tile_deg(level)).cast("long")


def tile_x(lon: Column, level: Column) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / tile_deg(level)).cast("long"), _ntx(level))


def tile_y(lat: Column, level: Column) -> Column:
    raw = F.floor((lat + F.lit(90.0)) / tile_deg(level)).cast("long")
    return F.least(F.greatest(raw, F.lit(0).cast("long")), _nty(level) - 1)


def box_tiles(xmin: Column, ymin: Column, xmax: Column, ymax: Column, level: Column) -> Column:
    """array<struct<tx, ty>> of the tiles covering a box at `level` (longitudes may exceed +-180)."""
    t = tile_deg(level)
    x0 = F.floor((xmin + F.lit(180.0)) / t).cast("long")
    x1 = F.floor((xmax + F.lit(180.0)) / t).cast("long")
    ntx = _ntx(level)
    xs = F.when(x1 - x0 + 1 >= ntx, F.sequence(F.lit(0).cast("long"), ntx - 1)).otherwise(
        F.transform(F.sequence(x0, x1), lambda v: F.pmod(v, ntx))
    )
    ys = F.sequence(tile_y(ymin, level), tile_y(ymax, level))
    return F.flatten(F.transform(xs, lambda a: F.transform(ys, lambda b: F.struct(a.alias("tx"), b.alias("ty")))))


def allowance_m(level: Column) -> Column:
    """Largest radius (metres) answered at `level`."""
    return tile_deg(level) * F.lit(METRES_PER_TILE_DEGREE)


def radius_level(radius_m: Column) -> Column:
    """Smallest level whose allowance covers the radius."""
    base = 360.0 / 2 ** TOP_LEVEL * METRES_PER_TILE_DEGREE
    lv = F.ceil(F.log2(F.greatest(radius_m, F.lit(base)) / F.lit(base)) + F.lit(1e-12)).cast("int")
    return F.least(F.greatest(lv, F.lit(0)), F.lit(TOP_LEVEL))


def bowed_lat_bounds(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> tuple[Column, Column]:
    """Latitude bounds of a box that also cover great-circle edges between its points.

    An arc between two points at latitude phi, dlon apart, reaches
    atan(tan(phi) / cos(dlon / 2)); no edge inside the box spans more than its width.
    """
    half = F.radians(F.least((xmax - xmin) / 2.0, F.lit(90.0)))
    c = F.cos(half)
    north = F.when(ymax <= 0, ymax).when(c <= 1e-12, F.lit(90.0)).otherwise(F.degrees(F.atan(F.tan(F.radians(ymax)) / c)))
    south = F.when(ymin >= 0, ymin).when(c <= 1e-12, F.lit(-90.0)).otherwise(-F.degrees(F.atan(F.tan(F.radians(-ymin)) / c)))
    return south, north


def widened_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column, metres: Column) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of every point that may lie within `metres` of the box; longitudes may exceed +-180."""
    south, north = bowed_lat_bounds(xmin, ymin, xmax, ymax)
    m = F.degrees(metres * F.lit(_MARGIN_SAFETY) / F.lit(MIN_CURVATURE_RADIUS))
    lo = F.greatest(south - m, F.lit(-90.0))
    hi = F.least(north + m, F.lit(90.0))
    phi = F.greatest(F.abs(lo), F.abs(hi))
    ratio = F.sin(F.radians(F.least(m, F.lit(90.0)))) / F.cos(F.radians(phi))
    all_lon = (phi >= 89.999) | (ratio >= 1.0)
    mlon = F.when(all_lon, F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    return xmin - mlon, lo, xmax + mlon, hi


def reach_degrees(lat: Column, metres: Column) -> tuple[Column, Column]:
    """Degrees of longitude and latitude within which everything up to `metres` from a point at `lat` lies."""
    up = F.least(F.degrees(metres * F.lit(_MARGIN_SAFETY) / F.lit(MIN_CURVATURE_RADIUS)) + F.lit(1e-9), F.lit(180.0))
    ratio = F.sin(F.radians(F.least(up, F.lit(90.0)))) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    aside = F.when((F.abs(lat) + up >= 89.999) | (ratio >= 1.0), F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(1e-9))
    return aside, up


def box_in_reach(lon: Column, lat: Column, aside: Column, up: Column, west: Column, south: Column, east: Column, north: Column) -> Column:
    """False only if nothing in the box is in reach of the point; all in degrees."""
    width = east - west + aside * 2
    return (lat + up >= south) & (lat - up <= north) & ((width >= 360.0) | (F.pmod(lon + aside - west, F.lit(360.0)) <= width))


def meeting_level(width: Column, height: Column, level: Column) -> Column:
    """The least level from `level` on at which a box is at most FIT tiles wide and high."""
    return F.greatest(level, own_level(width / F.lit(float(FIT)), height / F.lit(float(FIT))))


def own_level(width: Column, height: Column) -> Column:
    """Smallest level whose tiles are at least as large as the box, so it covers at most 2 x 2 tiles."""
    size = F.greatest(width, height, F.lit(1e-12))
    lv = F.ceil(F.log2(size / F.lit(360.0 / 2 ** TOP_LEVEL))).cast("int")
    return F.least(F.greatest(lv, F.lit(0)), F.lit(TOP_LEVEL))


def levels_in_use(df: DataFrame, level_col: str) -> DataFrame:
    """The distinct levels of a column: at most TOP_LEVEL + 1 rows, safe to broadcast."""
    return F.broadcast(df.select(F.col(level_col).alias("level")).distinct())


def pieces(geom_col: str) -> Column:
    """array<struct<xmin, ymin, xmax, ymax>> boxes that cover a geometry.

    The geometry's own box, unless that is wider than 180 degrees (a shape
    split at the 180 degree meridian), in which case one box per part.
    """
    g = F.col(geom_col)
    whole = F.array(F.struct(g["xmin"].alias("xmin"), g["ymin"].alias("ymin"), g["xmax"].alias("xmax"), g["ymax"].alias("ymax")))
    part_boxes = F.expr(
        f"transform(`{geom_col}`.parts, p -> named_struct("
        "'xmin', array_min(transform(flatten(p.rings), q -> q.x)), 'ymin', array_min(transform(flatten(p.rings), q -> q.y)), "
        "'xmax', array_max(transform(flatten(p.rings), q -> q.x)), 'ymax', array_max(transform(flatten(p.rings), q -> q.y))))"
    )
    return F.when((g["xmax"] - g["xmin"]) > 180.0, part_boxes).otherwise(whole)


def tile_deg_py(level: int) -> float:
    return 360.0 / 2 ** (TOP_LEVEL - level)


def allowance_py(level: int) -> float:
    return tile_deg_py(level) * METRES_PER_TILE_DEGREE


def segment_tiles(x1: Column, y1: Column, x2: Column, y2: Column, level: Column) -> Column:
    """array<struct<tx, ty>> of the tiles a straight segment passes through or touches at `level`.

    Column by column along the segment: the segment's latitude span within a
    tile column gives that column's rows, so a long edge registers only the
    tiles along it, not its whole box.  Longitudes are taken as written (no wrap).
    """
    t = tile_deg(level)
    lo_x, hi_x = F.least(x1, x2), F.greatest(x1, x2)
    c0 = F.floor((lo_x + F.lit(180.0)) / t).cast("long")
    c1 = F.floor((hi_x + F.lit(180.0)) / t).cast("long")
    dx = x2 - x1

    def y_at(x):
        return F.when(dx == 0, y1).otherwise(y1 + (x - x1) * (y2 - y1) / dx)

    def column(c):
        left = F.greatest(lo_x, c.cast("double") * t - F.lit(180.0))
        right = F.least(hi_x, (c + 1).cast("double") * t - F.lit(180.0))
        ya = F.when(dx == 0, F.least(y1, y2)).otherwise(F.least(y_at(left), y_at(right)))
        yb = F.when(dx == 0, F.greatest(y1, y2)).otherwise(F.greatest(y_at(left), y_at(right)))
        rows = F.sequence(tile_y(ya, level), tile_y(yb, level))
        tx = F.pmod(c, _ntx(level))
        return F.transform(rows, lambda r: F.struct(tx.alias("tx"), r.alias("ty")))

    return F.flatten(F.transform(F.sequence(c0, c1), column))
