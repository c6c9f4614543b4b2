"""Dissolve of grid cells into zones: airport sets, shared edges, components and rings.

A zone is a maximal set of cells of one group (airport set, height, unit)
connected through shared edge segments, and its geometry is the union of the
member shapes.  The union is computed from edges, never by merging polygons
pairwise:

1. Every cell ring is oriented (shells anticlockwise, holes clockwise) and
   cut into directed edges; positions are snapped to integers of 1e-9 degrees.
   Groups with other shapes than grid cells, which may overlap in any way, are first
   cut into pieces that don't (see `skyfence.operators.areas`); pieces then stand for cells.
2. Edges on one horizontal or vertical line are split at every breakpoint of
   that line, giving elementary segments shared exactly by neighbours.
3. A segment is on the union's boundary when the group's cells cover it from
   one side only; cells covering one segment are neighbours.  Cells with the
   same footprint (twins) cover every segment together, so they dissolve too.
4. Neighbour pairs give connected components (large-star / small-star).
5. Boundary segments of a component are chained into rings: at a vertex with
   two ways out (cells touching at a corner) the sharpest right turn is taken,
   so rings touch there but do not cross.
6. The anticlockwise ring of a component is its shell, the clockwise ones its
   holes.

Every step is a DataFrame join or aggregate keyed by group, line, segment or
component; only the border of one zone is gathered in one place, as its
GeoJSON value has to be.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.functions.geojson import with_geometry
from skyfence.operators.areas import SNAP, covering_pieces, piece_edges
from skyfence.operators.components import connected_components
from skyfence.session import checkpoint_dir

# Grid cells to a degree (30 arc seconds each), and how far a cell's border may be off the grid, in units of 1e-9 degree.
CELLS_PER_DEGREE, OFF_GRID = 120, 10
GROUP_COLS = ["airport_ids", "max_height", "unit"]

# Failure reasons of a cell shape, in the order they are checked.
NO_SHAPE, BAD_SHAPE, INVALID_POLYGON = "no_shape", "bad_shape", "invalid_polygon"


# -- airport sets ---------------------------------------------------------------------------
def airport_sets(links: DataFrame) -> DataFrame:
    """(grid_id, airport_ids): ascending distinct airport ids per linked cell (a partial aggregate)."""
    return links.groupBy("grid_id").agg(F.array_sort(F.collect_set("airport_id")).alias("airport_ids"))


def attach_sets(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Stored cells with their airport set; cells without links drop out."""
    return cells.join(airport_sets(links), "grid_id")


def changed_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """(airport_ids): the sets that gained, lost or changed a cell between two states, each as `attach_sets` gives it."""
    def side(cells: DataFrame, name: str) -> DataFrame:
        return cells.select("grid_id", F.struct("airport_ids", "max_height", "unit", "shape").alias(name))

    changed = side(old, "old").join(side(new, "new"), "grid_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    sets = changed.select(F.explode(F.array("old.airport_ids", "new.airport_ids")).alias("airport_ids"))
    return sets.where(F.col("airport_ids").isNotNull()).distinct()


# -- shape checks ---------------------------------------------------------------------------
def _lenient_ok_sql(text: str) -> str:
    """A Polygon or MultiPolygon whose positions are finite number pairs (rings may be open)."""
    pos_ok = "(size(q) = 2 AND q[0] IS NOT NULL AND q[1] IS NOT NULL AND NOT isnan(q[0]) AND NOT isnan(q[1]))"
    poly = f"(size(p) > 0 AND forall(p, r -> r IS NOT NULL AND size(r) > 0 AND forall(r, q -> q IS NOT NULL AND {pos_ok})))"
    j = f"from_json({text}, 'struct<type:string,coordinates:string>')"
    c = f"{j}.coordinates"
    return (
        f"CASE {j}.type "
        f"WHEN 'Polygon' THEN coalesce(transform(array(from_json({c}, 'array<array<array<double>>>')), p -> {poly})[0], false) "
        f"WHEN 'MultiPolygon' THEN coalesce(size(from_json({c}, 'array<array<array<array<double>>>>')) > 0 AND "
        f"forall(from_json({c}, 'array<array<array<array<double>>>>'), p -> p IS NOT NULL AND {poly}), false) "
        "ELSE false END"
    )


def ring_crosses_itself_sql(r: str) -> str:
    """True when two non-adjacent edges of closed ring `r` (array of x/y structs) cross; touching or repeated positions are no crossing."""
    n = f"(size({r}) - 1)"

    def orient(a, b, c):
        return f"signum(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"

    p1, p2, p3, p4 = f"{r}[i]", f"{r}[i + 1]", f"{r}[j]", f"{r}[j + 1]"
    d1, d2, d3, d4 = orient(p3, p4, p1), orient(p3, p4, p2), orient(p1, p2, p3), orient(p1, p2, p4)
    cross = f"({d1} * {d2} < 0 AND {d3} * {d4} < 0)"
    adjacent = f"(j = i + 1 OR (i = 0 AND j = {n} - 1))"
    return (f"({n} >= 3 AND exists(sequence(0, {n} - 1), i -> exists(sequence(0, {n} - 1), j -> "
            f"j > i AND NOT {adjacent} AND {cross})))")


def shape_reason(cells: DataFrame) -> DataFrame:
    """Add `g` (parsed shape) and `reason`: NULL for a usable polygon, else the first failure."""
    g = with_geometry(cells, "shape", "g")
    crossing = f"exists(g.parts, p -> exists(p.rings, r -> {ring_crosses_itself_sql('r')}))"
    reason = (
        F.when(F.col("shape").isNull(), F.lit(NO_SHAPE))
        .when(F.col("g").isNull() & ~F.coalesce(F.expr(_lenient_ok_sql("shape")), F.lit(False)), F.lit(BAD_SHAPE))
        .when(F.col("g").isNull(), F.lit(INVALID_POLYGON))
        .when(~F.col("g.kind").isin("Polygon", "MultiPolygon"), F.lit(BAD_SHAPE))
        .when(F.expr(crossing), F.lit(INVALID_POLYGON))
    )
    return g.withColumn("reason", reason)


def quarantine_sets(linked: DataFrame) -> DataFrame:
    """Failed airport sets: (airport_ids, cells at all heights, reason of the least failing grid_id)."""
    bad = linked.select("airport_ids", F.when(F.col("reason").isNotNull(), F.struct("grid_id", "reason")).alias("__f"))
    agg = bad.groupBy("airport_ids").agg(F.count(F.lit(1)).alias("cells"), F.min("__f").alias("__f"))
    return agg.where(F.col("__f").isNotNull()).select("airport_ids", "cells", F.col("__f.reason").alias("reason"))


# -- edges ----------------------------------------------------------------------------------
def _signed_area_expr(r: str) -> str:
    x0, y0 = f"cast({r}[0].x AS double)", f"cast({r}[0].y AS double)"
    xi, yi = f"(cast({r}[i].x AS double) - {x0})", f"(cast({r}[i].y AS double) - {y0})"
    xj, yj = f"(cast({r}[i + 1].x AS double) - {x0})", f"(cast({r}[i + 1].y AS double) - {y0})"
    return f"aggregate(sequence(0, size({r}) - 2), cast(0 as double), (s, i) -> s + {xi} * {yj} - {xj} * {yi})"


def directed_edges(cells: DataFrame) -> DataFrame:
    """(gid, grid_id, x1, y1, x2, y2) in snapped integers, shells anticlockwise and holes clockwise."""
    snap = f"transform(r, q -> named_struct('x', cast(round(q.x * {SNAP}) AS bigint), 'y', cast(round(q.y * {SNAP}) AS bigint)))"
    rings = cells.select("gid", "grid_id", F.expr(
        f"flatten(transform(g.parts, p -> transform(sequence(0, size(p.rings) - 1), k -> "
        f"named_struct('hole', k > 0, 'r', transform(array(p.rings[k]), r -> {snap})[0]))))").alias("__rings"))
    rings = rings.select("gid", "grid_id", F.explode("__rings").alias("__ring"))
    area = _signed_area_expr("__ring.r")
    oriented = F.expr(f"CASE WHEN ({area} < 0) != __ring.hole THEN reverse(__ring.r) ELSE __ring.r END")
    rings = rings.select("gid", "grid_id", oriented.alias("r"))
    e = rings.select("gid", "grid_id", F.expr(
        "transform(sequence(0, size(r) - 2), i -> named_struct('x1', r[i].x, 'y1', r[i].y, 'x2', r[i + 1].x, 'y2', r[i + 1].y))"
    ).alias("__e"))
    e = e.select("gid", "grid_id", F.inline("__e"))
    return e.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def odd_groups(cells: DataFrame) -> DataFrame:
    """(gid): groups that hold anything but single grid cells, which alone never overlap in part."""
    snap = f"transform(g.parts[0].rings[0], q -> named_struct('x', cast(round(q.x * {SNAP}) AS bigint), 'y', cast(round(q.y * {SNAP}) AS bigint)))"
    r = cells.select("gid", F.expr("size(g.parts) = 1 AND size(g.parts[0].rings) = 1").alias("single"), F.expr(snap).alias("r"),
                     *[F.round(F.col(f"g.{c}") * SNAP).cast("long").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    upright = F.expr("forall(sequence(0, size(r) - 2), i -> (r[i].x = r[i + 1].x AND r[i].x IN (xmin, xmax)) OR (r[i].y = r[i + 1].y AND r[i].y IN (ymin, ymax)))")

    def off(units):
        """Distance from a whole number of cells, times CELLS_PER_DEGREE."""
        rest = F.pmod(units * CELLS_PER_DEGREE, F.lit(SNAP))
        return F.least(rest, F.lit(SNAP) - rest)

    on_grid = F.greatest(*[off(F.col(c)) for c in ("xmin", "ymin", "xmax", "ymax")]) <= OFF_GRID * CELLS_PER_DEGREE
    one_cell = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")) * CELLS_PER_DEGREE < F.lit(SNAP * 3 // 2)
    return r.where(~(F.col("single") & upright & on_grid & one_cell)).select("gid").distinct()


def elementary_segments(edges: DataFrame) -> DataFrame:
    """Cut every edge at each breakpoint of its line: (gid, grid_id, sx1, sy1, sx2, sy2, forward).

    The segment runs from its lesser end (sx1, sy1) to its greater; forward
    tells whether the edge runs that way.  Horizontal and vertical edges are
    split at all ends of edges on the same line of the same group; any other
    edge is its own segment.
    """
    c = F.col
    horizontal, vertical = c("y1") == c("y2"), c("x1") == c("x2")
    e = edges.withColumn("orient", F.when(horizontal, F.lit("h")).when(vertical, F.lit("v")).otherwise(F.lit("d")))
    e = e.withColumn("coord", F.when(horizontal, c("y1")).when(vertical, c("x1")))
    e = e.withColumn("p1", F.when(horizontal, c("x1")).otherwise(c("y1"))).withColumn("p2", F.when(horizontal, c("x2")).otherwise(c("y2")))
    e = e.withColumn("forward", F.when(c("orient") == "d", F.struct("x1", "y1") < F.struct("x2", "y2")).otherwise(c("p1") < c("p2")))

    straight = e.where(c("orient") != "d").select("gid", "grid_id", "orient", "coord", F.least("p1", "p2").alias("lo"),
                                                 F.greatest("p1", "p2").alias("hi"), "forward")
    line = ["gid", "orient", "coord"]
    bps = straight.select(*line, F.explode(F.array("lo", "hi")).alias("bp")).distinct()
    # Breakpoints of one line, numbered in order: the window runs per line, and a
    # line holds at most as many breakpoints as cells along it.
    w = Window.partitionBy(*line).orderBy("bp")
    bps = bps.withColumn("k", F.row_number().over(w)).withColumn("nxt", F.lead("bp").over(w))
    lo_k = bps.select(*line, F.col("bp").alias("lo"), F.col("k").alias("klo"))
    hi_k = bps.select(*line, F.col("bp").alias("hi"), F.col("k").alias("khi"))
    pieces = straight.join(lo_k, line + ["lo"]).join(hi_k, line + ["hi"])
    pieces = pieces.select("gid", "grid_id", "orient", "coord", "forward", F.explode(F.sequence("klo", F.col("khi") - 1)).alias("k"))
    pieces = pieces.join(bps.select(*line, "k", "bp", "nxt"), line + ["k"])
    is_h = c("orient") == "h"
    seg = pieces.select(
        "gid", "grid_id",
        F.when(is_h, c("bp")).otherwise(c("coord")).alias("sx1"), F.when(is_h, c("coord")).otherwise(c("bp")).alias("sy1"),
        F.when(is_h, c("nxt")).otherwise(c("coord")).alias("sx2"), F.when(is_h, c("coord")).otherwise(c("nxt")).alias("sy2"),
        "forward")
    diag = e.where(c("orient") == "d").select(
        "gid", "grid_id",
        F.when(c("forward"), c("x1")).otherwise(c("x2")).alias("sx1"), F.when(c("forward"), c("y1")).otherwise(c("y2")).alias("sy1"),
        F.when(c("forward"), c("x2")).otherwise(c("x1")).alias("sx2"), F.when(c("forward"), c("y2")).otherwise(c("y1")).alias("sy2"),
        "forward")
    return seg.unionByName(diag)


SEGMENT = ["gid", "sx1", "sy1", "sx2", "sy2"]


def segment_cover(segments: DataFrame) -> DataFrame:
    """Per segment: cover from each side and the least covering cell (a partial aggregate)."""
    return segments.groupBy(*SEGMENT).agg(
        F.max(F.col("forward").cast("int")).alias("fwd"),
        F.max((~F.col("forward")).cast("int")).alias("bwd"),
        F.min("grid_id").alias("first_cell"),
    )


def neighbour_edges(segments: DataFrame, cover: DataFrame) -> DataFrame:
    """(src, dst): each cell joined to the least cell of every segment it shares (a star, not all pairs)."""
    j = segments.select(*SEGMENT, "grid_id").join(cover.select(*SEGMENT, "first_cell"), SEGMENT)
    return j.where(F.col("grid_id") != F.col("first_cell")).select(F.col("grid_id").alias("src"), F.col("first_cell").alias("dst")).distinct()


def cell_components(cells: DataFrame, segments: DataFrame, cover: DataFrame) -> DataFrame:
    """(grid_id, component, size) for every cell of `cells`; lone cells are their own component."""
    cc = connected_components(neighbour_edges(segments, cover))
    lab = cells.select("grid_id").join(cc, cells["grid_id"] == cc["node"], "left").select(
        "grid_id", F.coalesce(F.col("component"), F.col("grid_id")).alias("component"))
    size = lab.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return lab.join(size, "component").select("grid_id", "component", "size")


# -- rings ----------------------------------------------------------------------------------
def boundary_edges(cover: DataFrame, components: DataFrame) -> DataFrame:
    """Directed boundary edges (comp, ax, ay, bx, by), interior on the left."""
    b = cover.where((F.col("fwd") == 1) != (F.col("bwd") == 1))
    fwd = F.col("fwd") == 1
    b = b.select(
        F.when(fwd, F.col("sx1")).otherwise(F.col("sx2")).alias("ax"), F.when(fwd, F.col("sy1")).otherwise(F.col("sy2")).alias("ay"),
        F.when(fwd, F.col("sx2")).otherwise(F.col("sx1")).alias("bx"), F.when(fwd, F.col("sy2")).otherwise(F.col("sy1")).alias("by"),
        "first_cell")
    comp = components.select(F.col("grid_id").alias("first_cell"), F.col("component").alias("comp"))
    return b.join(comp, "first_cell").drop("first_cell")


def chained(starts: list[tuple[int, int]], ends: list[tuple[int, int]]) -> list[np.ndarray]:
    """The rings of directed border edges, each from its least vertex on, without vertices on a straight line.

    At a vertex with several ways out the sharpest right turn is taken.  Two filled
    corners meeting there are joined elsewhere, so the two empty corners are different
    regions (a hole and the outside, or two holes), whose rings touch but do not cross.
    """
    ways: dict[tuple[int, int], list[int]] = {}
    for k, vertex in enumerate(starts):
        ways.setdefault(vertex, []).append(k)

    def onward(k: int) -> int:
        (ax, ay), (bx, by) = starts[k], ends[k]

        def turn(n: int) -> float:
            cx, cy = ends[n][0] - bx, ends[n][1] - by
            return math.atan2((bx - ax) * cy - (by - ay) * cx, (bx - ax) * cx + (by - ay) * cy)

        out = ways[bx, by]
        return out[0] if len(out) == 1 else min(out, key=turn)

    seen, rings = [False] * len(starts), []
    for first in range(len(starts)):
        ring, k = [], first
        while not seen[k]:
            seen[k] = True
            ring.append(starts[k])
            k = onward(k)
        if ring:
            corners = [q for p, q, r in zip(ring[-1:] + ring, ring, ring[1:] + ring[:1]) if (q[0] - p[0]) * (r[1] - q[1]) != (q[1] - p[1]) * (r[0] - q[0])]
            if corners:
                least = corners.index(min(corners))
                rings.append(np.array(corners[least:] + corners[:least]))
    return rings


def _outline(border: pa.Table) -> pa.Table:
    """(comp, rings, area_deg2, holes, box) of one component: its shell, the greatest anticlockwise ring, and its clockwise holes."""
    ax, ay, bx, by = (border.column(c).to_pylist() for c in ("ax", "ay", "bx", "by"))
    found = []
    for ring in chained(list(zip(ax, ay)), list(zip(bx, by))):
        x, y = ((ring - ring[0]) / SNAP).T
        found.append((float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y)) / 2.0, ring))
    shell = max(found, key=lambda r: r[0])
    holes = sorted((r for r in found if r[0] < 0), key=lambda r: tuple(r[1][0]))
    degrees = [np.concatenate((ring, ring[:1])) / SNAP for _, ring in (shell, *holes)]
    (xmin, ymin), (xmax, ymax) = degrees[0].min(0).tolist(), degrees[0].max(0).tolist()
    row = {"comp": border.column("comp")[0].as_py(), "rings": [[{"x": x, "y": y} for x, y in ring.tolist()] for ring in degrees],
           "area_deg2": shell[0] + sum(area for area, _ in holes), "holes": len(holes), "box": {"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax}}
    return pa.Table.from_pylist([row], schema=to_arrow_schema(OUTLINE))


def _doubles(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.DoubleType()) for n in names])


OUTLINE = T.StructType([
    T.StructField("comp", T.LongType()), T.StructField("rings", T.ArrayType(T.ArrayType(_doubles("x", "y")))),
    T.StructField("area_deg2", T.DoubleType()), T.StructField("holes", T.IntegerType()), T.StructField("box", _doubles("xmin", "ymin", "xmax", "ymax"))])


def polygon_geojson_sql(rings: str) -> str:
    return f"transform({rings}, r -> transform(r, q -> array(q.x, q.y)))"


def polygon_geom(rings_col: str, box_col: str) -> F.Column:
    """A GEOM Polygon value from closed rings and their box."""
    return F.expr(
        f"named_struct('kind', 'Polygon', 'srid', 4326, 'xmin', {box_col}.xmin, 'ymin', {box_col}.ymin, "
        f"'xmax', {box_col}.xmax, 'ymax', {box_col}.ymax, 'parts', array(named_struct('dim', 2, 'rings', {rings_col})))"
    )


def labelled_by_cells(components: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components of pieces named by their least cell: (grid_id, component, size) of the pieces, and of the cells.

    components: those of the pieces; members: (shape, piece), one or more for each cell.
    """
    own = members.join(components.select(F.col("grid_id").alias("piece"), "component"), "piece").groupBy("shape").agg(F.min("component").alias("component"))
    named = own.groupBy("component").agg(F.min("shape").alias("least"), F.count(F.lit(1)).alias("size"))
    # a further part of a cell that is in another component has no cell of its own
    pieces = components.drop("size").join(named, "component", "left").select("grid_id", F.coalesce("least", "component").alias("component"), F.coalesce("size", F.lit(0)).alias("size"))
    return pieces, own.join(named, "component").select(F.col("shape").alias("grid_id"), F.col("least").alias("component"), "size")


def outlines(cover: DataFrame, components: DataFrame) -> DataFrame:
    """(comp, rings, area_deg2, holes, box): the polygon around each component, as closed rings in degrees, shell first."""
    return boundary_edges(cover, components).groupBy("comp").applyInArrow(_outline, OUTLINE)


def united_shapes(shapes: DataFrame) -> DataFrame:
    """(gid, comp, rings, area_deg2, holes, box): the polygons that each group of shapes covers together.

    shapes: gid, shape, parts.  Polygons that meet only at single points are separate.
    """
    pieces, _ = covering_pieces(shapes)
    segments = elementary_segments(piece_edges(pieces)).checkpoint()
    cover = segment_cover(segments).checkpoint()
    components = cell_components(pieces.select(F.col("piece").alias("grid_id")), segments, cover).checkpoint()
    groups = components.join(pieces.select("gid", F.col("piece").alias("grid_id")), "grid_id").groupBy(F.col("component").alias("comp")).agg(F.first("gid").alias("gid"))
    return groups.join(outlines(cover, components), "comp")


class Dissolve:
    """The lazy stages of one dissolve over a cell table and a link table.

    `since` are the cells and links of an earlier dissolve.  Then only airport sets that
    changed are dissolved.  No zone or failure of another set can be new, as cells of
    different sets never share a zone's border.
    """

    def __init__(self, spark: SparkSession, cells: DataFrame, links: DataFrame, since: tuple[DataFrame, DataFrame] | None = None):
        self.spark = spark
        self.cells = cells
        self.links = links
        linked, self.changed = attach_sets(cells, links), None
        if since is not None:
            checkpoint_dir(spark)
            self.changed = changed_sets(attach_sets(*since), linked).checkpoint()
            linked = linked.join(self.changed, "airport_ids", "left_semi")
        self.linked = shape_reason(linked)
        self.failed = quarantine_sets(self.linked)
        ok = self.linked.join(self.failed.select("airport_ids"), "airport_ids", "left_anti")
        gid = ok.groupBy(*GROUP_COLS).agg(F.min("grid_id").alias("gid"))
        gid = gid.select("gid", *[F.col(c).alias(f"__g_{c}") for c in GROUP_COLS])
        on = [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in GROUP_COLS]
        self.members = ok.join(gid, on).select("gid", "grid_id", *GROUP_COLS, "g")
        self._checked = False
        self._parts = self._zoned = None

    def stages(self):
        if self._parts is None:
            checkpoint_dir(self.spark)
            m = self.members = self.members.checkpoint()
            odd = odd_groups(m).checkpoint()
            plain, members, edges = m, None, directed_edges(m)
            nodes = m.select("grid_id", "gid")
            if not odd.isEmpty():
                plain = m.join(odd, "gid", "left_anti")
                pieces, members = covering_pieces(m.join(odd, "gid").select("gid", F.col("grid_id").alias("shape"), "g.parts"))
                edges = directed_edges(plain).unionByName(piece_edges(pieces))
                nodes = plain.select("grid_id", "gid").union(pieces.select("piece", "gid"))
            segs = elementary_segments(edges).checkpoint()
            cover = segment_cover(segs).checkpoint()
            comps = all_comps = cell_components(nodes, segs, cover).checkpoint()
            if members is not None:
                of_pieces, of_cells = labelled_by_cells(comps.join(plain, "grid_id", "left_anti"), members)
                of_plain = comps.join(plain, "grid_id", "left_semi")
                comps, all_comps = of_plain.unionByName(of_cells).checkpoint(), of_plain.unionByName(of_pieces).checkpoint()
            polys = outlines(cover, all_comps)
            info = all_comps.join(nodes, "grid_id").groupBy("component").agg(F.first("gid").alias("gid"), F.greatest(F.first("size"), F.lit(1)).alias("cells"))
            info = info.join(m.groupBy("gid").agg(*[F.first(c).alias(c) for c in GROUP_COLS]), "gid")
            parts = info.join(polys, info["component"] == polys["comp"]).drop("comp")
            self._comps = comps
            self._parts = parts.withColumnRenamed("component", "part_key").checkpoint()
        return self._parts

    def components(self) -> DataFrame:
        self.stages()
        return self._comps

    def parts(self) -> DataFrame:
        """One row per polygon of each group: group columns, part_key, cells, area_deg2, holes, box, rings."""
        return self.stages()

    def _zone_parts(self) -> DataFrame:
        """The parts with their zone_key: parts of any group with equal height, unit and geometry are one zone."""
        if self._zoned is None:
            p = self.parts().withColumn("same", F.sha2(F.to_json(F.struct("max_height", "unit", "rings")), 256))
            keys = p.groupBy("same").agg(F.min("part_key").alias("zone_key"))
            self._zoned = p.join(keys, "same").drop("same").checkpoint()
        return self._zoned

    def members_of_zones(self) -> DataFrame:
        """(zone_key, grid_id): the cells that each zone is made of."""
        parts = self._zone_parts().select("part_key", "zone_key")
        return self.components().join(parts, F.col("component") == F.col("part_key")).select("zone_key", "grid_id")

    def zones(self) -> DataFrame:
        """One row per zone: zone_key, max_height, unit, rings, area_deg2, holes, box, cells."""
        zone = self._zone_parts().where("part_key = zone_key").select("zone_key", "max_height", "unit", "rings", "area_deg2", "holes", "box")
        return zone.join(self.members_of_zones().groupBy("zone_key").agg(F.count(F.lit(1)).alias("cells")), "zone_key")
