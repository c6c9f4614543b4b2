"""Overlays of area shapes: what they cover together, and where two of them overlap.

Shapes may be of any form: rings that cross themselves, open rings, overlapping parts.
For a union, shapes are cut by tiles, and each tile of a group is covered by trapezoids
(see `skyfence.functions.scanline`).  Trapezoids share borders with their neighbours
like grid cells do, so the dissolve of cells joins them into polygons across tiles.
Crowded tiles are cut finer, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.functions import scanline, tiles
from skyfence.functions.geodesy import explode_edges
from skyfence.session import checkpoint_dir

# Positions are compared as integers of this many units per degree (1e-9 degree).
SNAP = 1_000_000_000
# Side of a tile in these units (a power of two), and how many edges a tile should hold at most; beyond, it is cut in 4, 16, ...
TILE, TILE_EDGES, FINEST = 1 << 30, 2000, 12


def lenient_parts(text: str) -> Column:
    """The parts of a Polygon or MultiPolygon in GeoJSON text whose positions are finite numbers; rings may be open.  Else null."""
    coordinates = f"get_json_object(`{text}`, '$.coordinates')"
    polygons = (f"CASE get_json_object(`{text}`, '$.type') WHEN 'Polygon' THEN array(from_json({coordinates}, 'array<array<array<double>>>')) "
                f"WHEN 'MultiPolygon' THEN from_json({coordinates}, 'array<array<array<array<double>>>>') END")
    usable = "forall(p, r -> size(r) > 0 AND forall(r, q -> size(q) >= 2 AND abs(q[0]) < double('inf') AND abs(q[1]) < double('inf')))"
    parts = "transform(c, p -> named_struct('dim', 2, 'rings', transform(p, r -> transform(r, q -> named_struct('x', q[0], 'y', q[1])))))"
    return F.expr(f"transform(array({polygons}), c -> CASE WHEN size(c) > 0 AND forall(c, p -> size(p) > 0 AND {usable}) THEN {parts} END)[0]")


# -- overlaps of two shapes -----------------------------------------------------------------
def box_pairs(shapes: DataFrame, key: str) -> DataFrame:
    """(a, b), a < b, each pair once: keys of shapes (key, xmin, ymin, xmax, ymax) whose boxes share inner points.

    A pair meets at the level of its larger box, where either box covers at most 2 x 2
    tiles, in the tile that holds the lower left corner of what the boxes share.
    """
    sides = ["xmin", "ymin", "xmax", "ymax"]
    x0, y0, x1, y1 = [F.col(c) for c in sides]
    boxes = shapes.select(key, *sides).withColumn("own", tiles.own_level(x1 - x0, y1 - y0))
    found = F.inline(tiles.box_tiles(x0, y0, x1, y1, F.col("level")))
    large = boxes.withColumn("level", F.col("own")).select("level", F.col(key).alias("l"), *sides, found)
    small = boxes.join(tiles.levels_in_use(boxes, "own"), F.col("level") >= F.col("own")).select("level", "own", F.col(key).alias("s"), *sides, found)
    small = small.withColumnsRenamed({c: f"s{c}" for c in sides})
    pairs = large.join(small, ["level", "tx", "ty"]).where("xmin < sxmax AND sxmin < xmax AND ymin < symax AND symin < ymax")
    pairs = pairs.where((F.col("own") < F.col("level")) | (F.col("s") < F.col("l")))
    corner = (tiles.tile_x(F.greatest("xmin", "sxmin"), F.col("level")) == F.col("tx")) & (tiles.tile_y(F.greatest("ymin", "symin"), F.col("level")) == F.col("ty"))
    return pairs.where(corner).select(F.least("s", "l").alias("a"), F.greatest("s", "l").alias("b"))


def shared_area(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """(a, b, shared_deg2): the area in square degrees that the two shapes of each pair (a, b) both cover.

    a and b hold a key, named like the pairs' column, and the parts of its shape.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [scanline.part_edges(parts).tobytes() for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(edges, pa.binary())], ["key", "edges"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [[np.frombuffer(e.as_py()).reshape(-1, 6) for e in batch.column(c)] for c in ("edges_a", "edges_b")]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(map(scanline.common_area, *shapes), pa.float64())], ["a", "b", "shared_deg2"])

    for side, shapes in (("a", a), ("b", b)):
        kind = shapes.schema[side].dataType.simpleString()
        edges = shapes.select(F.col(side).alias("key"), "parts").mapInArrow(packed, f"key {kind}, edges binary")
        pairs = pairs.join(edges.select(F.col("key").alias(side), F.col("edges").alias(f"edges_{side}")), side)
    pairs = pairs.select("a", "b", "edges_a", "edges_b")
    return pairs.mapInArrow(measured, T.StructType([*pairs.select("a", "b").schema, T.StructField("shared_deg2", T.DoubleType())]))


def overlaps(prepared: DataFrame, key: str) -> DataFrame:
    """(a, b, overlap_deg2), a < b: shapes (key, g) that share inner points, and the area they share in square degrees."""
    pairs = box_pairs(prepared.select(key, "g.xmin", "g.ymin", "g.xmax", "g.ymax"), key)
    shapes = [prepared.select(F.col(key).alias(side), "g.parts") for side in ("a", "b")]
    return shared_area(pairs, *shapes).where("shared_deg2 > 0").withColumnRenamed("shared_deg2", "overlap_deg2")


# -- shapes and upright boxes ---------------------------------------------------------------
def _enters(x1: Column, y1: Column, x2: Column, y2: Column, west: Column, south: Column, east: Column, north: Column) -> Column:
    """True if the segment has a point strictly inside the box."""
    dx, dy = x2 - x1, y2 - y1

    def axis(p: Column, d: Column, low: Column, high: Column) -> tuple[Column, Column]:
        a, b, far = (low - p) / d, (high - p) / d, F.lit(1e300)
        between = (p > low) & (p < high)
        return (F.when(d == 0, F.when(between, -far).otherwise(far)).otherwise(F.least(a, b)),
                F.when(d == 0, F.when(between, far).otherwise(-far)).otherwise(F.greatest(a, b)))

    (x_in, x_out), (y_in, y_out) = axis(x1, dx, west, east), axis(y1, dy, south, north)
    return F.greatest(x_in, y_in, F.lit(0.0)) + F.lit(1e-9) < F.least(x_out, y_out, F.lit(1.0))


def borders_through_boxes(shapes: DataFrame, key: str, boxes: DataFrame, box_key: str, level: int = 1, margin: float = 0.0) -> DataFrame:
    """(key, box_key), each once, where an edge of the shape `g` passes through the inner part of the box.

    boxes: box_key, xmin, ymin, xmax, ymax.  Edges and boxes meet in tiles of `level`, whose size should
    be near that of the boxes.  Passing within `margin` degrees of a box's border is no passing through.
    """
    sides = [F.col(c) for c in ("xmin", "ymin", "xmax", "ymax")]
    held = boxes.select(box_key, *sides, F.inline(tiles.box_tiles(*sides, F.lit(level))))
    ends = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    edges = explode_edges(shapes, "g", [key]).where("ar").select(key, *ends, F.inline(tiles.segment_tiles(*ends, F.lit(level))))
    inner = [c + m for c, m in zip(sides, (margin, margin, -margin, -margin))]
    return edges.join(held, ["tx", "ty"]).where(_enters(*ends, *inner)).select(key, box_key).distinct()


# -- unions of many shapes ------------------------------------------------------------------
def _snapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gid, shape, edges, x0, y0, x1, y1, n): edges in whole units, and the tiles that hold them."""
    for batch in batches:
        rows = []
        for gid, shape, parts in zip(*(batch.column(c).to_pylist() for c in ("gid", "shape", "parts"))):
            edges = scanline.part_edges(parts)
            edges[:, :4] = np.rint(edges[:, :4] * SNAP)
            low, high = edges[:, :2].min(0) // TILE, edges[:, :2].max(0) // TILE
            rows.append((gid, shape, edges.astype(np.int64).tobytes(), *map(int, (*low, *high)), len(edges)))
        names = ["gid", "shape", "edges", "x0", "y0", "x1", "y1", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "edges" else pa.int64()) for n, c in zip(names, zip(*rows) if rows else [()] * 8)], names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gid, x, y, side, shape, edges): each shape's edges for every part of a tile that it may reach into.

    Edges on either side are needed to tell what is covered; those above or below aren't.
    """
    names = ["gid", "x", "y", "side", "shape", "edges"]
    for batch in batches:
        rows = []
        for gid, shape, packed, tx, ty, depth in zip(*(batch.column(c).to_pylist() for c in ("gid", "shape", "edges", "tx", "ty", "depth"))):
            edges = np.frombuffer(packed, np.int64).reshape(-1, 6)
            low_x, low_y, high_x, high_y = (f(edges[:, c], edges[:, c + 2]) for f in (np.minimum, np.maximum) for c in (0, 1))
            side = TILE >> depth
            x_range, y_range = (range(max(t * TILE, int(lo.min()) // side * side), min((t + 1) * TILE, int(hi.max()) + 1), side) for t, lo, hi in ((tx, low_x, high_x), (ty, low_y, high_y)))
            for y in y_range:
                level = edges[(low_y < y + side) & (high_y > y)]
                if len(level):
                    rows += [(gid, x, y, side, shape, level.tobytes()) for x in x_range]
            if len(rows) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _covered(tile: pa.Table) -> pa.Table:
    """(gid, x, y, piece, shape, corners): the trapezoids of one tile, and for each shape one of them."""
    gid, x, y, side = (tile.column(c)[0].as_py() for c in ("gid", "x", "y", "side"))
    edges, owner = [], []
    for shape, packed in zip(tile.column("shape").to_pylist(), tile.column("edges").to_pylist()):
        own = np.frombuffer(packed, np.int64).reshape(-1, 6).copy()
        parts, own[:, 4] = np.unique(own[:, 4], return_inverse=True)
        own[:, 4] += len(owner)
        owner += [shape] * len(parts)
        edges.append(own)
    rows, members = scanline.trapezoids(np.concatenate(edges), (x, y, x + side, y + side))
    n, m = len(rows), len(members)
    corners = pa.array(rows.tolist() + [None] * m, pa.list_(pa.int64()))
    return pa.table({"gid": pa.array([gid] * (n + m), pa.int64()), "x": pa.array([x] * (n + m), pa.int64()), "y": pa.array([y] * (n + m), pa.int64()),
                     "piece": pa.array([*range(n), *members[:, 1].tolist()], pa.int64()),
                     "shape": pa.array([None] * n + [owner[k] for k in members[:, 0]], pa.int64()), "corners": corners})


def covering_pieces(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each group of shapes covers, as pieces that don't overlap.

    shapes: gid and shape (whole numbers), parts (as in a geometry).  Returns (gid, piece, corners), with a
    number of its own, below zero, for every piece, and (shape, piece) with a piece or more for each shape that covers anything.
    """
    checkpoint_dir(shapes.sparkSession)
    snapped = shapes.select("gid", "shape", "parts").mapInArrow(_snapped, "gid long, shape long, edges binary, x0 long, y0 long, x1 long, y1 long, n long")
    held = snapped.select("gid", "shape", "edges", "n", F.explode(F.sequence("x0", "x1")).alias("tx"), "y0", "y1").select(
        "gid", "shape", "edges", "n", "tx", F.explode(F.sequence("y0", "y1")).alias("ty"))
    depth = F.ceil(F.log2(F.greatest(F.sum("n") / TILE_EDGES, F.lit(1.0))) / 2)
    crowding = held.groupBy("gid", "tx", "ty").agg(F.least(depth, F.lit(FINEST)).cast("int").alias("depth"))
    cut = held.join(crowding, ["gid", "tx", "ty"]).mapInArrow(_cut, "gid long, x long, y long, side long, shape long, edges binary")
    found = cut.groupBy("gid", "x", "y").applyInArrow(_covered, "gid long, x long, y long, piece long, shape long, corners array<long>")
    found = found.withColumn("piece", -1 - F.xxhash64("gid", "x", "y", "piece").bitwiseAND((1 << 62) - 1)).checkpoint()
    return found.where("shape IS NULL").select("gid", "piece", "corners"), found.where("shape IS NOT NULL").select("shape", "piece")


def piece_edges(pieces: DataFrame) -> DataFrame:
    """(gid, grid_id, x1, y1, x2, y2): the borders of each piece, anticlockwise."""
    y0, l0, r0, y1, l1, r1 = (f"corners[{k}]" for k in range(6))
    path = [(l0, y0), (r0, y0), (r1, y1), (l1, y1), (l0, y0)]
    sides = ", ".join(f"named_struct('x1', {a}, 'y1', {b}, 'x2', {c}, 'y2', {d})" for (a, b), (c, d) in zip(path, path[1:]))
    return pieces.select("gid", F.col("piece").alias("grid_id"), F.expr(f"inline(array({sides}))")).where("x1 != x2 OR y1 != y2")
