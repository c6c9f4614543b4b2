"""Deal points and area shapes to tasks by place, so that each pair of them is met where both are.

The map is a quadtree: level L has square tiles with sides of 360 / 2**L degrees, counted
eastwards from -180 and northwards from -90.  A tile that holds more than MOST points and
shapes is cut in four, down to level FINEST; crowded tiles there are shared out among several
groups.  A point goes to its own tile and a shape to all that it meets, with only the edges that
matter there, so no group grows with the tables.  Coordinates are plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.operators.tile_index import point_tile

MOST, FINEST = 10_000, 13
# A longitude east of every point, latitudes beyond both poles, and edges that are not worth cutting down to a tile.
EAST, BEYOND, FEW_EDGES = 1e9, 1e9, 8
# Points times edges that are tested at once, and pairs in one batch of the result.
AT_ONCE, BATCH = 1_000_000, 500_000
SLACK = 1e-9


class Tiling:
    """The tiles that hold too much: sorted numbers of each level, and at the finest one the groups of points and of shapes."""

    def __init__(self, rows: list[tuple[int, int, int, int, int]], finest: int = FINEST):
        """rows: (level, tx, ty, points, shapes) of every crowded tile, down to the level `finest`."""
        self.finest = finest
        table = np.array(sorted((level, ty << 16 | tx, p, s) for level, tx, ty, p, s in rows), np.int64).reshape(-1, 4)
        self.crowded = [table[table[:, 0] == level, 1] for level in range(finest + 1)]
        self.groups = table[table[:, 0] == finest, 2:] // MOST + 1

    def _crowded(self, level: int, tx: np.ndarray, ty: np.ndarray) -> np.ndarray:
        return np.isin(ty << 16 | tx, self.crowded[level])

    def tiles(self, west: np.ndarray, south: np.ndarray, east: np.ndarray, north: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, level, tx, ty): the uncut tiles that each box meets."""
        row, tx, ty = np.arange(len(west)), np.zeros(len(west), np.int64), np.zeros(len(west), np.int64)
        out = []
        for level in range(self.finest + 1):
            cut = self._crowded(level, tx, ty) if level < self.finest else np.zeros(len(row), bool)
            out.append((row[~cut], np.full((~cut).sum(), level), tx[~cut], ty[~cut]))
            if not cut.any():
                break
            row, tx, ty = (np.tile(v[cut], 4) for v in (row, tx * 2, ty * 2 if level else ty))
            quarter = np.repeat(np.arange(4), cut.sum())
            tx, ty = tx + (quarter & 1), ty + (quarter >> 1)
            side, columns, rows = 360.0 / (2 << level), 2 << level, 1 << level
            first_x, last_x = (np.clip(np.floor((v[row] + 180.0) / side), 0, columns - 1) for v in (west, east))
            first_y, last_y = (np.clip(np.floor((v[row] + 90.0) / side), 0, rows - 1) for v in (south, north))
            met = (tx >= first_x) & (tx <= last_x) & (ty >= first_y) & (ty <= last_y)
            row, tx, ty = row[met], tx[met], ty[met]
        return tuple(np.concatenate(v) for v in zip(*out))

    def deal(self, level: np.ndarray, tx: np.ndarray, ty: np.ndarray, shapes: bool) -> tuple[np.ndarray, np.ndarray]:
        """(row, group): a tile is one group; of a shared one, points and shapes meet in the group of both their shares."""
        place, row = level << 48 | ty << 32 | tx << 16, np.arange(len(level))
        shared = (level == self.finest) & self._crowded(self.finest, tx, ty)
        if not shared.any():
            return row, place
        at = np.flatnonzero(shared)
        p, s = self.groups[np.searchsorted(self.crowded[self.finest], ty[at] << 16 | tx[at])].T
        own, other = (s, p) if shapes else (p, s)
        mine, again = np.arange(len(at)) % own, np.repeat(np.arange(len(at)), other)
        turn = np.arange(len(again)) - np.repeat(np.cumsum(other) - other, other)
        share = turn * s[again] + mine[again] if shapes else mine[again] * s[again] + turn
        return np.concatenate((row[~shared], at[again])), np.concatenate((place[~shared], place[at[again]] + share))


def tiling(points: DataFrame, shapes: DataFrame) -> Tiling:
    """Count points (lon, lat) and the middles of shapes (g) in tiles; only the few crowded tiles come to the driver."""
    g = F.col("g")
    places = points.select("lon", "lat", F.lit(1).alias("p"), F.lit(0).alias("s")).unionByName(
        shapes.select(((g.xmin + g.xmax) / 2).alias("lon"), ((g.ymin + g.ymax) / 2).alias("lat"), F.lit(0).alias("p"), F.lit(1).alias("s")))
    tx, ty = point_tile(F.col("lon"), F.col("lat"), F.lit(FINEST))
    fine = places.groupBy(tx.alias("x"), ty.alias("y")).agg(F.sum("p").alias("p"), F.sum("s").alias("s"))
    levels = fine.select("*", F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level"))
    up = levels.select("level", F.expr(f"shiftright(x, {FINEST} - level)").alias("tx"), F.expr(f"shiftright(y, {FINEST} - level)").alias("ty"), "p", "s")
    return Tiling([tuple(r) for r in up.groupBy("level", "tx", "ty").agg(F.sum("p").alias("p"), F.sum("s").alias("s")).where(F.col("p") + F.col("s") > MOST).collect()])


def polygon_edges(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(edges, first): rows x1, y1, x2, y2, part for all polygons of a column of geometry parts, and where each geometry's begin."""
    def held(lists: pa.Array) -> np.ndarray:
        return pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)

    part_count, flat = held(parts), parts.flatten()
    rings = pc.struct_field(flat, "rings")
    ring_count, points = held(rings), rings.flatten()
    size, q = held(points), points.flatten()
    xy = np.column_stack([pc.struct_field(q, n).to_numpy(zero_copy_only=False) for n in ("x", "y")])
    part = np.repeat(np.arange(len(flat)) - np.repeat(np.cumsum(part_count) - part_count, part_count), ring_count)
    geometry = np.repeat(np.repeat(np.arange(len(parts)), part_count), ring_count)
    edge_count = size - 1
    ring = np.repeat(np.arange(len(size)), edge_count)
    start = np.arange(len(ring)) + ring  # one position more than edges in every ring before
    edges = np.column_stack((xy[start], xy[start + 1], part[ring]))
    return edges, np.searchsorted(geometry[ring], np.arange(len(parts) + 1))


def edges_in_tile(edges: np.ndarray, west: float, south: float, east: float, north: float) -> np.ndarray:
    """Edges that give the same answer as `edges` for every point of a tile; none if all its points are outside.

    Edges east of the tile only count how often they pass a point's latitude.  Each end of
    such an edge turns that count for the points south of it, and ends that meet cancel out.
    """
    x1, y1, x2, y2, part = edges.T
    meets = (np.maximum(x1, x2) >= west - SLACK) & (np.maximum(y1, y2) >= south - SLACK) & (np.minimum(y1, y2) <= north + SLACK)
    beside = meets & (np.minimum(x1, x2) > east + SLACK)
    kept = edges[meets & ~beside]
    if not beside.any():
        return kept
    ends = np.column_stack((np.tile(part[beside], 2), np.minimum(np.concatenate((y1[beside], y2[beside])), north + 1.0)))
    ends, count = np.unique(ends[ends[:, 1] > south - SLACK], axis=0, return_counts=True)
    part, y = ends[count % 2 == 1].T
    turns = np.column_stack((np.full(len(y), EAST), y, np.full(len(y), EAST), np.full(len(y), -BEYOND), part))
    out = np.concatenate((kept, turns))
    return out[np.argsort(out[:, 4], kind="stable")]


def covered(lon: np.ndarray, lat: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """True for points in some part of a polygon or on its edges (even-odd)."""
    first = np.flatnonzero(np.diff(edges[:, 4], prepend=-1.0))
    x1, y1, x2, y2 = edges[:, :4].T[:, :, None]
    out = np.zeros(len(lon), bool)
    step = max(1, AT_ONCE // len(edges))
    for k in range(0, len(lon), step):
        px, py = lon[k:k + step], lat[k:k + step]
        crosses = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / np.where(y2 == y1, 1.0, y2 - y1))
        on = (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
        on &= np.abs((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) <= 1e-12
        out[k:k + step] = np.logical_xor.reduceat(crosses, first, axis=0).any(axis=0) | on.any(axis=0)
    return out


def _numbers(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) if isinstance(batch, pa.RecordBatch) else batch.column(n).to_numpy() for n in names]


def over_all_tasks(shapes: DataFrame, *by: str) -> DataFrame:
    """Small tables come in few partitions, but a shape can take long."""
    return shapes.repartition(4 * shapes.sparkSession.sparkContext.defaultParallelism, *by)


def _dealt_points(points: DataFrame, cut: Tiling) -> DataFrame:
    """The points with their `group`."""
    schema = T.StructType([*points.schema, T.StructField("group", T.LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lon, lat = _numbers(batch, "lon", "lat")
            row, *tile = cut.tiles(lon, lat, lon, lat)
            again, group = cut.deal(*tile, shapes=False)
            kept = batch.take(pa.array(row[again]))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(group)], schema=to_arrow_schema(schema))

    return points.mapInArrow(deal, schema)


def _dealt_shapes(shapes: DataFrame, cut: Tiling) -> DataFrame:
    """The shapes (BOX, parts and other columns) with `edges` in place of their parts, once for each `group` they meet."""
    names = [c for c in shapes.columns if c != "parts"]
    schema = T.StructType([*shapes.select(names).schema, T.StructField("edges", T.BinaryType()), T.StructField("group", T.LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                edges, first = polygon_edges(batch.column("parts"))
                row, level, tx, ty = cut.tiles(*_numbers(batch, *BOX))
                alone, packed = np.bincount(row, minlength=batch.num_rows) == 1, []
                for k, lv, x, y in zip(row.tolist(), level.tolist(), tx.tolist(), ty.tolist()):
                    own = edges[first[k]:first[k + 1]]
                    if not alone[k] and len(own) > FEW_EDGES:
                        side = 360.0 / (1 << lv)
                        own = edges_in_tile(own, x * side - 180.0, y * side - 90.0, (x + 1) * side - 180.0, (y + 1) * side - 90.0)
                    packed.append(own.tobytes())
                held = np.flatnonzero([len(e) > 0 for e in packed])
                again, group = cut.deal(level[held], tx[held], ty[held], shapes=True)
                kept = batch.select(names).take(pa.array(row[held[again]]))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([packed[k] for k in held[again]], pa.binary()), pa.array(group)], schema=to_arrow_schema(schema))

    return over_all_tasks(shapes, *BOX).mapInArrow(deal, schema)


BOX = ["xmin", "ymin", "xmax", "ymax"]


def covering_pairs(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Every pair of a point (lon, lat) and a polygon (g) that covers it, borders included: the other columns of both."""
    cut = tiling(points, areas)
    about = [c for c in areas.columns if c != "g"]
    own = [c for c in points.columns if c not in ("lon", "lat")]
    shapes = areas.select(*about, *[F.col(f"g.{n}").alias(n) for n in BOX], "g.parts")
    schema = T.StructType([*points.select(own).schema, *areas.select(about).schema])

    def meet(some: pa.Table, around: pa.Table) -> pa.Table:
        lon, lat = _numbers(some, "lon", "lat")
        order = np.argsort(lon)
        lon, lat = lon[order], lat[order]
        west, south, east, north = _numbers(around, *BOX)
        start, end = np.searchsorted(lon, west, "left"), np.searchsorted(lon, east, "right")
        packed, found, shape = around.column("edges"), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in np.flatnonzero(start < end).tolist():
            near = start[k] + np.flatnonzero((lat[start[k]:end[k]] >= south[k]) & (lat[start[k]:end[k]] <= north[k]))
            if len(near):
                near = near[covered(lon[near], lat[near], np.frombuffer(packed[k].as_buffer()).reshape(-1, 5))]
                found.append(near)
                shape.append(np.full(len(near), k))
        point, shape = order[np.concatenate(found)], np.concatenate(shape)
        by_point = np.argsort(point, kind="stable")  # written to files, runs of equal points take little room
        point, shape = point[by_point], shape[by_point]
        some, around, arrow = some.select(own).combine_chunks(), around.select(about).combine_chunks(), to_arrow_schema(schema)
        batches = []
        for k in range(0, len(point), BATCH):
            columns = [*some.take(pa.array(point[k:k + BATCH])).columns, *around.take(pa.array(shape[k:k + BATCH])).columns]
            batches += pa.table(columns, schema=arrow).combine_chunks().to_batches()
        return pa.Table.from_batches(batches, schema=arrow)

    return _dealt_points(points, cut).groupBy("group").cogroup(_dealt_shapes(shapes, cut).groupBy("group")).applyInArrow(meet, schema)
