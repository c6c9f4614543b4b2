"""A tile index of geometries: which tiles of a quadtree hold any of their points, and which lie wholly inside.

Level L has square tiles with sides of 360 / 2**L degrees, counted eastwards from -180 and
northwards from -90.  A tile owns its west and south borders; longitude 180 and latitude 90
belong to the last column and row.  Coordinates are plane.

Point lookups need only the `kept` rows: the largest tiles inside a polygon, which answer
without looking at its edges, and the smallest tiles along its edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.functions.scanline import covered_stretches, part_edges

LAST_LEVEL = 12
# Contact with a tile within this many degrees may count, so that rounding loses no tile.
SLACK = 5e-10


def point_tile(lon: Column, lat: Column, level: Column) -> tuple[Column, Column]:
    """The tile of a point at a level."""
    count = F.pow(F.lit(2.0), level)
    rows = F.greatest(count / 2, F.lit(1.0))
    return (F.least(F.floor((lon + 180.0) / (F.lit(360.0) / count)), count - 1).cast("int"),
            F.least(F.floor((lat + 90.0) / (F.lit(360.0) / count)), rows - 1).cast("int"))


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value): every whole number from first to last of each row."""
    count = np.maximum(last - first + 1, 0)
    row = np.repeat(np.arange(len(first)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count - first, count)


def _along(edges: np.ndarray, side: float, columns: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Tiles that the edges (x1, y1, x2, y2 from the south-west corner of the map) pass through."""
    turned = edges[:, 0] > edges[:, 2]
    x1, y1, x2, y2 = np.where(turned[:, None], edges[:, [2, 3, 0, 1]], edges[:, :4]).T
    on_map = (x2 >= 0) & (x1 <= 360) & (np.maximum(y1, y2) >= 0) & (np.minimum(y1, y2) <= 180)
    x1, y1, x2, y2 = (v[on_map] for v in (x1, y1, x2, y2))
    first, last = (np.clip(np.floor(v / side), 0, columns - 1).astype(np.int64) for v in (x1 - SLACK, x2 + SLACK))
    k, column = _spread(first, last)
    x1, y1, x2, y2 = (v[k] for v in (x1, y1, x2, y2))
    slope = (y2 - y1) / np.where(x2 > x1, x2 - x1, 1.0)
    left, right = np.clip(column * side, x1, x2), np.clip(np.minimum((column + 1) * side, 360.0), x1, x2)
    a, b = y1 + (left - x1) * slope, np.where(right >= x2, y2, y1 + (right - x1) * slope)
    low, high = np.minimum(a, b) - SLACK, np.maximum(a, b) + SLACK
    held = (high >= 0) & (low <= 180)
    first, last = (np.clip(np.floor(v[held] / side), 0, rows - 1).astype(np.int64) for v in (low, high))
    k, row = _spread(first, last)
    return column[held][k], row


def geometry_tiles(parts: list[dict], last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(level, tx, ty, inside, kept) of one geometry, from the last level up to 0."""
    columns, rows = 1 << last, max(1, 1 << last >> 1)
    side, corner = 360.0 / columns, np.array([180.0, 90.0])
    lines = []
    for part in parts:
        for ring in part["rings"]:
            xy = np.array([(q["x"], q["y"]) for q in ring]) + corner
            lines.append(np.column_stack((xy[:-1], xy[1:])) if len(xy) > 1 else np.column_stack((xy, xy)))
    tx, ty = _along(np.concatenate(lines), side, columns, rows)
    border, inner = np.unique(ty * columns + tx), np.zeros(0, np.int64)
    if parts[0]["dim"] == 2:
        edges = part_edges(parts)
        edges[:, :4] += np.tile(corner, 2)
        low, high = np.clip([edges[:, [1, 3]].min() // side, edges[:, [1, 3]].max() // side], 0, rows - 1).astype(int)
        line, start, end = covered_stretches(edges, (np.arange(low, high + 1) + 0.5) * side)
        first, final = np.maximum(np.ceil(start / side - 0.5), 0).astype(np.int64), np.minimum(np.ceil(end / side - 0.5) - 1, columns - 1).astype(np.int64)
        k, column = _spread(first, final)
        inner = np.setdiff1d((line[k] + low) * columns + column, border)
    kept_border = np.ones(len(border), bool)
    for level in range(last, -1, -1):
        columns = 1 << level
        above, count = np.unique((inner // columns >> 1) * max(1, columns >> 1) + (inner % columns >> 1), return_counts=True)
        full = above[count == 4]
        whole = np.isin((inner // columns >> 1) * max(1, columns >> 1) + (inner % columns >> 1), full)
        tiles, inside = np.concatenate((border, inner)), np.repeat([False, True], [len(border), len(inner)])
        yield level, tiles % columns, tiles // columns, inside, np.concatenate((kept_border, ~whole))
        border = np.union1d((border // columns >> 1) * max(1, columns >> 1) + (border % columns >> 1), above[count < 4])
        inner, kept_border = full, np.zeros(len(border), bool)


def tile_index(prepared: DataFrame, key: str = "restriction_id", last: int = LAST_LEVEL) -> DataFrame:
    """(key, level, tx, ty, inside, kept): one row for each level from 0 to `last` and tile that holds any point of the geometry `g`."""
    schema = T.StructType([prepared.schema[key], *(T.StructField(n, T.IntegerType()) for n in ("level", "tx", "ty")), *(T.StructField(n, T.BooleanType()) for n in ("inside", "kept"))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for row, parts in enumerate(batch.column("parts").to_pylist()):
                for level, *columns in geometry_tiles(parts, last):
                    n = len(columns[0])
                    values = [pa.repeat(batch.column(key)[row], n), pa.repeat(pa.scalar(level, pa.int32()), n), *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[2:]))]
                    yield pa.RecordBatch.from_arrays(values, schema=arrow)

    # small tables come in few partitions, but a row can take long
    tasks = prepared.sparkSession.sparkContext.defaultParallelism
    return prepared.select(key, "g.parts").repartition(tasks, key).mapInArrow(found, schema)
