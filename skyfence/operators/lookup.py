"""Restriction lookups: request validation, radius joins, point-in-polygon and filters.

The service answers one (lat, long, rad) triple at a time; here every operator
takes a table of requests.  Joins never compare all pairs: both sides are
keyed by tiles (see `skyfence.functions.tiles`).  For distances, the candidate pairs left
are joined to the geometry's edges in runs of at most RUN, so that a shape with thousands
of edges is measured only where it can be near or decide whether the point is inside.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.functions import tiles
from skyfence.functions.distance import measure
from skyfence.functions.geodesy import explode_edges, planar_crosses_east, planar_on_edge
from skyfence.functions.geojson import with_geometry
from skyfence.functions.numbers import parse_decimal, parse_finite, parse_instant, strip_blank
from skyfence.operators.reach import pairs_in_reach
from skyfence.operators.spread import covering_pairs
from skyfence.operators.tile_index import point_tile
from skyfence.session import checkpoint_dir

# Edges that are measured together, and edges held at once while measuring.
RUN, MOST_EDGES = 64, 100_000

# -- requests -------------------------------------------------------------------------------
def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Repeated log rows (same request_id) count once.

    Rows are dealt out as they are read: repeats are rare, so looking for them before that would
    only sort the log once more, in as few tasks as its files allow.
    """
    return requests.repartition("request_id").dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse lat, long and rad of each request; reason is NULL for valid requests.

    'missing': a value is NULL or ""; 'not_number': blank, not a decimal number
    or not finite; 'out_of_range': |lat| > 90, |long| > 180 or rad < 0.
    """
    vals = {"lat": F.col("lat"), "long": F.col("long"), "rad": F.col("rad")}
    missing = None
    for c in vals.values():
        cond = c.isNull() | (c == "")
        missing = cond if missing is None else (missing | cond)
    lat, lon, rad = parse_finite(vals["lat"]), parse_finite(vals["long"]), parse_finite(vals["rad"])
    out = requests.withColumn("__lat", lat).withColumn("__lon", lon).withColumn("__rad", rad)
    not_number = F.col("__lat").isNull() | F.col("__lon").isNull() | F.col("__rad").isNull()
    out_of_range = (F.abs(F.col("__lat")) > 90) | (F.abs(F.col("__lon")) > 180) | (F.col("__rad") < 0)
    reason = (F.when(missing, F.lit("missing")).when(not_number, F.lit("not_number"))
              .when(out_of_range, F.lit("out_of_range")))
    out = out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    keep = F.col("valid")
    return (out.withColumn("lat_deg", F.when(keep, F.col("__lat")))
            .withColumn("lon_deg", F.when(keep, F.col("__lon")))
            .withColumn("radius_m", F.when(keep, F.col("__rad")))
            .drop("__lat", "__lon", "__rad"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Distinct valid requests with lat_deg, lon_deg, radius_m and their other columns."""
    numbers = F.struct(*[parse_decimal(F.col(c)).alias(n) for c, n in (("lat", "lat_deg"), ("long", "lon_deg"), ("rad", "radius_m"))])
    # exploded, as filters on the numbers would parse them once more
    parsed = requests.repartition("request_id").select("*", F.inline(F.array(numbers)))
    in_range = (F.abs("lat_deg") <= 90) & (F.abs("lon_deg") <= 180) & (F.col("radius_m") >= 0) & (F.col("radius_m") < float("inf"))
    return parsed.where(in_range).dropDuplicates(["request_id"])


# -- restrictions ---------------------------------------------------------------------------
def prepare_geometries(df: DataFrame, key: str = "restriction_id", text_col: str = "geom") -> DataFrame:
    """Rows with a usable geometry, parsed into column `g` (GEOM)."""
    return with_geometry(df, text_col, "g").where(F.col("g").isNotNull())


def stored_geometries(df: DataFrame, text_col: str = "geom") -> DataFrame:
    """The prepared rows, parsed once and kept in the checkpoint folder for every branch of a job that reads them."""
    checkpoint_dir(df.sparkSession)
    return prepare_geometries(df, text_col=text_col).checkpoint()


def area_only(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("g.kind").isin("Polygon", "MultiPolygon"))


def _runs_of(part: dict) -> Iterator[tuple]:
    """(west, south, east, north, pole, edges) for each run of edges of one part of a geometry."""
    rings = []
    for ring in part["rings"]:
        xy = np.array([(q["x"], q["y"]) for q in ring])
        ends = xy[1:] if len(xy) > 1 else xy
        edges = np.column_stack((xy[:len(ends)], ends, np.zeros(len(ends))))
        around = np.sum((ends[:, 0] - edges[:, 0] + 180.0) % 360.0 - 180.0)
        # a polygon's ring around a pole holds the pole that it lies nearer to
        edges[0, 4] = part["dim"] == 2 and abs(around) > 180.0 and xy[:, 1].mean() > 0
        rings.append(edges)
    edges = np.concatenate(rings)
    for k in range(0, len(edges), RUN):
        run = edges[k:k + RUN]
        x = run[:, [0, 2]]
        wraps = np.abs(x).max() > 180.0 or np.ptp(x, axis=1).max() > 180.0
        west, east = (-180.0, 180.0) if wraps else (x.min(), x.max())
        yield west, run[:, [1, 3]].min(), east, run[:, [1, 3]].max(), bool(run[:, 4].any()), run.tobytes()


def edge_runs(prepared: DataFrame, key: str = "restriction_id") -> DataFrame:
    """(key, part, runs, area, west, south, east, north, pole, edges): each geometry's edges in runs of at most RUN.

    `runs` counts the geometry's runs; south and north allow for the bowing of great circles;
    edges holds x1, y1, x2, y2 and a pole count as packed doubles.
    """
    schema = T.StructType([prepared.schema[key], T.StructField("part", T.IntegerType()), T.StructField("runs", T.IntegerType()), T.StructField("area", T.BooleanType()),
                           *(T.StructField(n, T.DoubleType()) for n in ("west", "south", "east", "north")), T.StructField("pole", T.BooleanType()), T.StructField("edges", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            rows = []
            for name, parts in zip(batch.column(key).to_pylist(), batch.column("parts").to_pylist()):
                found = [(k, part["dim"] == 2, *run) for k, part in enumerate(parts) for run in _runs_of(part)]
                rows += [(name, k, len(found), *run) for k, *run in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(arrow), arrow)], schema=arrow)

    runs = prepared.select(key, "g.parts").mapInArrow(cut, schema)
    south, north = tiles.bowed_lat_bounds(F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    return runs.withColumns({"south": south, "north": north})


# -- distance joins -------------------------------------------------------------------------
def distance_tiles(prepared: DataFrame, levels: DataFrame, key: str = "restriction_id") -> DataFrame:
    """(key, level, meet, tx, ty, west, south, east, north): where probes of each level meet each geometry.

    The tiles hold every point within the level's allowance of the geometry
    (great-circle bowing included).  There are at most 25 for a geometry and level,
    or for each part of a shape split at the 180 degree meridian.
    """
    sides = [F.col(f"g.{n}") for n in ("xmin", "ymin", "xmax", "ymax")]
    south, north = tiles.bowed_lat_bounds(*sides)
    box = {"west": sides[0], "south": south, "east": sides[2], "north": north}
    p = prepared.select(key, *[v.alias(n) for n, v in box.items()], tiles.pieces("g").alias("pieces")).crossJoin(levels)
    allowed = tiles.allowance_m(F.col("level"))

    def widened(b):
        sides = tiles.widened_box(b["xmin"], b["ymin"], b["xmax"], b["ymax"], allowed)
        return F.struct(*[c.alias(n) for c, n in zip(sides, ("xmin", "ymin", "xmax", "ymax"))])

    p = p.withColumn("pieces", F.transform("pieces", widened))
    p = p.withColumn("meet", F.array_max(F.transform("pieces", lambda b: tiles.meeting_level(
        b["xmax"] - b["xmin"], b["ymax"] - b["ymin"], F.col("level")))))
    found = F.array_distinct(F.flatten(F.transform("pieces", lambda b: tiles.box_tiles(
        b["xmin"], b["ymin"], b["xmax"], b["ymax"], F.col("meet")))))
    return p.select(key, *box, "level", "meet", F.inline(found))


REACH = ["lon", "lat", "reach", "aside", "up"]


def with_reach(probes: DataFrame, probe_key: str, lon: str, lat: str, metres) -> DataFrame:
    """(probe_key, lon, lat, reach, aside, up): each point with its reach in metres and in degrees of longitude and latitude."""
    p = probes.select(probe_key, F.col(lon).alias("lon"), F.col(lat).alias("lat"), metres.cast("double").alias("reach"))
    aside, up = tiles.reach_degrees(F.col("lat"), F.col("reach"))
    return p.withColumns({"aside": aside, "up": up})


def near_pairs(probes: DataFrame, prepared: DataFrame, levels: DataFrame, probe_key: str, key: str) -> DataFrame:
    """(probe_key, key, REACH), each pair once, where the geometry's box may be in reach.

    `probes` come from `with_reach` and carry their level; `levels` lists the levels in use.
    """
    gt = distance_tiles(prepared, levels, key)
    meets = F.broadcast(gt.select("level", "meet").distinct())  # at most 17 x 17 rows
    pt = probes.join(meets, "level")
    pt = pt.withColumn("tx", tiles.tile_x(F.col("lon"), F.col("meet"))).withColumn("ty", tiles.tile_y(F.col("lat"), F.col("meet")))
    cand = pt.join(gt, ["level", "meet", "tx", "ty"])
    return cand.where(tiles.box_in_reach(*[F.col(c) for c in ("lon", "lat", "aside", "up", "west", "south", "east", "north")])).select(probe_key, key, *REACH)


def exact_distances(cand: DataFrame, runs: DataFrame, probe_key: str = "request_id", key: str = "restriction_id") -> DataFrame:
    """(probe_key, key, distance_m) of the candidate pairs (probe_key, key, REACH) within reach; zero inside polygons.

    Most geometries are a single run, whose pairs are finished where they are measured.
    Only those with more runs are aggregated, each part's crossings by themselves.
    """
    c = F.col
    near = tiles.box_in_reach(*[c(n) for n in ("lon", "lat", "aside", "up", "west", "south", "east", "north")])
    decides = c("area") & (c("pole") | (c("lon").between(c("west"), c("east")) & (c("lat") <= c("north"))))
    pairs = cand.join(runs, key).where(near | decides).select(probe_key, key, "part", "runs", "area", "lon", "lat", "reach", "edges")
    schema = T.StructType([*pairs.select(probe_key, key, "part", "runs").schema, T.StructField("distance_m", T.DoubleType()), T.StructField("odd", T.BooleanType())])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            step = max(1, MOST_EDGES // RUN)
            for batch in (whole.slice(k, step) for k in range(0, whole.num_rows, step)):
                packed = batch.column("edges").to_pylist()
                lon, lat, reach = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("lon", "lat", "reach"))
                metres, odd = measure(lon, lat, reach, np.frombuffer(b"".join(packed)).reshape(-1, 5), np.array([len(e) // 40 for e in packed]))
                odd &= batch.column("area").to_numpy(zero_copy_only=False)
                kept = pa.array(np.flatnonzero(odd | (metres < np.inf)))
                columns = [batch.column(n) for n in (probe_key, key, "part", "runs")] + [pa.array(metres), pa.array(odd)]
                yield pa.RecordBatch.from_arrays([x.take(kept) for x in columns], schema=to_arrow_schema(schema))

    found = pairs.mapInArrow(measured, schema)
    metres = F.when(c("odd"), 0.0).otherwise(c("distance_m")).alias("distance_m")
    parts = found.where("runs > 1").groupBy(probe_key, key, "part").agg(F.min("distance_m").alias("distance_m"), (F.sum(c("odd").cast("int")) % 2 == 1).alias("odd"))
    several = parts.select(probe_key, key, metres).groupBy(probe_key, key).agg(F.min("distance_m").alias("distance_m")).where(c("distance_m") < float("inf"))
    return found.where("runs = 1").select(probe_key, key, metres).unionByName(several)


def radius_join(probes: DataFrame, prepared: DataFrame, probe_key: str = "request_id", key: str = "restriction_id",
                lon: str = "lon_deg", lat: str = "lat_deg", radius: str = "radius_m", of_point: Sequence[str] = (), counted: bool = False) -> DataFrame:
    """(probe_key, of_point, key, distance_m) for every geometry within each probe's own radius.

    `counted` gives (probe_key, of_point, matches, min_distance_m) instead, one row for every probe with a match; then no pairs leave the tasks.
    """
    points = probes.select(probe_key, *of_point, F.col(lon).alias("lon"), F.col(lat).alias("lat"), F.col(radius).cast("double").alias("reach"))
    if not counted:
        return pairs_in_reach(points, prepared.select(key, "g"), key, [probe_key, *of_point])
    shares = pairs_in_reach(points, prepared.select(key, "g"), key, [probe_key, *of_point], counted=True)
    return shares.groupBy(probe_key, *of_point).agg(F.sum("matches").alias("matches"), F.min("min_distance_m").alias("min_distance_m"))


def nearest(probes: DataFrame, prepared: DataFrame, probe_key: str = "request_id", key: str = "restriction_id",
            lon: str = "lon_deg", lat: str = "lat_deg") -> DataFrame:
    """The closest geometry to every probe (ties by least key), at any distance.

    The search widens by two levels at a time: at each, a probe meets every geometry within
    the level's allowance.  A probe that finds one is done; the others go on, over
    at most nine steps that each cut lineage.
    """
    checkpoint_dir(probes.sparkSession)
    runs, open_ = edge_runs(prepared, key).checkpoint(), probes.select(probe_key, lon, lat).checkpoint()
    found = None
    for level in range(0, tiles.TOP_LEVEL + 1, 2):
        pt = with_reach(open_, probe_key, lon, lat, F.lit(tiles.allowance_py(level))).withColumn("level", F.lit(level))
        levels = F.broadcast(pt.sparkSession.range(1).select(F.lit(level).alias("level")))
        pairs = exact_distances(near_pairs(pt, prepared, levels, probe_key, key), runs, probe_key, key)
        best = pairs.groupBy(probe_key).agg(F.min(F.struct("distance_m", key)).alias("b")).checkpoint()
        found = best if found is None else found.unionByName(best)
        open_ = open_.join(best, probe_key, "left_anti").checkpoint()
        if open_.isEmpty():
            break
    least = found.select(probe_key, F.col(f"b.{key}").alias(key), F.col("b.distance_m").alias("distance_m"))
    return probes.select(probe_key).join(least, probe_key, "left")


# -- point in polygon (planar) --------------------------------------------------------------
def point_in_polygon_pairs(points: DataFrame, prepared_areas: DataFrame, probe_key: str = "request_id",
                           key: str = "restriction_id", lon: str = "lon_deg", lat: str = "lat_deg",
                           index: DataFrame | None = None, of_point: Sequence[str] = (), of_area: Sequence[str] = ()) -> DataFrame:
    """(probe_key, key) where the point lies in some part of the polygon (planar, boundary included, even-odd).

    The columns `of_point` and `of_area` come along, so that pairs need no join to be filtered.
    With a stored `tile_index` of the polygons as `index`, points in a tile wholly inside a polygon are answered by it.
    """
    if index is None:
        near = points.select(probe_key, F.col(lon).alias("lon"), F.col(lat).alias("lat"), *of_point)
        return covering_pairs(near, prepared_areas.select(key, "g", *of_area)).select(probe_key, key, *of_point, *of_area)
    pairs = _indexed_pairs(points, prepared_areas, probe_key, key, lon, lat, index)
    for more, name, table in ((of_point, probe_key, points), (of_area, key, prepared_areas)):
        pairs = pairs.join(table.select(name, *more), name) if more else pairs
    return pairs.select(probe_key, key, *of_point, *of_area)


def _indexed_pairs(points: DataFrame, prepared_areas: DataFrame, probe_key: str, key: str, lon: str, lat: str, index: DataFrame) -> DataFrame:
    """(probe_key, key): the index answers points wholly inside a polygon; others are tested against the edges."""
    kept = index.where("kept").select(key, "level", "tx", "ty", "inside")
    pts = points.select(probe_key, F.col(lon).alias("__lon"), F.col(lat).alias("__lat")).crossJoin(tiles.levels_in_use(kept, "level"))
    tx, ty = point_tile(F.col("__lon"), F.col("__lat"), F.col("level"))
    cand = pts.withColumns({"tx": tx, "ty": ty}).join(kept, ["level", "tx", "ty"]).select(probe_key, key, "__lon", "__lat", "inside")
    px, py = F.col("__lon"), F.col("__lat")
    g = prepared_areas.select(key, *[F.col(f"g.{c}").alias(f"__{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    near = cand.where("NOT inside").join(g, key).where(px.between(F.col("__xmin"), F.col("__xmax")) & py.between(F.col("__ymin"), F.col("__ymax")))
    j = near.select(probe_key, key, "__lon", "__lat").join(explode_edges(prepared_areas, "g", [key]).where("ar"), key)
    j = j.select(probe_key, key, "part", planar_crosses_east(px, py).alias("k"), planar_on_edge(px, py).alias("on"))
    agg = j.groupBy(probe_key, key, "part").agg(F.sum("k").alias("k"), F.max("on").alias("on"))
    tested = agg.where(F.col("on") | (F.pmod(F.col("k"), F.lit(2)) == 1)).select(probe_key, key).distinct()
    return cand.where("inside").select(probe_key, key).unionByName(tested)


# -- vertical and time filters --------------------------------------------------------------
def altitude_ft(requests: DataFrame) -> DataFrame:
    return requests.withColumn("altitude_ft", parse_finite(F.col("alt_ft")))


def in_band(alt, floor, ceiling):
    """floor <= alt <= ceiling with open NULL bounds; a NULL altitude passes."""
    return alt.isNull() | ((floor.isNull() | (floor <= alt)) & (ceiling.isNull() | (alt <= ceiling)))


def request_time(requests: DataFrame) -> DataFrame:
    """t: the requested instant, or received_at when none parses."""
    return requests.withColumn("t", F.coalesce(parse_instant(F.col("at")), F.col("received_at")))


def active(t, valid_from, valid_to):
    """valid_from <= t < valid_to with open NULL bounds."""
    return (valid_from.isNull() | (valid_from <= t)) & (valid_to.isNull() | (t < valid_to))


def trimmed_category(c):
    return strip_blank(c)
