"""Dissolve jobs: airport sets, components, unions, zones, zone links and their reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.functions.geojson import planar_area_sql
from skyfence.operators import lookup as L
from skyfence.operators.areas import SNAP, borders_through_boxes, shared_area
from skyfence.operators.dissolve import Dissolve, airport_sets, attach_sets, polygon_geojson_sql, polygon_geom
from skyfence.operators.merge import assign_ids
from skyfence.plans.ingest import ingest
from skyfence.session import checkpoint_dir, scratch_path
from skyfence.sources.tables import Tables, export_text, write_table

# The stored zone table and its airport links; identity is a digest of height, unit and geometry.
ZONES = ("zone_id long, run int, zone_key long, max_height int, unit string, xmin double, ymin double, xmax double, ymax double, "
         "geom string, identity string")
# What a cell may have outside a zone and still count as inside (square degrees): rounding along its border.
NARROW = 1e-10
ZONE_LINKS = "zone_id long, faa_id string"


def dissolve(spark: SparkSession, location: str) -> Dissolve:
    t = Tables(spark, location)
    return Dissolve(spark, t.grid_cells, t.cell_airports)


def airport_set_per_cell(spark: SparkSession, location: str) -> DataFrame:
    """Ascending distinct airport ids of every linked grid_id."""
    return airport_sets(Tables(spark, location).cell_airports)


def distinct_airport_sets(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct airport set with the number of cells carrying it."""
    return airport_set_per_cell(spark, location).groupBy("airport_ids").agg(F.count(F.lit(1)).alias("cells"))


def attach_airport_sets(spark: SparkSession, location: str) -> DataFrame:
    """Stored cells with their airport set; unlinked cells drop out."""
    t = Tables(spark, location)
    return attach_sets(t.grid_cells, t.cell_airports).select("grid_id", "max_height", "unit", "airport_ids")


def cells_with_airport_set(spark: SparkSession, location: str, ids=None) -> DataFrame:
    """Cells whose airport set is exactly the distinct `ids` (an empty list matches nothing).

    Without `ids`, the set carried by the most cells (least set on ties) is
    used, found by Spark and joined in, so nothing passes through the driver.
    """
    a = attach_airport_sets(spark, location)
    if ids is None:
        top = distinct_airport_sets(spark, location).orderBy(F.desc("cells"), F.asc("airport_ids")).limit(1)
        return a.join(F.broadcast(top.select("airport_ids")), "airport_ids").select("grid_id", "max_height", "unit")
    wanted = sorted({int(i) for i in ids})
    if not wanted:
        return a.where(F.lit(False)).select("grid_id", "max_height", "unit")
    target = F.array(*[F.lit(i).cast("bigint") for i in wanted])
    return a.where(F.col("airport_ids") == target).select("grid_id", "max_height", "unit")


def quarantine_airport_sets(spark: SparkSession, location: str) -> DataFrame:
    """Airport sets that cannot be dissolved, with their cell count and reason."""
    return dissolve(spark, location).failed


def cell_components(spark: SparkSession, location: str) -> DataFrame:
    """Every linked cell of a dissolvable set with its component (least reachable grid_id) and size."""
    return dissolve(spark, location).components()


def _box_cols(c: str = "box"):
    return [F.col(f"{c}.{k}").alias(k) for k in ("xmin", "ymin", "xmax", "ymax")]


def dump_parts(spark: SparkSession, location: str) -> DataFrame:
    """One row per polygon of each group's union, holes attached."""
    p = dissolve(spark, location).parts()
    return p.select("airport_ids", "max_height", "unit", "part_key", "cells", "area_deg2", "holes", *_box_cols())


def multipolygon_text(rings_list_col: str) -> F.Column:
    return F.expr(f"to_json(named_struct('type', 'MultiPolygon', 'coordinates', "
                  f"transform({rings_list_col}, rs -> {polygon_geojson_sql('rs')})))")


def polygon_text(rings_col: str) -> F.Column:
    return F.expr(f"to_json(named_struct('type', 'Polygon', 'coordinates', {polygon_geojson_sql(rings_col)}))")


def union_cells(spark: SparkSession, location: str) -> DataFrame:
    """One MultiPolygon per group (airport set, height, unit) with its counts and box."""
    p = dissolve(spark, location).parts()
    g = p.groupBy("airport_ids", "max_height", "unit").agg(
        F.sum("cells").alias("cells"), F.sum("area_deg2").alias("area_deg2"), F.count(F.lit(1)).cast("int").alias("parts"),
        F.sum("holes").cast("int").alias("holes"),
        F.min("box.xmin").alias("xmin"), F.min("box.ymin").alias("ymin"), F.max("box.xmax").alias("xmax"), F.max("box.ymax").alias("ymax"),
        F.sort_array(F.collect_list(F.struct("part_key", "rings"))).alias("__p"))
    g = g.withColumn("__r", F.transform("__p", lambda s: s["rings"]))
    return g.select("airport_ids", "max_height", "unit", "cells", "area_deg2", "parts", "holes",
                    "xmin", "ymin", "xmax", "ymax", multipolygon_text("__r").alias("geom"))


def _zones(spark: SparkSession, location: str) -> DataFrame:
    return dissolve(spark, location).zones()


def zones_table(z: DataFrame) -> DataFrame:
    return z.select("zone_key", "max_height", "unit", "cells", "area_deg2", "holes", *_box_cols(),
                    polygon_text("rings").alias("geom"))


def build_zones(spark: SparkSession, location: str) -> DataFrame:
    """The zone table: one row per distinct (height, unit, geometry) of the dissolved parts."""
    return zones_table(_zones(spark, location))


def prepared_zones(z: DataFrame) -> DataFrame:
    return z.select("zone_key", "max_height", "unit", "rings", polygon_geom("rings", "box").alias("g"))


def contained_cells(zones: DataFrame, cells: DataFrame, match_nulls: bool = False) -> DataFrame:
    """(zone_key, grid_id): cells whose shape lies in the zone, same height and unit.

    Cells without a height or unit are in no zone, unless `match_nulls`: then null equals null.

    An upright rectangle lies in a zone if its centre does and no border of the zone passes
    through it.  Cells of other forms must share their whole area with the zone.
    """
    if not match_nulls:
        cells = cells.where(F.col("max_height").isNotNull() & F.col("unit").isNotNull())
    checkpoint_dir(cells.sparkSession)
    area, box = F.expr(planar_area_sql("g")), (F.col("g.xmax") - F.col("g.xmin")) * (F.col("g.ymax") - F.col("g.ymin"))
    g = L.area_only(L.prepare_geometries(cells, "grid_id", "shape")).select("grid_id", "g", area.alias("area"), (F.abs(area - box) <= box * 1e-9).alias("upright")).checkpoint()
    pz = prepared_zones(zones).checkpoint()
    # a corner of any other shape stands for it: where the corner isn't in the zone, neither is the cell
    corner = F.col("g.parts")[0]["rings"][0][0]
    snapped = lambda c: F.round(c * SNAP) / SNAP  # like the zone's corners, so that one on its border compares as on it
    point = [F.when(F.col("upright"), (F.col(f"g.{c}min") + F.col(f"g.{c}max")) / 2).otherwise(snapped(corner[c])).alias(n) for c, n in (("x", "lon_deg"), ("y", "lat_deg"))]
    hits = L.point_in_polygon_pairs(g.select("grid_id", *point), pz, probe_key="grid_id", key="zone_key")
    values = ["max_height", "unit"]
    hits = hits.join(pz.select("zone_key", *values), "zone_key").join(cells.select("grid_id", *[F.col(c).alias(f"own_{c}") for c in values]), "grid_id")
    hits = hits.where("max_height <=> own_max_height AND unit <=> own_unit").select("zone_key", "grid_id").checkpoint()
    boxes = g.where("upright").select("grid_id", *[f"g.{c}" for c in ("xmin", "ymin", "xmax", "ymax")])
    cut = borders_through_boxes(pz, "zone_key", boxes, "grid_id", margin=2.0 / SNAP)
    plain = hits.join(boxes.select("grid_id"), "grid_id").join(cut, ["zone_key", "grid_id"], "left_anti")
    other = g.where("NOT upright")
    shared = shared_area(hits.join(other.select("grid_id"), "grid_id").select(F.col("zone_key").alias("a"), F.col("grid_id").alias("b")),
                         pz.select(F.col("zone_key").alias("a"), "g.parts"), other.select(F.col("grid_id").alias("b"), "g.parts"))
    whole = shared.join(other.select("grid_id", "area"), F.col("b") == F.col("grid_id")).where(F.col("shared_deg2") >= F.col("area") - NARROW)
    return plain.select("zone_key", "grid_id").unionByName(whole.select(F.col("a").alias("zone_key"), "grid_id"))


def zone_links(zones: DataFrame, cells: DataFrame, links: DataFrame) -> DataFrame:
    """(zone_key, airport_id) over every cell the zone contains."""
    return contained_cells(zones, cells).join(links, "grid_id").select("zone_key", "airport_id").distinct()


def build_zone_links(spark: SparkSession, location: str) -> DataFrame:
    """Each zone linked to every airport of any cell it contains at the same height and unit."""
    t = Tables(spark, location)
    return zone_links(_zones(spark, location), t.grid_cells, t.cell_airports)


def zone_contains_cell(spark: SparkSession, location: str) -> DataFrame:
    """Every (zone, cell) with the cell inside the zone at equal height and unit, and whether it is a member."""
    d = dissolve(spark, location)
    inside = contained_cells(d.zones(), Tables(spark, location).grid_cells)
    members = d.members_of_zones().withColumn("member", F.lit(True))
    out = inside.join(members, ["zone_key", "grid_id"], "left")
    return out.select("zone_key", "grid_id", F.coalesce(F.col("member"), F.lit(False)).alias("member"))


def dissolve_summary(spark: SparkSession, location: str) -> DataFrame:
    """One row: airport sets, dissolved and failed sets, zones."""
    d = dissolve(spark, location)
    sets = d.linked.select("airport_ids").distinct().agg(F.count(F.lit(1)).alias("sets"))
    failed = d.failed.agg(F.count(F.lit(1)).alias("failed"))
    zones = d.zones().agg(F.count(F.lit(1)).alias("zones"))
    one = sets.crossJoin(failed).crossJoin(zones)
    return one.select("sets", (F.col("sets") - F.col("failed")).alias("succeeded"), "failed", "zones")


def zones_at_point(spark: SparkSession, location: str) -> DataFrame:
    """Every valid request with the zones covering its point."""
    v = L.valid_requests(Tables(spark, location).lookup_requests)
    pz = prepared_zones(_zones(spark, location))
    return L.point_in_polygon_pairs(v, pz, key="zone_key", of_area=["max_height", "unit"])


def zone_summary_by_airport(spark: SparkSession, location: str) -> DataFrame:
    """Per linked airport: zones, their total area and lowest height."""
    t = Tables(spark, location)
    z = _zones(spark, location)
    links = zone_links(z, t.grid_cells, t.cell_airports)
    j = links.join(z.select("zone_key", "area_deg2", "max_height"), "zone_key")
    return j.groupBy("airport_id").agg(F.count(F.lit(1)).alias("zones"), F.sum("area_deg2").alias("area_deg2"),
                                       F.min("max_height").alias("lowest"))


def export_zones_geojson(spark: SparkSession, location: str) -> DataFrame:
    """Zones as GeoJSON Feature text with their linked airport codes."""
    t = Tables(spark, location)
    z = _zones(spark, location)
    codes = zone_links(z, t.grid_cells, t.cell_airports).join(t.airports.select("airport_id", "faa_id"), "airport_id")
    codes = codes.groupBy("zone_key").agg(F.array_sort(F.collect_set("faa_id")).alias("faa_ids"))
    zz = z.join(codes, "zone_key", "left")
    props = F.struct("max_height", "unit", F.coalesce(F.col("faa_ids"), F.array().cast("array<string>")).alias("faa_ids"))
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), F.parse_json(polygon_text("rings")).alias("geometry"),
                                 props.alias("properties")), {"ignoreNullFields": "false"})
    return zz.select("zone_key", feature.alias("feature"))


def write_zones_geojson(spark: SparkSession, location: str, out_dir: str) -> str:
    return export_text(export_zones_geojson(spark, location), "feature", out_dir)


def _new_zones(spark: SparkSession, location: str):
    run = ingest(spark, location)
    new_cells, new_links = run.cells(), run.links()
    old = _zones(spark, location)
    cand = Dissolve(spark, new_cells, new_links, since=(run.stored_cells, run.stored_links)).zones()
    key = ["max_height", "unit", "__gk"]
    o = old.select("max_height", "unit", F.to_json("rings").alias("__gk"))
    c = cand.withColumn("__gk", F.to_json("rings"))
    added = c.join(o, [c[k].eqNullSafe(o[k]) for k in key], "left_anti").drop("__gk")
    return run, new_cells, new_links, added


def insert_zones(spark: SparkSession, location: str) -> DataFrame:
    """Zones of the state after the feed ingest that equal no zone of the stored state."""
    added = _new_zones(spark, location)[3]
    return added.select("zone_key", "max_height", "unit", "cells", "area_deg2", *_box_cols())


def insert_zone_links(spark: SparkSession, location: str) -> DataFrame:
    """Links of the inserted zones against all cells and links after the ingest, by airport code."""
    run, cells, links, added = _new_zones(spark, location)
    zl = zone_links(added, cells, links)
    return zl.join(run.airports().select("airport_id", "faa_id"), "airport_id").select("zone_key", "faa_id").distinct()


def with_identity(zones: DataFrame) -> DataFrame:
    """Add `identity`, equal for zones of equal height, unit and geometry (nulls equal)."""
    return zones.withColumn("identity", F.sha2(F.to_json(F.struct("max_height", "unit", "rings")), 256))


def write_zone_tables(dissolved: Dissolve, airports: DataFrame, out_dir: str, run: int, stored_dir: str | None = None) -> str:
    """Write the zone table, its airport links and the quarantined airport sets of a dissolve into `out_dir`.

    The tables in `stored_dir`, from an earlier run, are carried over as they are.
    Only zones that they lack are added, with fresh ids and the links of this run.
    A dissolve of changed sets only needs the tables of the run that it follows.
    """
    spark = dissolved.spark
    checkpoint_dir(spark)
    if stored_dir is None:
        zones, links = spark.createDataFrame([], ZONES), spark.createDataFrame([], ZONE_LINKS)
    else:
        zones, links = (spark.read.parquet(os.path.join(stored_dir, name)) for name in ("zones", "zone_links"))
    found = with_identity(dissolved.zones())
    ids = assign_ids(zones, found, "identity", "zone_id").where("is_new").drop("is_new")
    new = found.join(ids, "identity").checkpoint()
    rows = new.select("zone_id", F.lit(run).alias("run"), "zone_key", "max_height", "unit", *_box_cols(), polygon_text("rings").alias("geom"), "identity")
    new_links = zone_links(new, dissolved.cells, dissolved.links).join(new.select("zone_key", "zone_id"), "zone_key")
    new_links = new_links.join(airports.select("airport_id", "faa_id"), "airport_id").select("zone_id", "faa_id").distinct()
    write_table(zones.unionByName(rows), os.path.join(out_dir, "zones"))
    write_table(links.unionByName(new_links), os.path.join(out_dir, "zone_links"))
    failed = dissolved.failed
    if dissolved.changed is not None:
        before = spark.read.parquet(os.path.join(stored_dir, "failed_airport_sets"))
        failed = failed.unionByName(before.join(dissolved.changed, "airport_ids", "left_anti"))
    write_table(failed, os.path.join(out_dir, "failed_airport_sets"))
    return out_dir


def refresh_zone_table(spark: SparkSession, location: str) -> DataFrame:
    """The stored zones after a first dissolve and a second one that follows the feed ingest, with their airport codes."""
    t, after = Tables(spark, location), ingest(spark, location)
    first = write_zone_tables(Dissolve(spark, t.grid_cells, t.cell_airports), t.airports, scratch_path(spark, "zones"), 1)
    changes = Dissolve(spark, after.cells(), after.links(), since=(t.grid_cells, t.cell_airports))
    second = write_zone_tables(changes, after.airports(), scratch_path(spark, "zones"), 2, first)
    codes = spark.read.parquet(os.path.join(second, "zone_links")).groupBy("zone_id").agg(F.array_sort(F.collect_set("faa_id")).alias("faa_ids"))
    zones = spark.read.parquet(os.path.join(second, "zones")).drop("geom", "identity").join(codes, "zone_id", "left")
    return zones.withColumn("faa_ids", F.coalesce("faa_ids", F.array().cast("array<string>")))


def compare_zones(old: DataFrame, new: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Each zone of two dissolves as 'added', 'kept', 'outdated' (a new cell of its height and unit still lies in it) or 'gone'."""
    columns = ["max_height", "unit", "xmin", "ymin", "xmax", "ymax"]

    def side(zones: DataFrame, key: str) -> DataFrame:
        return with_identity(zones).select("identity", F.col("zone_key").alias(key), F.struct("max_height", "unit", *_box_cols()).alias(f"{key}_zone"))

    old_side, new_side = side(old, "old_key"), side(new, "new_key")
    left = old_side.join(new_side, "identity", "left_anti").select(F.col("old_key").alias("zone_key"))
    filled = contained_cells(old.join(left, "zone_key"), new_cells, match_nulls=True).select(F.col("zone_key").alias("old_key")).distinct()
    j = old_side.join(new_side, "identity", "full").join(filled.withColumn("filled", F.lit(True)), "old_key", "left")
    change = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNotNull(), "kept")
              .when(F.col("filled"), "outdated").otherwise("gone"))
    zone = F.coalesce("new_key_zone", "old_key_zone")
    return j.select("old_key", "new_key", change.alias("change"), *[zone[c].alias(c) for c in columns])


def zone_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Zones added, kept, outdated or gone between the stored dissolve and the one after the feed ingest."""
    after = ingest(spark, location)
    cells = after.cells()
    return compare_zones(_zones(spark, location), Dissolve(spark, cells, after.links()).zones(), cells)


# The same result as one SQL statement (DuckDB dialect), for tests: the airport-set jobs, over the tables registered as views.
AIRPORT_SET_PER_CELL_SQL = """
SELECT grid_id, list_sort(list_distinct(list(airport_id))) AS airport_ids FROM cell_airports GROUP BY grid_id
"""

DISTINCT_AIRPORT_SETS_SQL = f"""
SELECT airport_ids, count(*) AS cells FROM ({AIRPORT_SET_PER_CELL_SQL}) GROUP BY airport_ids
"""

ATTACH_AIRPORT_SETS_SQL = f"""
SELECT c.grid_id, c.max_height, c.unit, s.airport_ids FROM grid_cells c JOIN ({AIRPORT_SET_PER_CELL_SQL}) s USING (grid_id)
"""
