"""Jobs of the feed ingest: the new cell, airport and link tables, their change data and checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.functions.geojson import with_geometry
from skyfence.operators.feed import Feed
from skyfence.operators.ingest import Ingest, canonical_shape, cell_boxes, links_by_faa_id
from skyfence.sources.tables import Tables, export_text, write_table

# Default run time of a batch ingest, so that reruns give the same table.
DEFAULT_AS_OF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def ingest(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> Ingest:
    t = Tables(spark, location)
    return Ingest(Feed(t.feed_pages), t.grid_cells, t.cell_airports, t.airports, as_of)


def ingest_grid_feed(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cell table after applying the accepted feed, with each shape's box."""
    return cell_boxes(ingest(spark, location, as_of).cells())


def ingest_airports_state(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The airport table after the ingest."""
    return ingest(spark, location, as_of).airports()


def ingest_cell_links_state(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cell-airport links after the ingest, named by airport code."""
    run = ingest(spark, location, as_of)
    return links_by_faa_id(run.links(), run.airports())


def write_ingest(run: Ingest, out_dir: str) -> dict[str, str]:
    """Write the three new tables and the feed reports of one ingest run into `out_dir`."""
    paths = {name: os.path.join(out_dir, name) for name in
             ("grid_cells", "airports", "cell_airports", "feed_page_report", "feed_rejected_features")}
    write_table(run.cells(), paths["grid_cells"])
    write_table(run.airports(), paths["airports"])
    write_table(run.links(), paths["cell_airports"])
    write_table(run.feed.page_report(), paths["feed_page_report"])
    write_table(run.feed.rejected_features(), paths["feed_rejected_features"])
    return paths


def upsert_cells(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The merged cell table with the action taken on each cell."""
    merged = ingest(spark, location, as_of).cells_with_action()
    g = with_geometry(merged, "shape", "__g")
    return g.select("grid_id", "max_height", "unit",
                    F.col("__g.xmin").alias("xmin"), F.col("__g.ymin").alias("ymin"),
                    F.col("__g.xmax").alias("xmax"), F.col("__g.ymax").alias("ymax"), "action")


def upsert_airports(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The merged airport table with the action taken on each airport."""
    return ingest(spark, location, as_of).airports_with_action()


def assign_airport_ids(spark: SparkSession, location: str) -> DataFrame:
    """Airport ids: stored ones kept, new codes given fresh distinct ids."""
    return ingest(spark, location).airport_ids


def clear_cell_links(spark: SparkSession, location: str) -> DataFrame:
    """Stored links of cells the feed does not deliver."""
    return ingest(spark, location).cleared_links()


def insert_cell_links(spark: SparkSession, location: str) -> DataFrame:
    """Links after the ingest by airport code, flagging pairs the feed added."""
    run = ingest(spark, location)
    after = links_by_faa_id(run.links(), run.airports())
    before = links_by_faa_id(run.stored_links, run.stored_airports).withColumn("__old", F.lit(True))
    out = after.join(before, ["grid_id", "faa_id"], "left")
    return out.select("grid_id", "faa_id", F.col("__old").isNull().alias("new"))


def resolve_airport_ids(spark: SparkSession, location: str) -> DataFrame:
    """Every filled slot of the accepted feed with its airport id."""
    return ingest(spark, location).resolved_slots()


def stamp_updated_at(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """updated_at after the ingest: the run time for fed cells, else the stored value."""
    run = ingest(spark, location, as_of)
    fed = run.fed_cells().withColumn("touched", F.lit(True))
    cells = run.cells().join(fed, "grid_id", "left")
    return cells.select("grid_id", "updated_at", F.coalesce(F.col("touched"), F.lit(False)).alias("touched"))


def cell_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Which cells the feed inserts, changes, resends unchanged or leaves untouched."""
    run = ingest(spark, location)
    old = canonical_shape(run.stored_cells, "shape", "__s").select(
        "grid_id", F.col("max_height").alias("old_height"), F.col("unit").alias("old_unit"), F.col("__s").alias("old_shape"),
        F.lit(True).alias("__stored"))
    new = canonical_shape(run.incoming, "shape", "__s").select(
        "grid_id", F.col("max_height").alias("new_height"), F.col("unit").alias("new_unit"), F.col("__s").alias("new_shape"),
        F.lit(True).alias("__fed"))
    j = old.join(new, "grid_id", "full")
    same = (F.col("old_height").eqNullSafe(F.col("new_height")) & F.col("old_unit").eqNullSafe(F.col("new_unit"))
            & F.col("old_shape").eqNullSafe(F.col("new_shape")))
    change = (F.when(F.col("__stored").isNull(), "new").when(F.col("__fed").isNull(), "untouched")
              .when(same, "same").otherwise("changed"))
    return j.select("grid_id", change.alias("change"), "old_height", "new_height")


def airport_attribute_changes(spark: SparkSession, location: str) -> DataFrame:
    """Stored airports whose ICAO code, name or LAANC flag the ingest overwrites."""
    run = ingest(spark, location)
    old = run.stored_airports.select("faa_id", F.col("icao").alias("old_icao"), F.col("name").alias("old_name"),
                                     F.col("laanc_enabled").alias("old_laanc"))
    new = run.airports().select("faa_id", F.col("icao").alias("new_icao"), F.col("name").alias("new_name"),
                                F.col("laanc_enabled").alias("new_laanc"))
    j = old.join(new, "faa_id")
    differs = ~(F.col("old_icao").eqNullSafe(F.col("new_icao")) & F.col("old_name").eqNullSafe(F.col("new_name"))
                & F.col("old_laanc").eqNullSafe(F.col("new_laanc")))
    return j.where(differs).select("faa_id", "old_icao", "new_icao", "old_name", "new_name", "old_laanc", "new_laanc")


def orphan_links_check(spark: SparkSession, location: str) -> DataFrame:
    """Stored links whose cell or airport does not exist."""
    t = Tables(spark, location)
    cells = t.grid_cells.select("grid_id").distinct().withColumn("__c", F.lit(True))
    apts = t.airports.select("airport_id").distinct().withColumn("__a", F.lit(True))
    j = t.cell_airports.join(cells, "grid_id", "left").join(apts, "airport_id", "left")
    missing = (F.when(F.col("__c").isNull() & F.col("__a").isNull(), "both")
               .when(F.col("__c").isNull(), "cell").when(F.col("__a").isNull(), "airport"))
    return j.select("grid_id", "airport_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def load_cell_geometries(spark: SparkSession, location: str) -> DataFrame:
    """Every stored cell shape parsed into a geometry (SRID 4326) with kind, box and size."""
    g = with_geometry(Tables(spark, location).grid_cells, "shape", "g")
    valid = F.col("g").isNotNull()
    verts = F.expr("aggregate(g.parts, 0, (a, p) -> a + aggregate(p.rings, 0, (b, r) -> b + size(r)))")
    parts = F.expr("size(filter(g.parts, p -> p.dim = 2))")
    return g.select(
        "grid_id", F.col("g.kind").alias("kind"), F.col("g.srid").alias("srid"),
        F.col("g.xmin").alias("xmin"), F.col("g.ymin").alias("ymin"), F.col("g.xmax").alias("xmax"), F.col("g.ymax").alias("ymax"),
        F.when(valid, verts).alias("vertices"), F.when(valid, parts).alias("parts"), valid.alias("valid"),
    )


def export_cells_geojson(spark: SparkSession, location: str) -> DataFrame:
    """Stored cells as GeoJSON Feature text with their airport codes."""
    t = Tables(spark, location)
    codes = (t.cell_airports.join(t.airports.select("airport_id", "faa_id"), "airport_id")
             .groupBy("grid_id").agg(F.array_sort(F.collect_set("faa_id")).alias("faa_ids")))
    cells = t.grid_cells.join(codes, "grid_id", "left")
    props = F.struct(
        "grid_id", "max_height", "unit",
        F.date_format(F.col("updated_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("updated_at"),
        F.coalesce(F.col("faa_ids"), F.array().cast("array<string>")).alias("faa_ids"),
    )
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.parse_json(F.col("shape")).alias("geometry"),
        props.alias("properties"),
    ), {"ignoreNullFields": "false"})
    return cells.select("grid_id", feature.alias("feature"))


def write_cells_geojson(spark: SparkSession, location: str, out_dir: str) -> str:
    """Write the cell features as newline-delimited GeoJSON into a new folder."""
    return export_text(export_cells_geojson(spark, location), "feature", out_dir)


# The same result as one SQL statement (DuckDB dialect), for tests: the stored-link check, over the tables registered as views.
ORPHAN_LINKS_CHECK_SQL = """
SELECT l.grid_id, l.airport_id,
  CASE WHEN c.grid_id IS NULL AND a.airport_id IS NULL THEN 'both' WHEN c.grid_id IS NULL THEN 'cell' ELSE 'airport' END AS missing
FROM cell_airports l
LEFT JOIN (SELECT DISTINCT grid_id FROM grid_cells) c ON l.grid_id = c.grid_id
LEFT JOIN (SELECT DISTINCT airport_id FROM airports) a ON l.airport_id = a.airport_id
WHERE c.grid_id IS NULL OR a.airport_id IS NULL
"""


def _middle_offset(spark: SparkSession, location: str) -> int:
    """The median accepted page offset: the default stop point of the two-leg run."""
    acc = ingest(spark, location).accepted.select("page_offset").distinct()
    return int(acc.agg(F.percentile_approx("page_offset", 0.5)).first()[0] or 0)


def ingest_in_two_legs(spark: SparkSession, location: str, out_dir: str, stop_offset: int,
                       first_leg_at=DEFAULT_AS_OF, second_leg_at=None) -> dict[str, str]:
    """Apply the accepted feed in two legs, writing all tables after each, and return the final table folders.

    Acceptance, end of feed and rejection are judged over the whole feed.  Leg
    one applies the accepted pages up to `stop_offset` to the stored tables;
    it records the last applied offset in a progress table.  Leg two reads the
    written tables and the recorded offset, and applies the remaining pages.
    """
    t = Tables(spark, location)
    feed = Feed(t.feed_pages)
    acc = feed.accepted
    second_leg_at = second_leg_at or (first_leg_at + dt.timedelta(hours=1))

    leg1 = Ingest(feed, t.grid_cells, t.cell_airports, t.airports, first_leg_at,
                  accepted=acc.where(F.col("page_offset") <= F.lit(stop_offset)))
    one = os.path.join(out_dir, "leg1")
    write_table(leg1.cells(), os.path.join(one, "grid_cells"))
    write_table(leg1.airports(), os.path.join(one, "airports"))
    write_table(leg1.links(), os.path.join(one, "cell_airports"))
    progress = leg1.accepted.agg(F.max("page_offset").alias("last_offset"))
    write_table(progress, os.path.join(one, "progress"))

    last = spark.read.parquet(os.path.join(one, "progress")).first()["last_offset"]
    last = stop_offset if last is None else int(last)
    leg2 = Ingest(feed, spark.read.parquet(os.path.join(one, "grid_cells")),
                  spark.read.parquet(os.path.join(one, "cell_airports")),
                  spark.read.parquet(os.path.join(one, "airports")), second_leg_at,
                  accepted=acc.where(F.col("page_offset") > F.lit(last)))
    two = os.path.join(out_dir, "leg2")
    paths = {"grid_cells": os.path.join(two, "grid_cells"), "airports": os.path.join(two, "airports"),
             "cell_airports": os.path.join(two, "cell_airports")}
    write_table(leg2.cells(), paths["grid_cells"])
    write_table(leg2.airports(), paths["airports"])
    write_table(leg2.links(), paths["cell_airports"])
    return paths


def ingest_resume_after_stop(spark: SparkSession, location: str, stop_offset: int | None = None) -> DataFrame:
    """The cell table after a two-leg ingest stopped after `stop_offset` (default: the median accepted offset)."""
    from skyfence.session import scratch_path
    stop = _middle_offset(spark, location) if stop_offset is None else stop_offset
    paths = ingest_in_two_legs(spark, location, scratch_path(spark, "two-leg-ingest"), stop)
    return cell_boxes(spark.read.parquet(paths["grid_cells"]))
