"""Feed ingest: apply the accepted features to the cell, airport and link tables.

The fetcher upserts row by row in feed order; here the same last-write-wins
result is computed set-wise:

* cells and their links come from each cell's **last** accepted feature,
* airports come from **every** filled slot of every accepted feature (also of
  features later superseded for their cell), the last mention by
  (page_offset, pos, slot) setting the attributes, NULLs included,
* a fed cell loses all stored links, even when its last feature lists none,
* stored rows that the feed does not mention stay as they are.

Shuffles are on grid_id (cells, links) and faa_id (airports); each grouping
runs as a partial aggregate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfence.functions.geojson import with_geometry
from skyfence.operators.feed import Feed, filled_slots, unpivot_slots
from skyfence.operators.merge import assign_ids, last_by, replace_links, upsert


def run_time(as_of) -> Column:
    """The run timestamp: one value for every row written by one run."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


class Ingest:
    """Lazy result tables of one feed ingest over stored cells, links and airports.

    `as_of` is the run's time, or a column of the accepted features.  `mentions`
    are the accepted features' filled slots, where they are already at hand.
    """

    def __init__(self, feed: Feed, cells: DataFrame, cell_airports: DataFrame, airports: DataFrame, as_of=None,
                 accepted: DataFrame | None = None, mentions: DataFrame | None = None):
        self.feed = feed
        self.stored_cells = cells
        self.stored_links = cell_airports
        self.stored_airports = airports
        self.as_of = run_time(as_of)
        acc = feed.accepted if accepted is None else accepted
        self.accepted = acc

        # Cells: the last accepted feature per grid_id.
        inc = acc.select(F.col("object_id").alias("grid_id"), "page_offset", "pos",
                         F.col("geometry").alias("shape"), "max_height", "unit", self.as_of.alias("updated_at"))
        self.incoming = last_by(inc, "grid_id", ["page_offset", "pos"], ["shape", "max_height", "unit", "updated_at"])

        # Airport mentions: every filled slot of every accepted feature.
        self.mentions = filled_slots(unpivot_slots(acc)) if mentions is None else mentions
        self.last_mentions = last_by(self.mentions, "faa_id", ["page_offset", "pos", "slot"], ["icao", "name", "laanc"])
        self.airport_ids = assign_ids(airports, self.mentions.select("faa_id"), "faa_id", "airport_id")

    # -- cells ---------------------------------------------------------------
    def cells(self) -> DataFrame:
        """New cell table, stored schema (grid_id, shape, max_height, unit, updated_at)."""
        return upsert(self.stored_cells, self.incoming, "grid_id")

    def cells_with_action(self) -> DataFrame:
        return upsert(self.stored_cells, self.incoming, "grid_id", action=True)

    # -- airports ------------------------------------------------------------
    def incoming_airports(self) -> DataFrame:
        return self.last_mentions.join(self.airport_ids.select("faa_id", "airport_id"), "faa_id").select(
            "airport_id", "faa_id", "icao", "name", F.col("laanc").alias("laanc_enabled")
        )

    def airports(self) -> DataFrame:
        return upsert(self.stored_airports, self.incoming_airports(), "faa_id")

    def airports_with_action(self) -> DataFrame:
        return upsert(self.stored_airports, self.incoming_airports(), "faa_id", action=True)

    def resolved_slots(self) -> DataFrame:
        """Every filled slot with the airport id of its faa_id (stored or newly assigned)."""
        ids = self.airport_ids.select("faa_id", "airport_id", (~F.col("is_new")).alias("stored"))
        return self.mentions.join(ids, "faa_id").select("page_offset", "pos", "slot", "faa_id", "airport_id", "stored")

    # -- links ---------------------------------------------------------------
    def fed_cells(self) -> DataFrame:
        return self.incoming.select("grid_id")

    def cleared_links(self) -> DataFrame:
        return self.stored_links.join(self.fed_cells(), "grid_id", "left_anti")

    def new_links(self) -> DataFrame:
        """(grid_id, airport_id) of each fed cell's last feature, each pair once."""
        last = self.incoming.select("grid_id", "page_offset", "pos")
        slots = self.mentions.join(last, ["page_offset", "pos"])
        return (slots.join(self.airport_ids.select("faa_id", "airport_id"), "faa_id")
                .select("grid_id", "airport_id").distinct())

    def links(self) -> DataFrame:
        return replace_links(self.stored_links, self.fed_cells(), self.new_links(), "grid_id")


def cell_boxes(cells: DataFrame) -> DataFrame:
    """grid_id, max_height, unit, box of the parsed shape, updated_at."""
    g = with_geometry(cells, "shape", "__g")
    return g.select("grid_id", "max_height", "unit",
                    F.col("__g.xmin").alias("xmin"), F.col("__g.ymin").alias("ymin"),
                    F.col("__g.xmax").alias("xmax"), F.col("__g.ymax").alias("ymax"), "updated_at")


def links_by_faa_id(links: DataFrame, airports: DataFrame) -> DataFrame:
    """Links named by airport code: (grid_id, faa_id), links to unknown airports dropped."""
    return links.join(airports.select("airport_id", "faa_id"), "airport_id").select("grid_id", "faa_id").distinct()


def canonical_shape(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """A comparable form of a shape: polygons as rings of positions snapped to 1e-9 degrees.

    A one-part MultiPolygon and the same Polygon compare equal; NULL when unparseable.
    """
    g = with_geometry(df, text_col, "__cg")
    snap = "transform(__cg.parts, p -> transform(p.rings, r -> transform(r, q -> array(round(q.x * 1e9), round(q.y * 1e9)))))"
    return g.withColumn(out_col, F.expr(f"CASE WHEN __cg IS NOT NULL THEN to_json({snap}) END")).drop("__cg")
