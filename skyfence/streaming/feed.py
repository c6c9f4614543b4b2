"""The feed ingest as a file stream of landed page fetches.

Each micro-batch parses its own page fetches only, and writes what they say
into three logs, one folder for each batch:

cells     every feature, with its page, position and the batch's time, and the text of bad ones
mentions  every airport that a feature names: the airports and the links
pages     one row per page, written last: a batch counts once it is there

Nothing written is ever changed, so the cost of a batch follows the batch and
not the crawl.  `streamed_ingest` merges the logs when the tables are read.  The
latest fetch of a page takes the place of earlier ones, which undoes whatever
they said; the gate then holds over all pages.  So the tables equal those of the
batch ingest in any order of arrival, and a replayed batch only rewrites its own
folders.  A fed cell's updated_at is the time of the batch that brought its last
feature; a copy of a fetch in a later batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.operators.feed import Feed, filled_slots, unpivot_slots
from skyfence.operators.ingest import Ingest
from skyfence.sources.tables import FEED_PAGES, Tables, write_table


def read_page_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(FEED_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def apply_batch(out_dir: str):
    """A foreachBatch function that adds a batch of page fetches to the logs in `out_dir`."""
    def run(batch: DataFrame, batch_id: int) -> None:
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        feed = Feed(batch)
        cells = feed.features.select("page_offset", "pos", "object_id", "geometry", "max_height", "unit", now.alias("written_at"),
                                     "reason", F.when(F.col("reason").isNotNull(), F.col("feature")).alias("feature"))
        mentions = filled_slots(unpivot_slots(feed.features)).select("page_offset", "pos", "slot", "faa_id", "icao", "name", "laanc")
        for name, rows in (("cells", cells), ("mentions", mentions), ("pages", feed.summary)):
            write_table(rows, os.path.join(out_dir, name, f"batch={batch_id}"), mode="overwrite")

    return run


def run_ingest_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Take in every page fetch landed so far, then stop; a later call resumes from the checkpoint."""
    q = (read_page_stream(spark, source_dir, files_per_batch).writeStream
         .foreachBatch(apply_batch(out_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_ingest(spark: SparkSession, stored_location: str, out_dir: str) -> Ingest:
    """The ingest of all batches so far over the stored tables: its `cells()`, `airports()` and `links()`."""
    log = {name: spark.read.parquet(os.path.join(out_dir, name)) for name in ("cells", "mentions", "pages")}
    fetch = F.struct("batch", "features", "bad_features", "first_bad_pos", "fetched_at")
    pages = (log["pages"].groupBy("page_offset")
             .agg(F.max_by(fetch, F.struct("fetched_at", -F.col("batch"))).alias("last"), F.sum("fetches").alias("fetches"))
             .select("page_offset", "last.*", "fetches"))
    current = pages.select("page_offset", "batch")
    feed = Feed.from_parsed(pages, log["cells"].join(current, ["page_offset", "batch"]))
    t = Tables(spark, stored_location)
    return Ingest(feed, t.grid_cells, t.cell_airports, t.airports, F.col("written_at"),
                  mentions=feed.before_limit(log["mentions"].join(current, ["page_offset", "batch"])))
