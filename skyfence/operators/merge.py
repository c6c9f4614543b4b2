"""Set-based table maintenance: last-write-wins upserts, id assignment, link tables.

Parquet tables have no MERGE, so a write is a function from the old table and
the changes to a new table version:  `old left_anti changes  union  changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets that new ids are drawn from; part of the id rule, so
# changing it changes which ids new keys get.
ID_BUCKETS = 1024


def last_by(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per `key`: the values of its row with the greatest `order_cols` (lexicographic).

    `max_by` keeps NULL values of the winning row, as a last write does, and
    runs as a partial (map-side) aggregate before the shuffle on `key`.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    vals = F.struct(*[F.col(c) for c in value_cols + order_cols])
    return df.groupBy(key).agg(F.max_by(vals, order).alias("__v")).select(key, *[F.col(f"__v.{c}").alias(c) for c in value_cols + order_cols])


def upsert(stored: DataFrame, incoming: DataFrame, key: str, action: bool = False) -> DataFrame:
    """Insert or overwrite rows of `stored` by `key`; keys absent from `incoming` are kept.

    With `action`, adds 'insert' (new key), 'update' (stored and incoming) or 'keep'.
    """
    cols = stored.columns
    inc = incoming.select(*cols)
    if not action:
        return stored.join(inc.select(key), key, "left_anti").select(*cols).unionByName(inc)
    flagged = inc.join(stored.select(key).withColumn("__stored", F.lit(True)), key, "left")
    flagged = flagged.withColumn("action", F.when(F.col("__stored"), "update").otherwise("insert")).drop("__stored")
    kept = stored.join(inc.select(key), key, "left_anti").select(*cols).withColumn("action", F.lit("keep"))
    return kept.unionByName(flagged.select(*cols, "action"))


def assign_ids(stored: DataFrame, keys: DataFrame, key: str, id_col: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Ids for every key of `stored` or `keys`: stored keys keep theirs, new keys get fresh ones.

    A new id is `max(stored ids) + (rank - 1) * buckets + bucket + 1`, where
    `bucket` is a hash bucket of the key and `rank` the key's rank within its
    bucket.  Ids are distinct, above every stored id and the same for the same
    input; the windows run per bucket in parallel, never in one partition.
    Returns (key, id_col, is_new).
    """
    old = stored.select(key, id_col)
    new_keys = keys.select(key).distinct().join(old.select(key), key, "left_anti")
    base = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("__base"))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    ranked = new_keys.withColumn("__b", bucket).withColumn(
        "__r", F.row_number().over(Window.partitionBy("__b").orderBy(key))
    )
    fresh = ranked.crossJoin(F.broadcast(base)).select(
        key,
        (F.col("__base") + (F.col("__r") - 1) * F.lit(buckets) + F.col("__b") + 1).cast("long").alias(id_col),
    )
    return old.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))


def replace_links(stored_links: DataFrame, fed_keys: DataFrame, new_links: DataFrame, key: str) -> DataFrame:
    """Drop every stored link of a fed key, then add the new links, each pair once."""
    cleared = stored_links.join(fed_keys.select(key).distinct(), key, "left_anti")
    return cleared.unionByName(new_links.select(*stored_links.columns)).distinct()
