"""Connected components of a graph held as an edge DataFrame (large-star / small-star).

The two alternating steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), need O(log^2 n) rounds in the worst case
and about log n in practice, never a round per hop of the graph's diameter.
Each round is a few partial aggregates and joins over the edge list, and the
edge list is checkpointed after every round so that lineage stays short and
a lost executor only repeats the current round.  At the end every node
points straight at the least node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfence.session import checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, self loops dropped, each pair once."""
    e = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return e.where(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    out = both.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    j = e.join(m, "a")
    out = j.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(j.select("a", F.col("m").alias("b")))
    return _canonical(out)


def _state(e: DataFrame) -> tuple:
    """Row count and two checksums of an edge list: equal for equal lists, in any row order."""
    h = F.xxhash64("a", "b")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint: bool = True) -> DataFrame:
    """(node, component) for every node of `edges`; component is the least node reachable."""
    if checkpoint:
        checkpoint_dir(edges.sparkSession)
    e = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    if checkpoint:
        e = e.checkpoint()
    before = _state(e)
    while before[0]:
        e = _small_star(_large_star(e))
        if checkpoint:
            e = e.checkpoint()
        after = _state(e)
        if after == before:
            break
        before = after
    # After convergence every edge joins a node to the least node of its component.
    pointed = e.groupBy("a").agg(F.min("b").alias("component"))
    roots = e.select(F.col("b").alias("a")).distinct().join(pointed.select("a"), "a", "left_anti").withColumn(
        "component", F.col("a"))
    return pointed.unionByName(roots).select(F.col("a").alias("node"), "component")
