"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Candidates come from the general pigeonhole principle.  The 64 bits are dealt
to `parts` groups of correlated bits, and group i gets a threshold t_i of -1 or
more with sum(t_i) = max_bits - parts + 1.  Two fingerprints within `max_bits`
then differ in at most t_i bits of at least one group i (-1: never asked).  The
thresholds are those with the fewest expected candidates.  Candidates are
verified on all 64 bits.

Where very many fingerprints share a group's value, comparing them in pairs
would grow with the square of their number.  These fingerprints are linked
through half-way values instead: two of them are within `max_bits` if and only
if some 64-bit value lies within half of that of either, and everything around
one such value is one cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.llm.tables import checkpointed, free_name, read_table
from skyfence.operators.components import connected_components

BITS = 64
SEED = 42
#: Beyond this many fingerprints with one value of a group, half-way values are fewer than pairs.
CROWD = 128


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text: bit b is set if over half its word shingles' XXH64 hashes have it set.

    Words are split at ASCII white space after lower-casing A-Z.  A text of fewer
    words than a shingle is one shingle; a null text or one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    count = max(1, len(parts) - words + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    spans = list(zip(starts, ends[-count:].tolist()))
    for at in range(0, count, 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at:at + 65536]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row; text_hash tells apart rows that share an id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, words) for x in batch.column("text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found)], ["doc_id", "text_hash", "fingerprint"])

    slim = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return slim.mapInArrow(hashed, T.StructType([slim.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("fingerprint", T.LongType())]))


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _co_occurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, j, n): how many fingerprints have bits i and j set, summed over a task."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bit_matrix(batch.column(0).to_numpy()).astype(np.float32)
        total += bits.T @ bits
    i, j = np.divmod(np.arange(BITS * BITS), BITS)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel().astype(np.int64))], ["i", "j", "n"])


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits to `parts` groups of equal size, each bit to the group it correlates with most."""
    ones = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.outer(ones * (1 - ones), ones * (1 - ones)))
    related = np.abs(np.divide(together / max(n, 1) - np.outer(ones, ones), spread, out=np.zeros_like(spread), where=spread > 0))
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        size, group = len(left) // k, []
        while len(group) < size:
            best = max(sorted(left), key=lambda b: related[b, group].sum() if group else related[b, sorted(left)].max())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds t_i >= -1 that sum to `total` at the least cost; costs[i][t + 1] is that of t in group i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (paid, chosen) in best.items():
            for t in range(-1, len(cost) - 1):
                option = (paid + cost[t + 1], [*chosen, t])
                if spent + t not in step or option < step[spent + t]:
                    step[spent + t] = option
        best = step
    return best[total][1]


def _expected_costs(pairs: int, differ: np.ndarray, n: int, max_bits: int) -> list[float]:
    """Candidates and probes of one group at thresholds -1, 0, .. max_bits.

    `pairs` counts the pairs with equal values; how many more differ by t bits is
    estimated from how often each bit differs between two fingerprints.
    """
    at = np.zeros(max_bits + 1)
    at[0] = 1
    for p in np.clip(differ, 1e-6, 1 - 1e-6):
        at[1:] = at[1:] * (1 - p) + at[:-1] * p
        at[0] *= 1 - p
    costs, found, probes = [0.0], 0.0, 0
    for t in range(max_bits + 1):
        found += pairs * at[t] / at[0]
        probes += comb(len(differ), t)
        costs.append(found + n * probes)
    return costs


def _signed(mask: int) -> int:
    """A 64-bit mask as the value that a bigint column holds."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(bits: list[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks of up to `most` of the given bits, the empty one first."""
    return [_mask(chosen) for k in range(most + 1) for chosen in combinations(bits, k)]


def links(distinct: DataFrame, max_bits: int = 2, parts: int = 3) -> DataFrame:
    """Links (a, b) that join the fingerprints within `max_bits` of each other.

    distinct: one column `fingerprint`, each value once, cheap to read again.
    Every two values within `max_bits` are linked, directly or through others that
    are themselves within `max_bits` of each other; no other values are.
    """
    n = distinct.count()
    together = np.zeros((BITS, BITS))
    for row in distinct.mapInArrow(_co_occurrence, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        together[row.i, row.j] = row.n
    groups = group_bits(together, n, parts)
    values = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(g))).alias("value")) for k, g in enumerate(groups)])
    index = distinct.select("fingerprint", F.explode(values).alias("at")).select("fingerprint", "at.part", "at.value")
    shared = checkpointed(index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    pairs = {r.part: r.pairs for r in shared.groupBy("part").agg(F.sum(F.expr("size * (size - 1) / 2")).alias("pairs")).collect()}
    ones = np.diag(together) / max(n, 1)
    thresholds = allocate([_expected_costs(pairs.get(k, 0), 2 * ones[g] * (1 - ones[g]), n, max_bits) for k, g in enumerate(groups)], max_bits - parts + 1)

    asked = index.where(F.col("part").isin([k for k, t in enumerate(thresholds) if t >= 0]))
    if max(thresholds) > 0:  # some group also asks for values a few bits away
        masks = F.create_map(*[x for k, t in enumerate(thresholds) if t >= 0 for x in (F.lit(k), F.array(*map(F.lit, _flips(groups[k], t))))])
        probes = asked.select("fingerprint", "part", F.explode(masks[F.col("part")]).alias("flip"), "value").select(F.col("fingerprint").alias("probe"), "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        sizes = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size"))
    else:
        probes, sizes = asked.withColumnRenamed("fingerprint", "probe"), shared
    few = asked.join(sizes.where(F.col("size") <= CROWD), ["part", "value"])
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("probe"))) <= max_bits
    direct = few.join(probes, ["part", "value"]).where((F.col("probe") < F.col("fingerprint")) & near).select(F.col("probe").alias("a"), F.col("fingerprint").alias("b"))

    crowds = sizes.where(F.col("size") > CROWD).select("part", "value")
    crowded = probes.join(crowds, ["part", "value"], "left_semi").select("probe").unionByName(asked.join(crowds, ["part", "value"], "left_semi").select(F.col("fingerprint").alias("probe"))).distinct()
    low, high = max_bits // 2, (max_bits + 1) // 2
    steps = F.array(*map(F.lit, _flips(list(range(BITS)), high)))
    around = crowded.select("probe", F.posexplode(steps).alias("k", "flip")).select("probe", F.col("probe").bitwiseXOR(F.col("flip")).alias("middle"), (F.col("k") < sum(comb(BITS, k) for k in range(low + 1))).alias("close"))
    hubs = around.groupBy("middle").agg(F.min(F.when(F.col("close"), F.col("probe"))).alias("a"), F.collect_set("probe").alias("b")).where("a is not null and size(b) > 1")
    return direct.unionByName(hubs.select("a", F.explode("b").alias("b")).where("a != b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, parts: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, first_hash) for every row of `docs`.

    component_id is the least doc_id that the row reaches over fingerprints within
    `max_bits` (null if all of them are null), first_hash the least text_hash among
    the rows with that id: together they name the one row that stands for the group.
    Null and empty texts share the fingerprint 0 and are linked like any others.
    """
    rows = checkpointed(fingerprints(docs, words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")).alias("first")
    distinct = checkpointed(rows.groupBy("fingerprint").agg(first))
    found = connected_components(links(distinct.select("fingerprint"), max_bits, parts), "a", "b").withColumnRenamed("node", "fingerprint")
    joined = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.groupBy("component").agg(F.min("first").alias("first"))
    named = joined.select("fingerprint", "component").join(least, "component").select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash"))
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "first_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one row of each group of near duplicates: that with the least doc_id."""
    found = near_duplicates(docs, words, max_bits)
    key, mark = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    kept = found.select(F.col("component_id").alias(key), F.col("first_hash").alias(mark)).distinct()
    rows = docs.withColumn(mark, F.xxhash64("text")).withColumn(key, F.col("doc_id"))
    same = rows[mark].eqNullSafe(kept[mark]) & rows[key].eqNullSafe(kept[key])
    return rows.join(kept, same, "left_semi").dropDuplicates([key, mark]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document, by 3-word shingles and up to 2 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
