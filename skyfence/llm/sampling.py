"""Document fingerprints by consistent weighted sampling.

For each of its samples, every term draws from gamma variates that depend only on
the term and the sample; the term with the least key is kept, with the level that
its weight reaches.  Two texts keep the same (term, level) with a chance equal to
their generalised Jaccard similarity: the sum of the lesser over the sum of the
greater weights.  Terms are lower-cased words, weighted by how often they occur.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.llm.tables import read_table

SAMPLES = 64
POOL_BITS = 16
#: Documents whose texts are sorted together, and the most such ranges.
RANGE_ROWS, MOST_RANGES = 4000, 10_000


@cache
def _pool() -> tuple[np.ndarray, ...]:
    """Variates r, ln c, beta by pool place, the key of a weight of one, and a multiplier per sample that leads terms to places."""
    random = np.random.Generator(np.random.PCG64(7))
    r, log_c = random.gamma(2, 1, 1 << POOL_BITS), np.log(random.gamma(2, 1, 1 << POOL_BITS))
    beta = random.random(1 << POOL_BITS)
    multipliers = random.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
    return r.astype(np.float32), log_c.astype(np.float32), beta.astype(np.float32), (log_c + r * beta - r).astype(np.float32), multipliers.reshape(-1, 1)


def signature(text: str | None) -> np.ndarray:
    """16 bits of each sample; those of a text without words are the sample numbers."""
    counts = Counter((text or "").lower().split())
    if not counts:
        return np.arange(SAMPLES, dtype=np.uint16)
    r, log_c, beta, single, multipliers = _pool()
    terms = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in counts), np.uint64, len(counts))
    order = np.argsort(terms)
    terms, logs = terms[order], np.log(np.fromiter(counts.values(), np.float32, len(counts)))[order]
    best_key, best = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(terms), 8192):
        part = terms[at:at + 8192]
        place = ((part * multipliers) >> np.uint64(64 - POOL_BITS)).astype(np.int64)
        keys, many = single[place], np.flatnonzero(logs[at:at + 8192])
        if len(many):
            p, w = place[:, many], logs[at:at + 8192][many]
            level = np.floor(w / r[p] + beta[p])
            keys[:, many] = log_c[p] - r[p] * (level - beta[p]) - r[p]
        least = keys.argmin(axis=1)
        key, own = keys[np.arange(SAMPLES), least], place[np.arange(SAMPLES), least]
        level = np.floor(logs[at:at + 8192][least] / r[own] + beta[own]).astype(np.int64).astype(np.uint64)
        code = (part[least] ^ (level * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        best = np.where(key < best_key, code, best)
        best_key = np.minimum(key, best_key)
    return (best >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: the estimated similarity of two texts."""
    return float(np.mean(a == b))


def _hex(samples: np.ndarray) -> str:
    return samples.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every row; equal texts have equal fingerprints."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([_hex(signature(x)) for x in batch.column("text").to_pylist()], pa.string())], ["doc_id", "fingerprint"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(sampled, T.StructType([slim.schema["doc_id"], T.StructField("fingerprint", T.StringType())]))


def _in_ranges(docs: DataFrame) -> DataFrame:
    """(range, guard, doc_id, text_hash, text): rows dealt to ranges of ascending ids, one partition each.

    The first row of each range also stands last in the range before, as a guard, so
    that every row finds its successor in its own range; that of the first range
    guards the last.  Only one boundary per range reaches the driver.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    count = min(MOST_RANGES, 1 + docs.count() // RANGE_ROWS)
    bounds = docs.select(key.alias("key")).where("doc_id is not null").approxQuantile("key", [k / count for k in range(1, count)], 0.2 / count) if count > 1 else []
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    dealt = rows.withColumn("key", key)
    dealt = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(dealt) if len(splits) > 2 else dealt.withColumn("range", F.lit(0.0))
    firsts = sorted(dealt.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text_hash")).alias("first")).collect())
    before = [(r.first.doc_id, r.first.text_hash, firsts[k - 1].range) for k, r in enumerate(firsts)]
    guards = F.broadcast(docs.sparkSession.createDataFrame(before, T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("hash", T.LongType()), T.StructField("guarded", T.DoubleType())])))
    joined = dealt.join(guards, dealt.doc_id.eqNullSafe(guards.id) & (dealt.text_hash == guards.hash), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("guard"))
    places = F.when(F.col("guarded").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("guarded").alias("range"), F.lit(True).alias("guard"))))
    return joined.select(F.explode(places).alias("place"), "doc_id", "text_hash", "text").select("place.range", "place.guard", "doc_id", "text_hash", "text").repartitionById(len(splits) - 1, F.col("range").cast("int"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its second half overwritten by the next document's beginning.

    The next document is that of the next greater doc_id (rows of one id by a hash of
    the text, null ids first); after the last comes the first.  Of n characters the last
    n // 2 give way to as many of the next text, or to all of it.  Returns doc_id,
    n_chars, edited_sha256, both fingerprints, and how alike the text is to its
    edited form and to the next document.  A null text counts as empty.
    """
    fields = [("n_chars", T.LongType()), ("edited_sha256", T.StringType()), ("fingerprint", T.StringType()), ("edited_fingerprint", T.StringType()), ("near_edited", T.DoubleType()), ("near_next", T.DoubleType())]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(*f) for f in fields)])

    batch_schema = to_arrow_schema(schema)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its successor
        for batch in batches:
            out = []
            for place, guard, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "guard", "doc_id", "text"))):
                if held and held[0] == place:
                    own, samples, new = held[2], held[3], signature(text)
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    changed = signature(edited)
                    out.append((held[1], len(own), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), _hex(samples), _hex(changed), likeness(samples, changed), likeness(samples, new)))
                    held = None if guard else (place, doc_id, text, new)
                elif not guard:
                    held = (place, doc_id, text, signature(text))
            columns = list(zip(*out)) if out else [()] * len(batch_schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, batch_schema)], schema=batch_schema)

    return _in_ranges(docs).sortWithinPartitions("range", "guard", "doc_id", "text_hash").mapInArrow(compared, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they follow an edit of half the text."""
    return compare_with_edits(read_table(spark, folder, "documents"))
