"""Toxicity scores: a linear model over character n-grams scaled by naive Bayes log-count ratios.

Training takes up to `per_class` labelled texts of each class.  Spark counts in
how many toxic and clean texts each hashed n-gram occurs; an n-gram's feature
value is the log ratio of its two smoothed rates.  The `max_features` n-grams
whose ratios stand out most from chance enter a logistic regression.  The model
is one table of weights by n-gram slot, of fixed size, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.llm.charcodes import gram_hashes, letter_blocks
from skyfence.llm.tables import checkpointed, read_table, share_of

SIZES = (4, 5, 6, 7, 8)
SLOT_BITS = 20
HELD_OUT_FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram slot (0: not used) and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a null or empty text gets that of a text with no known n-gram."""
        used, total = self.weights != 0, np.full(len(texts), self.bias)
        for rows, slots in _present(texts, used):
            total += np.bincount(rows, self.weights[slots], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _present(texts: list[str | None], used: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (text, slot) of the n-grams in the texts, each pair once."""
    open_row = np.empty(0, np.int64)  # pairs of a text that may go on in the next block
    for codes, rows in letter_blocks(texts, max(SIZES) - 1):
        found = [open_row]
        for hashes, at in gram_hashes(codes, SIZES):
            slots = hashes >> np.uint32(32 - SLOT_BITS)
            if used is not None:
                keep = used[slots]
                slots, at = slots[keep], at[keep]
            found.append(rows[at] << SLOT_BITS | slots)
        pairs = np.unique(np.concatenate(found))
        done = np.searchsorted(pairs, int(rows[-1]) << SLOT_BITS)
        open_row, pairs = pairs[done:], pairs[:done]
        yield pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)
    yield open_row >> SLOT_BITS, open_row & ((1 << SLOT_BITS) - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, toxic, clean): in how many texts of each class a slot occurs, once per task."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for rows, slots in _present(batch.column("text").to_pylist()):
            for label in (0, 1):
                counts[label] += np.bincount(slots[toxic[rows] == bool(label)], minlength=1 << SLOT_BITS)
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[1][slots]), pa.array(counts[0][slots])], ["slot", "toxic", "clean"])


def _fit(labels: np.ndarray, rows: np.ndarray, features: np.ndarray, values: np.ndarray, l2: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam over sparse rows: entry (rows[k], features[k]) has value values[features[k]]."""
    width, n = len(values), len(labels)
    x = values[features]
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[features] * x, n) + w[width], -30, 30)))
        error = (p - labels) * weight
        gradient = np.append(np.bincount(features, error[rows] * x, width) + l2 * w[:width], error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return w[:width], float(w[width])


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, max_features: int = 4096) -> ToxicityModel:
    """Fit the model on documents that have a label.

    docs: doc_id, text.  labels: doc_id, toxic (0 or 1; other values and nulls are
    skipped; of several labels the highest counts).  Up to `per_class` labels of
    each class are used, chosen by a hash of the id.  With no labelled text, or
    labels of one class only, the model gives every text the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    n_clean, n_toxic = sample.agg(F.count(F.expr("if(toxic = 0, 1, null)")), F.count(F.expr("if(toxic = 1, 1, null)"))).first()
    empty = np.zeros(1 << SLOT_BITS, np.float32)
    if not n_clean or not n_toxic:
        return ToxicityModel(empty, 30.0 if n_toxic else -30.0)
    counts = sample.mapInArrow(_count_grams, "slot long, toxic long, clean long").groupBy("slot").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    ratio = F.log((F.col("t") + 0.5) / F.lit(n_toxic + 1.0)) - F.log((F.col("c") + 0.5) / F.lit(n_clean + 1.0))
    spread = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    top = counts.select("slot", ratio.alias("r"), (F.abs(ratio) / spread).alias("z")).orderBy(F.desc("z"), "slot").limit(max_features).collect()
    slots, values = np.array([x.slot for x in top], np.int64), np.array([x.r for x in top])
    place = np.full(1 << SLOT_BITS, -1, np.int64)
    place[slots] = np.arange(len(slots))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found: list[list[np.ndarray]] = [[] for _ in texts]
            for rows, hit in _present(texts, place >= 0):
                cuts = np.flatnonzero(np.diff(rows)) + 1
                for row, part in zip(rows[np.r_[0, cuts]] if len(rows) else [], np.split(hit, cuts)):
                    found[row].append(place[part])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([np.concatenate(x).tolist() if x else [] for x in found], pa.list_(pa.int64()))], ["toxic", "features"])

    data = sample.mapInArrow(rows_of, "toxic int, features array<long>").toArrow()
    lists = data.column("features").combine_chunks()
    lengths = np.array([len(x) for x in lists])
    weights, bias = _fit(data.column("toxic").to_numpy().astype(float), np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy(), values)
    table = empty.copy()
    table[slots] = weights * values
    return ToxicityModel(table, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`; score is 0 to 1, higher for likelier toxic text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text").to_pylist()))], ["doc_id", "score"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(scored, T.StructType([slim.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores below `threshold`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column("text").to_pylist()) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents that a model may learn from; the others, and rows without an id, are left for testing."""
    return docs.where(share_of(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on the labelled documents outside the held-out third.

    Returns doc_id, held_out (false for a null id), score and predicted (1 from 0.7 on).
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = train_toxicity(training_rows(docs), training_rows(labels))
    held_out = F.coalesce(share_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
