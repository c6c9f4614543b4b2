"""Removal of passages that repeat across documents: seed and extend.

A window is a run of `window` consecutive words.  Each window picks its anchor, the
least hash among the runs of ANCHOR words inside it, so equal windows pick equal
anchors.  Neighbouring windows mostly share one; the text that all windows of one
anchor cover is a stretch, the anchor extended both ways.

Documents meet at their anchors.  A stretch belongs to the least document that holds it;
in every other document all of it is a repeat.  Where an anchor occurs in
different stretches, a repeat begins or ends, and those stretches are compared again
window by window.  Overlapping repeats unite, so what is removed are the maximal ones.

No group of copies is ever spread into pairs: each stretch and window is reduced to its
least document, and a document only learns which stretches and windows are its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skyfence.llm.tables import read_table, stored

WINDOW, ANCHOR = 50, 16
#: An odd factor and its inverse modulo 2**64, for hashes of runs of words from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Bytes that are hashed together, the bytes between words, and a random number for every byte.
PIECE = 1 << 20
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r")).astype(np.int8)
BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, np.uint64)
#: Anchors with at least one in this many of all stretches are joined apart, so there are no more of them than this.
CROWDS = 10_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but blanks, tabs and line breaks."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """base ** k modulo 2**64 for k below `size`."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class RunHashes:
    """64-bit hashes of any runs within a sequence of numbers, from one running sum."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, len(values).bit_length())
        self.inverse = _powers(INVERSE, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(FACTOR, size)[:len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a text."""
    letters = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[letters], prepend=np.int8(1), append=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(letters) + PIECE, PIECE)))
    out = [np.zeros(0, np.uint64)]
    for a, b in zip(cuts, cuts[1:]):
        first = starts[a]
        out.append(RunHashes(BYTE_VALUES[letters[first:ends[b - 1]]])(starts[a:b] - first, ends[a:b] - first))
    return np.concatenate(out)


class Stretches:
    """The anchors of one text, the windows of each (first to last), and hashes of stretches and windows."""

    def __init__(self, text: str | None, window: int = WINDOW):
        self.window = window
        self.first = self.last = np.zeros(0, np.int64)
        words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
        n = len(words) - window + 1
        if n < 1:
            return
        self.hashes = RunHashes(words)
        size = min(ANCHOR, window)
        starts = np.arange(len(words) - size + 1)
        runs = self.hashes(starts, starts + size)
        least, width = runs, 1
        while width < window - size + 1:  # least of ever longer runs of runs
            step = min(width, window - size + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        edges = np.flatnonzero(least[1:] != least[:-1]) + 1
        self.first, self.last = np.concatenate(([0], edges)), np.concatenate((edges, [n])) - 1
        self.anchors = least[self.first].view(np.int64)
        self.stretches = self.hashes(self.first, self.last + window).view(np.int64)

    def window_hashes(self, k: int) -> np.ndarray:
        """Hashes of the windows of stretch `k`."""
        at = np.arange(self.first[k], self.last[k] + 1)
        return self.hashes(at, at + self.window).view(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, str | None]]:
    """Each row of the batches, with its text."""
    for batch in batches:
        texts = batch.column("text")
        for row in range(batch.num_rows):
            yield batch, row, texts[row].as_py()


def _tables(columns: list[list], schema: pa.Schema, least: int = 200_000) -> Iterator[pa.RecordBatch]:
    """One batch of the arrays in `columns`, once they hold `least` rows; empties the lists."""
    if sum(map(len, columns[-1])) >= least:
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], schema=schema)
        for c in columns:
            c.clear()


def _crowded_semi_join(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in `counts` (key, n, all), where a key may have a great part of all rows.

    Keys with one in CROWDS of all rows are at most CROWDS, so they are broadcast and their rows stay where they are.
    """
    total = rows.count()
    crowded = F.broadcast(counts.where(F.col("n") * CROWDS >= total).select(key))
    others = counts.where(F.col("n") * CROWDS < total).select(key)
    return rows.join(crowded, key, "left_semi").unionByName(rows.join(crowded, key, "left_anti").join(others, key, "left_semi"))


def mark_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, starts, ends) for every row: the spans of words covered by windows that a smaller doc_id also has.

    Spans don't overlap; ends are exclusive.  A null text has no words.  Rows with one
    doc_id are one document, within which nothing repeats.  A null id comes after all others.
    """
    docs = docs.select("doc_id", "text")
    id_field = docs.schema["doc_id"]

    def fields(*names: str) -> T.StructType:
        return T.StructType([id_field, *(T.StructField(n, T.LongType()) for n in names)])

    stretch_schema, window_schema = fields("anchor", "stretch"), fields("anchor", "part")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, schema = [[], [], []], to_arrow_schema(stretch_schema)
        for batch, row, text in _texts(batches):
            found = Stretches(text, window)
            if len(found.first):
                ids = pa.repeat(batch.column("doc_id")[row], len(found.first))
                for c, x in zip(columns, (ids, pa.array(found.anchors), pa.array(found.stretches))):
                    c.append(x)
                yield from _tables(columns, schema)
        yield from _tables(columns, schema, 1)

    # The least document of each different stretch, and the stretches whose anchor occurs in others too.
    owned = stored(docs.mapInArrow(stretches, stretch_schema).groupBy("anchor", "stretch").agg(F.min("doc_id").alias("doc_id")), "stretches")
    varied = owned.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    varied = _crowded_semi_join(owned, varied, "anchor")
    own = owned.groupBy("doc_id").agg(F.collect_list("stretch").alias("own"))
    open_ = stored(varied.groupBy("doc_id").agg(F.collect_list("stretch").alias("open")), "open-stretches")

    def joined(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
        right = right.withColumnRenamed("doc_id", "owner")
        return left.join(right, left.doc_id.eqNullSafe(right.owner), how).drop("owner")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, schema = [[], [], []], to_arrow_schema(window_schema)
        for batch, row, text in _texts(batches):
            found = Stretches(text, window)
            for k in np.flatnonzero(np.isin(found.stretches, batch.column("open")[row].values.to_numpy())) if len(found.first) else ():
                parts = found.window_hashes(k)
                for c, x in zip(columns, (pa.repeat(batch.column("doc_id")[row], len(parts)), pa.repeat(pa.scalar(int(found.anchors[k]), pa.int64()), len(parts)), pa.array(parts))):
                    c.append(x)
            yield from _tables(columns, schema)
        yield from _tables(columns, schema, 1)

    parts = joined(docs, open_, "inner").mapInArrow(windows, window_schema).groupBy("anchor", "part").agg(F.min("doc_id").alias("doc_id"))
    parts = parts.groupBy("doc_id").agg(F.collect_list("part").alias("parts"))
    known = joined(docs, joined(joined(own, open_), parts))
    span_schema = T.StructType([*docs.schema, T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType()))])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(span_schema)
        for batch in batches:
            starts, ends = [], []
            for _, row, text in _texts([batch]):
                held = [batch.column(c)[row].values.to_numpy() if batch.column(c)[row].is_valid else np.zeros(0, np.int64) for c in ("own", "open", "parts")]
                a, b = _repeated(Stretches(text, window), *held)
                starts.append(a)
                ends.append(b)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(starts, schema.field("starts").type), pa.array(ends, schema.field("ends").type)], schema=schema)

    return known.mapInArrow(spans, span_schema)


def _repeated(found: Stretches, own: np.ndarray, open_: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of words covered by windows that are not the document's own."""
    if not len(found.first):
        return found.first, found.first
    repeated = np.repeat(~np.isin(found.stretches, own), found.last - found.first + 1)
    for k in np.flatnonzero(np.isin(found.stretches, open_)):
        repeated[found.first[k]:found.last[k] + 1] = ~np.isin(found.window_hashes(k), parts)
    covered = np.zeros(len(repeated) + found.window, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + found.window, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0, [0]))))
    return edges[::2], edges[1::2]


def kept_words(text: str | None, starts: list[int], ends: list[int]) -> list[bytes]:
    """The words of a text outside the given spans."""
    words, out, last = words_of(text), [], 0
    for start, end in zip(starts, ends):
        out += words[last:start]
        last = end
    return out + words[last:]


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row: the text without its repeats, its words joined by single blanks."""
    marked = mark_repeats(docs, window)
    schema = T.StructType([*docs.select("doc_id", "text").schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))))
            words = [kept_words(*row) for row in rows]
            removed = [sum(e) - sum(s) for _, s, e in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b" ".join(w).decode("utf-8", "surrogatepass") for w in words], pa.string()),
                                              pa.array([len(w) + r for w, r in zip(words, removed)], pa.int64()), pa.array(removed, pa.int64())], schema=to_arrow_schema(schema))

    return marked.mapInArrow(kept, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of 50 words from earlier ones, and a digest of the rest."""
    kept = drop_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
