"""Language of a text by n-gram filters that answer for all languages at once.

Each slot of the filter holds one bit per language.  An n-gram that is usual in a
language sets that language's bit in two slots; the bits that both slots share name
every language that has the n-gram.  A text's hits per language, less those expected
by chance from how full that language's bits are, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.llm.charcodes import gram_hashes, letter_blocks
from skyfence.llm.tables import read_table, share_of

SIZES = (3, 4)
SLOT_BITS = 20
PART_BITS = 12
#: Languages in one plane of the filter.
PLANE = 64
HELD_OUT_FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter slots of each n-gram hash."""
    shift = np.uint32(32 - SLOT_BITS)
    return hashes >> shift, (hashes * np.uint32(0x9E3779B1)) >> shift


@dataclass(frozen=True)
class LanguageFilter:
    """Languages, most frequent first, and their bits in every slot, in planes of up to 64 languages."""

    languages: list[str]
    planes: list[np.ndarray]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (its share of all hits, 0 to 1) of each text.

        A text without letters is 'und'; where no n-gram is known, the most frequent language stands, with score 0.
        """
        count = len(self.languages)
        bits = [(self.planes[k // PLANE], self.planes[k // PLANE].dtype.type(1 << k % PLANE)) for k in range(count)]
        hits, grams, letters = np.zeros((count, len(texts))), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for codes, rows in letter_blocks(texts, max(SIZES) - 1):
            letters[rows[codes != 0]] = True
            for hashes, at in gram_hashes(codes, SIZES):
                one, two = _slots(hashes)
                found, of = [plane[one] & plane[two] for plane in self.planes], rows[at]
                grams += np.bincount(of, minlength=len(texts))
                for k, (_, bit) in enumerate(bits):
                    hits[k] += np.bincount(of, (found[k // PLANE] & bit) != 0, len(texts))
        chance = np.array([np.mean((plane & bit) != 0) ** 2 for plane, bit in bits]).reshape(-1, 1)
        true = np.clip((hits - chance * grams) / np.maximum(1 - chance, 1e-9), 0, None)
        if not count:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best, total = true.argmax(axis=0), true.sum(axis=0)
        score = np.where(letters & (total > 0), true.max(axis=0) / np.maximum(total, 1e-9), 0.0)
        return [self.languages[k] if known else UNKNOWN for k, known in zip(best.tolist(), letters)], score


def first_parts(known: DataFrame, per_language: int) -> DataFrame:
    """Of (doc_id, lang), the rows whose id's hash is in the lowest of 4096 equal ranges that hold `per_language` rows of their language.

    They include each language's first `per_language` rows by that hash, and few others
    however many rows a language has, so that ranking them takes little.
    """
    part = F.shiftright(F.xxhash64("doc_id"), 64 - PART_BITS)
    counts = known.groupBy("lang", part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    last = counts.withColumn("before", before).where(F.col("before") < per_language).groupBy("lang").agg(F.max("part").alias("last"))
    return known.join(F.broadcast(last), "lang").where(part <= F.col("last")).select("doc_id", "lang")


def train_languages(docs: DataFrame, per_language: int = 10_000, least_share: float = 2e-5) -> LanguageFilter:
    """Fit the filter on texts with a known language.

    docs: doc_id, text, lang; rows without any of them are left out.  Up to
    `per_language` documents of each language are used, chosen by a hash of the id.
    An n-gram is usual in a language if it makes up `least_share` of its n-grams.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = first_parts(known.select("doc_id", "lang"), per_language).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("doc_id").distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            names, place = np.unique(langs.astype(str), return_inverse=True)
            for codes, rows in letter_blocks(batch.column("text").to_pylist(), max(SIZES) - 1):
                found = [place[rows[at]].astype(np.int64) << 32 | hashes for hashes, at in gram_hashes(codes, SIZES)]
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[keys >> 32].tolist(), pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["lang", "gram", "n"])

    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most per_language ids a language.select("text", "lang")
    counts = sample.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    rows = counts.withColumn("total", total).where(F.col("n") >= F.col("total") * least_share).select("lang", "gram").toArrow()
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(set(rows.column("lang").to_pylist()), key=lambda x: (-sizes[x], x))
    langs, planes = np.array(rows.column("lang").to_pylist(), object), []
    for first in range(0, len(languages), PLANE):
        held = languages[first:first + PLANE]
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(held))
        planes.append(np.zeros(1 << SLOT_BITS, kind))
        for k, language in enumerate(held):
            for place in _slots(rows.column("gram").to_numpy()[langs == language].astype(np.uint32)):
                planes[-1][place] |= kind(1 << k)
    return LanguageFilter(languages, planes)


def detect_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(detected, T.StructType([slim.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out quarter."""
    docs, fold = read_table(spark, folder, "documents"), share_of(F.col("doc_id"), HELD_OUT_FOLDS)
    found = detect_languages(docs, train_languages(docs.where(fold != HELD_OUT)))
    return found.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"), "lang_pred", "score")
