"""Benchmark passages in documents, found with a generalised suffix automaton of the benchmark's items.

The automaton holds every run of words of every item.  A document's words are
streamed through it, and it gives at each word how long a run ending there some
item shares.  Where that length reaches `window` words, or a whole shorter item
ends, those words are hit.  The automaton is built from blocks of items of
bounded size, each of which is held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.llm.tables import checkpointed, free_name, read_table

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW = 13
OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("longest", T.LongType()),
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items that each window belongs to."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(t)]) for i, t in items]
        sequences = [(i, s) for i, s in sequences if s]
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, sequence in sequences:
            state, named = 0, {item} - {None}
            for k, word in enumerate(sequence, 1):
                state = self.next[state][word]
                if k >= window:
                    self.windows.setdefault(self._suffix(state, window), set()).update(named)
            if len(sequence) < window:
                self.short.setdefault(self._suffix(state, len(sequence)), {}).setdefault(len(sequence), set()).update(named)

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the run of `state` with `word` after it, made from `target` if that also holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last `length` words of a run that ends in `state`."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[int, list[list[int]], set[str]]:
        """Longest shared run, hit spans [start, end) in words, and the items with an occurring window."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        longest, spans, found = 0, [], set()
        for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.shortest].tolist():
            state = length = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                longest, hit = max(longest, length), 0
                if length >= self.window:
                    hit = self.window
                    found |= self.windows[self._suffix(state, hit)]
                if self.shortest < self.window:
                    up = state
                    while up > 0:
                        for size, items in self.short.get(up, {}).items():
                            if size <= length:
                                hit = max(hit, size)
                                found |= items
                        up = self.link[up]
                if hit:
                    begin = at - hit
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append([begin, at])
        return longest, spans, found


def _united(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def mark_overlap(docs: DataFrame, items: DataFrame, into: str, window: int = WINDOW, block_chars: int = 20_000_000, cut: Callable[[dict], list[tuple[int, int]]] | None = None) -> DataFrame:
    """`docs` with a struct column `into` of what its text shares with the items' texts.

    docs: text and any other columns.  items: item_id, text.  The struct holds
    n_words, longest (words of the longest shared run), starts and ends (hit spans
    in words) and items (ids as text, sorted; items without an id hit but are not
    named).  A null text has no words.  Items are taken in blocks of about
    `block_chars` characters.  `cut` names the spans to cut from a text, given its struct.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    marked = docs.withColumn(into, F.lit(None).cast(OVERLAP))
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(((r.item_id, r.text.encode()) for r in rows), window))

        def scanned(batches: Iterator[pa.RecordBatch], automaton=automaton, cut=cut if block == blocks - 1 else None) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for text, old in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column(into).to_pylist()):
                    words = words_of(text)
                    longest, spans, found = automaton.value.match(words)
                    if old:
                        longest, found = max(longest, old["longest"]), found | set(old["items"])
                        spans = _united([*spans, *map(list, zip(old["starts"], old["ends"]))])
                    out.append({"n_words": len(words), "longest": longest, "starts": [a for a, _ in spans], "ends": [b for _, b in spans], "items": sorted(found)})
                new = {into: out}
                if cut and any(spans := [*map(cut, out)]):
                    new["text"] = [cut_spans(t, *zip(*s)) if s else t for t, s in zip(batch.column("text").to_pylist(), spans)]
                for name, values in new.items():
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
                yield batch

        marked = marked.mapInArrow(scanned, marked.schema)
        if blocks > 1:
            marked = checkpointed(marked)
    return marked


def hit_words(overlap: Column) -> Column:
    """How many words of a document are hit."""
    return F.aggregate(F.arrays_zip(overlap["starts"], overlap["ends"]), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])


def contaminated(overlap: Column, one_in: int = 20) -> Column:
    """True if any word is hit and at least one word in `one_in` is."""
    hits = hit_words(overlap)
    return (hits > 0) & (hits * one_in >= overlap["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """The rows of `docs`, all columns, that are not contaminated."""
    into = free_name(docs, "overlap")
    return mark_overlap(docs, items, into, window).where(~contaminated(F.col(into), one_in)).drop(into)


def cut_spans(text: str, starts: Iterable[int], ends: Iterable[int]) -> str:
    """`text` without the words of the given spans and what stands between them."""
    at, out, last = [m.span() for m in WORD.finditer(text)], [], 0
    for start, end in zip(starts, ends):
        out.append(text[last:at[start][0]])
        last = at[end - 1][1]
    return "".join([*out, text[last:]])


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, one_in: int = 20, most_words: int = 50, drop: bool = False) -> DataFrame:
    """`docs` with hit spans over `most_words` words cut from the text of all rows.

    Contaminated rows lose all their hit spans or, with `drop`, are left out.
    """
    into = free_name(docs, "overlap")

    def cut(x: dict) -> list[tuple[int, int]]:
        spans = [*zip(x["starts"], x["ends"])]
        whole = not drop and sum(b - a for a, b in spans) * one_in >= x["n_words"]
        return [(a, b) for a, b in spans if whole or b - a > most_words]

    marked = mark_overlap(docs, items, into, window, cut=cut)
    return (marked.where(~contaminated(F.col(into), one_in)) if drop else marked).drop(into)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark items, in windows of 13 words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    x = F.col("overlap")
    return mark_overlap(docs, read_table(spark, folder, "benchmark"), "overlap").select(
        "doc_id", x["n_words"].alias("n_words"), hit_words(x).alias("n_hit"), F.size(x["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(x["items"], ",").cast("binary"), 256).alias("items_sha256"), contaminated(x).alias("contaminated"), x["longest"].alias("longest"))
