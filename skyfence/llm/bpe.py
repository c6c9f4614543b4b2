"""Byte-pair encoding and decoding of documents with a public tokenizer's vocabulary.

The vocabulary file is that of a lower-casing BPE with end-of-word marks.  The
corpus' most frequent words are encoded once and compiled into a transducer that
every worker memory-maps; other words are merged pair by pair, to the same ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfence.llm.lexicon import Lexicon, compile_lexicon
from skyfence.llm.tables import read_table, ship_file

#: White space in the sense of the tokenizer's patterns (str.split also splits at 0x1C to 0x1F).
BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CONTROLS = regex.compile("[\x1c-\x1f]")
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words that a worker remembers in each of two generations.
CACHED_WORDS = 150_000
#: Texts are encoded in groups of about so many characters; a longer text is a group of its own.
GROUP_CHARACTERS = 4_000_000
#: Words of up to so many bytes are merged side by side in tables of these widths, longer ones each by a heap.
WIDTHS = (8, 12, 16, 24, 48, 96)
TABLE_CELLS = 4_000_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and word pattern of a tokenizer file (JSON, as the tokenizers library writes it)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.suffix: str = data["model"]["end_of_word_suffix"] or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", BLANKS))
        self.blanks = regex.compile(f"[{BLANKS}]+")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = _byte_characters()
        self.letters = str.maketrans(dict(enumerate(letters)))
        # For merging in tables, a token's number is its id plus one, and 0 stands for none.
        number = {t: i + 1 for t, i in self.ids.items()}
        self.first_numbers = np.array([number.get(c + end, 0) for end in ("", self.suffix) for c in letters])
        self.base = max(number.values(), default=0) + 1
        merges = sorted((number[a] * self.base + number[b], rank) for (a, b), rank in self.ranks.items())
        self.pair_keys, self.pair_ranks = np.array([*merges, (-1, 0)]).T.copy()
        self.merged = np.zeros(len(self.ranks), "i8")
        for (a, b), rank in self.ranks.items():
            self.merged[rank] = number[a + b]

    def words(self, text: str) -> list[str]:
        """The text's words between white space, composed and lower-cased character by character."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()
        return [w for w in self.blanks.split(text) if w] if CONTROLS.search(text) else text.split()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of numbers; len(ranks) where there is none."""
        keys = left * self.base + right
        at = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.ranks))

    def _merge_table(self, parts: np.ndarray) -> np.ndarray:
        """Merge in each row, until no pair can be: the pair that training merged first goes first, leftmost first."""
        never, columns, out = len(self.ranks), np.arange(parts.shape[1]), np.zeros_like(parts)
        ranks, rows = self._pair_ranks(parts[:, :-1], parts[:, 1:]), np.arange(len(parts))
        while len(rows):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), at]
            going = least < never
            out[rows[~going]] = parts[~going]
            rows, parts, ranks, at, least = rows[going], parts[going], ranks[going], at[going], least[going]
            each = np.arange(len(rows))
            # the right part of the pair leaves, and all behind it move up
            parts = np.take_along_axis(parts, np.minimum(columns + (columns > at[:, None]), columns[-1]), 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns[:-1] + (columns[:-1] >= at[:, None]), columns[-2]), 1)
            parts[:, -1], ranks[:, -1] = 0, never
            parts[each, at] = self.merged[least]
            ranks[each, at] = self._pair_ranks(parts[each, at], parts[each, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._pair_ranks(parts[inner, at[inner] - 1], parts[inner, at[inner]])
        return out

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same merges for one long word in n log n steps: pairs wait in a heap, and merged parts leave a linked list."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(r, at, *p) for at, p in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(p)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, at, left, right = heapq.heappop(waiting)
            other = after[at]
            if parts[at] != left or other == end or parts[other] != right:
                continue  # one of the two has been merged since
            parts[at], parts[other] = left + right, ""
            after[at] = after[other]
            if after[at] < end:
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < end:
                    pair = (parts[first], parts[after[first]])
                    if pair in self.ranks:
                        heapq.heappush(waiting, (self.ranks[pair], first, *pair))
        return [p for p in parts if p]

    def _encode_long(self, piece: bytes) -> list[int]:
        word = piece.decode("latin-1").translate(self.letters)
        return [self.ids[t] for t in self._merge_long([*word[:-1], word[-1] + self.suffix]) if t in self.ids]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of matches of the word pattern."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        lengths = np.array([*map(len, data)], "i8")
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(data), "u1")
        out: list[list[int]] = [[]] * len(data)
        for least, width in zip((0, *WIDTHS), WIDTHS):
            fitting = np.flatnonzero((lengths > least) & (lengths <= width))
            for rows in np.split(fitting, range(TABLE_CELLS // width, len(fitting), TABLE_CELLS // width)):
                cells = np.minimum(starts[rows, None] + np.arange(width), len(letters) - 1)
                parts = self.first_numbers[letters[cells]]
                parts[np.arange(width) >= lengths[rows, None]] = 0
                parts[np.arange(len(rows)), lengths[rows] - 1] = self.first_numbers[letters[starts[rows] + lengths[rows] - 1] + np.int64(256)]
                parts = self._merge_table(parts)
                ids, ends = (parts[parts > 0] - 1).tolist(), np.cumsum((parts > 0).sum(1)).tolist()
                for row, start, end in zip(rows.tolist(), [0, *ends], ends):
                    out[row] = ids[start:end]
        for row in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            out[row] = self._encode_long(data[row])
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        pieces = [self.pieces.findall(w) for w in words]
        ids = iter(self.encode_pieces([p for ps in pieces for p in ps]))
        return [[i for _ in ps for i in next(ids)] for ps in pieces]


class Encoder:
    """Encodes whole texts, with a transducer of frequent words and a bounded memory in front of the merges.

    It remembers a word's ids as 4-byte integers.  A special token is looked up by its id.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str | int, bytes] = {}
        self.older: dict[str | int, bytes] = {}

    def _entry(self, ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def _units(self, text: str) -> list[str | int]:
        """The text's words, and the ids of special tokens between them."""
        special, words = self.vocabulary.special, self.vocabulary.words
        if not any(mark in text for mark in special):
            return words(text)
        return [u for part in self.vocabulary.marks.split(text) for u in ([special[part]] if part in special else words(part))]

    def _learn(self, units: Iterable[str | int]) -> None:
        """Add entries: remembered ones, those of the lexicon, and the others put together from their merged pieces."""
        known, words = self.known, []
        for unit in units:
            if unit in self.older:
                known[unit] = self.older[unit]
            elif isinstance(unit, int):
                known[unit] = self._entry([unit])
            else:
                words.append(unit)
        if self.lexicon:
            places = self.lexicon.find(words).tolist()
            known.update((w, self._entry(self.lexicon.ids(p))) for w, p in zip(words, places) if p >= 0)
            words = [w for w, p in zip(words, places) if p < 0]
        split = [self.vocabulary.pieces.findall(w) for w in words]
        pieces = list({p for ps in split for p in ps})
        merged = dict(zip(pieces, map(self._entry, self.vocabulary.encode_pieces(pieces))))
        for word, ps in zip(words, split):
            known[word] = merged[ps[0]] if len(ps) == 1 else b"".join([merged[p] for p in ps])

    def _look_up(self, group: list[list[str | int]]) -> Iterator[np.ndarray]:
        if len(self.known) >= CACHED_WORDS:
            self.older, self.known = self.known, {}
        self._learn(set().union(*group).difference(self.known))
        for units in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<i4")

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(self._units(text or ""))
            size += len(text or "")
            if size >= GROUP_CHARACTERS:
                yield from self._look_up(group)
                group, size = [], 0
        yield from self._look_up(group)

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by blanks, special ones included."""
        return self.vocabulary.decode(ids)


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    """This worker's encoder, made once from the files that Spark brought along."""
    if lexicon not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[lexicon] = Encoder(Vocabulary(SparkFiles.get(vocabulary)), Lexicon(SparkFiles.get(lexicon)))
    return _ENCODERS[lexicon]


@lru_cache(1)
def _decoder(vocabulary: str) -> Vocabulary:
    """This worker's vocabulary for decoding."""
    return Vocabulary(SparkFiles.get(vocabulary))


def frequent_words(docs: DataFrame, vocabulary: str, count: int = 50_000) -> list[str]:
    """The `count` most frequent words of all texts.

    Each task counts all its words but holds `count` counters after each batch: it takes
    the largest count that has no place off all others.  A word that is more than
    one in `count` of a task's words keeps a counter.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = Vocabulary(SparkFiles.get(vocabulary)).words, Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words(text or ""))
                if len(counts) > 8 * count:
                    counts = _top(counts, count)
        counts = _top(counts, count)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in found.orderBy(F.desc("n"), "word").limit(count).select("word").collect()]


def _top(counts: Counter, count: int) -> Counter:
    if len(counts) <= count:
        return counts
    least = heapq.nlargest(count + 1, counts.values())[-1]
    return Counter({w: n - least for w, n in counts.items() if n > least})


def prepare(docs: DataFrame, vocabulary_path: str, words: int = 50_000) -> tuple[str, str]:
    """Ship the vocabulary and a transducer of the texts' frequent words to all workers; returns their names."""
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        name = ship_file(spark, "vocabulary", file.read())
    frequent = frequent_words(docs, name, words)
    return name, ship_file(spark, "lexicon", compile_lexicon(dict(zip(frequent, Vocabulary(vocabulary_path).encode_words(frequent)))))


def _encode_texts(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    ids = [*encoder.encode(texts.to_pylist())]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def _decode_lists(vocabulary: Vocabulary, lists: pa.ListArray) -> list[str | None]:
    ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    return [vocabulary.decode(ids[a:b].tolist()) if known else None for a, b, known in zip(ends, ends[1:], lists.is_valid().to_pylist())]


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row; a null text has no tokens."""
    files = prepare(docs, vocabulary_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*files)
        for batch in batches:
            lists = _encode_texts(encoder, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.value_lengths().cast(pa.int64()), lists], ["doc_id", "n_tokens", "ids"])

    slim = docs.select("doc_id", "text")
    return slim.mapInArrow(encoded, T.StructType([slim.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, text) for every row of (doc_id, ids): the tokens joined by blanks; null ids give a null text."""
    with open(vocabulary_path, "rb") as file:
        name = ship_file(tokens.sparkSession, "vocabulary", file.read())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _decoder(name)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_decode_lists(vocabulary, batch.column("ids")), pa.string())], ["doc_id", "text"])

    slim = tokens.select("doc_id", "ids")
    return slim.mapInArrow(decoded, T.StructType([slim.schema["doc_id"], T.StructField("text", T.StringType())]))


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row.

    The digests are of the decimal ids joined by blanks and of the text decoded from
    these ids, to compare encodings of a corpus without moving them.
    """
    files = prepare(docs, vocabulary_path)
    digests = lambda texts: pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*files)
        for batch in batches:
            lists = _encode_texts(encoder, batch.column("text"))
            ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            numbers = (" ".join(map(str, ids[a:b].tolist())) for a, b in zip(ends, ends[1:]))
            columns = [batch.column("doc_id"), lists.value_lengths().cast(pa.int64()), digests(numbers), digests(_decode_lists(encoder.vocabulary, lists))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    slim = docs.select("doc_id", "text")
    text = [T.StructField(c, T.StringType()) for c in ("ids_sha256", "decoded_sha256")]
    return slim.mapInArrow(digested, T.StructType([slim.schema["doc_id"], T.StructField("n_tokens", T.LongType()), *text]))


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return token_digests(read_table(spark, folder, "documents"), default_vocabulary())
