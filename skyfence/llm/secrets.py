"""Secrets in texts: known key formats, and random-looking strings told apart by two Markov models.

Known formats are found by pattern.  Other long strings are scored by two models
of which character follows which: one learned from random strings, one from
ordinary words and identifiers.  A string whose mean log-likelihood ratio per
character is over a threshold counts as a secret too.  Everything runs as column
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.tables import free_name, read_table

#: Per kind: pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that the models judge, and the characters in them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
REDACTED = "<redacted>"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, pattern: str, group: int, keep, kind: str, rank: int) -> Column:
    """Spans (start, end in code points) of a pattern's leftmost matches for whose group `keep` holds.

    The text between matches and the matches themselves give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast(SPAN)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(keep(part["value"]), span).otherwise(none)).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _pairs(value: Column) -> Column:
    """Index of every two neighbouring characters of a string in a table of all pairs of the alphabet."""
    place = lambda k: F.instr(F.lit(ALPHABET), F.substring(value, k, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda k: place(k) * len(ALPHABET) + place(k + 1))


def train_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios of every pair of neighbouring characters.

    samples: value, random (true for random strings, false for ordinary words and
    identifiers); nulls, and characters outside the alphabet, are left out.  Without
    samples of both classes every ratio is 0, so that no string is over a threshold.
    """
    size = len(ALPHABET)
    clean = samples.select("random", F.regexp_replace("value", r"[^A-Za-z0-9+/_=-]", "").alias("value")).where("random is not null and length(value) > 1")
    counts = {True: [0.0] * size**2, False: [0.0] * size**2}
    for row in clean.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect():
        counts[row.random][row.pair] = float(row["count"])
    if not any(counts[True]) or not any(counts[False]):
        return [0.0] * size**2
    logs = {}
    for label, table in counts.items():
        totals = [sum(table[a * size:(a + 1) * size]) + smoothing * size for a in range(size)]
        logs[label] = [math.log((n + smoothing) / totals[k // size]) for k, n in enumerate(table)]
    return [round(a - b, 2) for a, b in zip(logs[True], logs[False])]


def _ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per pair of characters, random against ordinary."""
    table = F.split(F.lit(" ".join(map(str, model))), " ").cast("array<double>")
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def base_spans(text: Column) -> Column:
    """Spans of the known key formats, by start and then kind."""
    longer = lambda least: lambda value: F.length(value) >= least
    return F.array_sort(F.concat(*[_spans(text, p, g, longer(n), kind, rank) for rank, (kind, (p, g, n)) in enumerate(KINDS.items())]))


def find_secrets(docs: DataFrame, model: list[float], into: str, threshold: float = 0.7) -> DataFrame:
    """`docs` with a struct column `into`: base (spans of known formats) and all (with random strings outside those).

    A null or empty text has no spans.
    """
    text, base = F.coalesce(F.col("text"), F.lit("")), free_name(docs, "base_spans")
    random = _spans(text, CANDIDATE, 0, lambda value: _ratio(value, model) > threshold, "random", len(KINDS))
    apart = F.filter(F.col(f"{into}.random"), lambda r: ~F.exists(F.col(base), lambda b: (r["start"] < b["end"]) & (b["start"] < r["end"])))
    found = docs.withColumns({base: base_spans(text), into: F.struct(random.alias("random"))})
    return found.withColumn(into, F.struct(F.col(base).alias("base"), F.array_sort(F.concat(F.col(base), apart)).alias("all"))).drop(base)


def labelled_strings(docs: DataFrame, documents: int = 20_000) -> DataFrame:
    """Training samples from about `documents` documents: values in known key formats as random strings, other long words as ordinary."""
    every = max(1, docs.count() // documents)
    some = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0).select("text")
    known = "|".join(f"(?:{p})" for p in (KINDS["access"][0], KINDS["hex"][0]))
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("value"))
    return words.select("value", F.col("value").rlike(f"^(?:{known})$").alias("random"))


def redact_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; n_chars, if there, follows the new text."""
    into = free_name(docs, "secrets")
    spans, text = F.col(f"{into}.all"), F.col("text")

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        gap = F.when(fresh, F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap).alias("text"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    changed = F.size(spans) > 0
    out = find_secrets(docs, model, into).withColumn("text", F.when(changed, clean).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(into)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their spans, and all spans as kind:start:end."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_markov(labelled_strings(docs)), "secrets")
    counted = [_count(F.col("secrets.base"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counted, F.sha2(_listed(F.col("secrets.base")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets.all")).alias("spans"))
