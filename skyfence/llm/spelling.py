"""Spelling variants of words: every pair one edit apart, and the commoner form that each rare spelling goes with.

All words form a trie, held as a table of edges.  A frontier of states (word, place,
node) walks it: a word goes down its own path to some place, makes its one edit there,
and must then follow the rest of its letters to the end of another word.  Each level of
the walk is one join with the edges.  An edge holds up to eight letters, and more in long words,
so there are few levels.  The edit is made in the second half of a word only; a second
trie of the reversed words covers the first half, so no state starts at the crowded
nodes near the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfence.llm.tables import checkpointed

#: Letters of a word: A-Z, a-z and the Latin-1 range from À on.
RUN = "[A-Za-zÀ-ÿ]+"
#: Letters that one edge holds at most, but in long words.
STEP = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """(doc_id, word): every run of letters of at least `least_length`, A-Z in lower case.  A null text has none."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(F.filter(runs, lambda w: F.length(w) >= least_length)).alias("word"))


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): the distinct words that are long and common enough; null words don't count."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _node(path: Column) -> Column:
    """A number for a trie node, from the letters that lead to it."""
    return F.xxhash64(F.col("back"), path)


def _reach(left: Column) -> Column:
    """How many of the `left` letters ahead the next edge holds: all of up to STEP, else the greatest power of two that fits."""
    return F.when(left <= STEP, left).otherwise(F.pow(F.lit(2.0), F.floor(F.log2(left + 0.5))).cast("int"))


def _edge(node: Column, path: Column, start: Column) -> tuple[Column, Column]:
    """The number of the edge from `node` that holds the letters of `path` after the first `start`, and the place that it leads to."""
    size = _reach(F.length(path) - start)
    return F.xxhash64(node, F.substring(path, start + 1, size)), start + size


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(word, near), both ways: all pairs of distinct words that differ by one inserted, deleted or replaced code point."""
    words = checkpointed(words.select("word").distinct())
    words = words.select(F.monotonically_increasing_id().alias("id"), "word")
    along = F.when(F.col("back") == 1, F.reverse("word")).otherwise(F.col("word")).alias("path")
    paths = words.select("id", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"), "word").select("id", "back", along)
    path, at, length = F.col("path"), F.col("at"), F.length("path")
    half = lambda size: F.floor((size + F.col("back")) / 2).cast("int")  # a middle letter is left to the first trie
    places = paths.where(length > F.col("back")).select("*", F.explode(F.sequence(half(length), length - 1)).alias("at"))
    here = _node(F.substring(path, F.lit(1), at))

    # Edges by number, with the node they lead to; the open ones stand for one letter of any kind and those after it.
    number, end = _edge(here, path, at)
    edges = places.select("back", "at", length.alias("length"), number.alias("edge"), _node(F.substring(path, F.lit(1), end)).alias("node"))
    later = edges.where(at >= half(F.col("length")) + STEP)
    after, end = _edge(here, path, at + 1)
    own = _node(F.substring(path, F.lit(1), end))
    open_edges = places.select(after.alias("edge"), own.alias("node")).groupBy("edge").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)

    # Every word leaves out one letter: it goes on without it, or with another one in its place.
    starts = places.select(after.alias("edge"), "id", "back", "at")
    deleted = starts.join(_distinct_edges(edges), "edge").select("id", "back", "at", "node")
    replaced = starts.join(open_edges, "edge").select("id", "back", "at", F.explode("nodes").alias("node"))
    # The edge of no letters after a deleted last one leads back to its own node.
    last = places.where(at == length - 1).select("id", "back", "at", here.alias("node"))
    states = deleted.unionByName(replaced).unionByName(last).join(words, "id").select("id", "back", "at", "node", along)
    states = checkpointed(states.where(F.col("node") != own).select("id", "node", "path", end.alias("at")))

    done = []
    while True:
        done.append(states.where(at == length).select("id", "node"))
        states = states.where(at < length)
        if states.isEmpty():
            break
        number, end = _edge(F.col("node"), path, at)
        moved = states.select("id", "path", end.alias("at"), number.alias("edge"))
        states = checkpointed(moved.join(_distinct_edges(later), "edge").select("id", "node", "path", "at"))
    ends = paths.select(F.when(F.col("back") == 1, F.reverse("path")).otherwise(path).alias("near"), _node(path).alias("node"))
    found = reduce(DataFrame.unionByName, done).join(ends, "node").join(words, "id").where(F.levenshtein("word", "near") == 1).select("word", "near")
    # A replaced letter is found from both words, a deleted one only from the longer.
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return found.select(F.inline(F.when(F.length("word") == F.length("near"), F.slice(both, 1, 1)).otherwise(both))).distinct()


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("edge").agg(F.min("node").alias("node"))


def group_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of (word, n), words being distinct.

    A word's form is the commonest of the words near it (of equal ones the first in
    code-point order) if that is at least `times` as common, else null; its root is where following the
    forms ends.  n_near counts the words near it.
    """
    counts = checkpointed(counts.select("word", "n"))
    near = one_edit_pairs(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= F.col("n") * times
    found = checkpointed(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the links followed; counts grow along them, so they end soon
        onward = checkpointed(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left"))
        roots = onward.select("word", F.coalesce("next", "root").alias("root"))
        if onward.where("next is not null").isEmpty():
            break
    out = found.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
