"""Hard negatives for contrastive training, mined with an R-tree over integer vectors.

Vectors are packed by sort-tile-recursive: range partitioning on the first coordinate
makes slabs, and each task cuts its slab along further coordinates into leaves
of close vectors.  A node keeps the least and greatest value of every coordinate, so an
inner product with any vector below it lies between two bounds.  A block of anchors
walks a tree with one best-first queue: a node is left out for an anchor if its bounds
miss the anchor's score window or stay strictly below its kth best score so far.  All
results are exact, whatever the data; the boxes only save work.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfence.llm.tables import checkpointed

LEAF, FANOUT = 512, 8
#: Most vectors in one tree, and most anchors that walk a tree together.
TREE_ROWS, BLOCK_ROWS = 8192, 1024


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): each component x as floor(scale * x).

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component
    take no part.  An id that is repeated counts once, with its least label and vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(usable).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


class Tree:
    """A packed R-tree: leaves of rows, and the coordinate ranges of every node."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        most = np.abs(vectors).max()
        vectors = vectors.astype(np.int16 if most < 2 ** 15 else np.int32 if most < 2 ** 31 else float)
        self._pack(ids, labels, vectors, 0)
        level = [(v.min(0), v.max(0), [], k) for k, (_, _, v) in enumerate(self.leaves)]
        while len(level) > 1:
            groups = [level[k:k + FANOUT] for k in range(0, len(level), FANOUT)]
            level = [(np.min([n[0] for n in g], 0), np.max([n[1] for n in g], 0), g, -1) for g in groups]
        self.root = level[0]

    def _pack(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, axis: int) -> None:
        """Sort by one coordinate, cut into two slabs of whole leaves, and go on with the next coordinate in each."""
        leaves = -(-len(ids) // LEAF)
        if leaves == 1:
            order = np.argsort(ids, kind="stable")
            self.leaves.append((ids[order], labels[order], vectors[order]))
            return
        order = np.argsort(vectors[:, axis % vectors.shape[1]], kind="stable")
        for part in (order[:leaves // 2 * LEAF], order[leaves // 2 * LEAF:]):
            self._pack(ids[part], labels[part], vectors[part], axis + 1)


def _matrix(rows: list[list[int]]) -> np.ndarray:
    """Rows as one matrix; components that shorter rows lack count as zero."""
    out = np.zeros((len(rows), max(map(len, rows))))
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact up to 2**53."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width].astype(float) @ b[:, :width].astype(float).T


def _best(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of each owner's first `most` entries: greater scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, owner))
    owner = owner[order]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
    return order[rank < most]


def search(tree: Tree, anchors: np.ndarray, allowed: Callable, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, score, id) of the best `most` rows for each window of each anchor, within one tree.

    low and high have a row per anchor and a column per window; `allowed(ids, labels)` masks the rows
    of a leaf that each anchor may take.
    """
    n, windows = low.shape
    kth = low.copy()
    held = np.zeros(0, np.int64), np.zeros(0, low.dtype), np.zeros(0, np.int64)
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)

    def bounds(node: tuple) -> tuple[np.ndarray, np.ndarray]:
        ends = np.stack(node[:2])
        a, b = _products(up, ends), _products(down, ends)
        return a[:, 0] + b[:, 1], a[:, 1] + b[:, 0]

    queue = [(0, 0, tree.root, *bounds(tree.root))]
    pushed = 0
    while queue:
        _, _, node, least, greatest = heapq.heappop(queue)
        open_ = np.flatnonzero(((greatest[:, None] >= kth) & (least[:, None] <= high)).any(1))
        if not len(open_):
            continue
        for child in node[2]:
            a, b = bounds(child)
            pushed += 1
            heapq.heappush(queue, (-b[open_].max(), pushed, child, a, b))
        if node[2]:
            continue
        ids, labels, vectors = tree.leaves[node[3]]
        scores, mask = _products(anchors[open_], vectors), allowed(ids, labels)[open_]
        for w in range(windows):
            fits = mask & (scores >= kth[open_, w, None]) & (scores <= high[open_, w, None])
            row, at = np.nonzero(fits)
            if len(row):
                new = open_[row] * windows + w, scores[row, at], ids[at]
                first = _best(*new, most)
                held = tuple(np.concatenate((h, x[first])) for h, x in zip(held, new))
        if len(held[0]):
            first = _best(*held, most)
            held = tuple(h[first] for h in held)
            full = np.flatnonzero(np.bincount(held[0], minlength=n * windows) == most)
            last = np.searchsorted(held[0], full, "right") - 1
            kth.reshape(-1)[full] = held[1][last]
    return held


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[dict[str, list]]:
    """All rows of a task as column lists, `size` rows at a time."""
    held: dict[str, list] = {}
    for batch in batches:
        for name, values in batch.to_pydict().items():
            held.setdefault(name, []).extend(values)
        while held and len(held["vec_id"]) >= size:
            yield {k: v[:size] for k, v in held.items()}
            held = {k: v[size:] for k, v in held.items()}
    if held and held["vec_id"]:
        yield held


def pack_trees(rows: DataFrame) -> DataFrame:
    """(slot, tree): all rows of (vec_id, label, vector) in trees of at most TREE_ROWS, with about one tree a slot."""
    slabs = 1 + rows.count() // TREE_ROWS
    # the hashed id keeps a vector that many rows share from filling one slab
    dealt = rows.repartitionByRange(slabs, F.col("vector")[0], F.xxhash64("vec_id"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, TREE_ROWS):
            tree = Tree(np.array(block["vec_id"]), np.array(block["label"]), _matrix(block["vector"]))
            yield pa.RecordBatch.from_pydict({"tree": [pickle.dumps(tree)]})

    trees = checkpointed(dealt.mapInArrow(packed, "tree binary"))
    return trees.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slabs)).alias("slot"), "tree")


def best_rows(trees: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, rank, id, score): the first `most` rows for each window of scores of each anchor.

    anchors: vec_id, label, vector, and arrays low and high with the ends of its windows.
    Rows have the anchor's label (and another id) or, without `same_label`, any other label.
    Each block of anchors goes to every slot once; a task holds one tree and one block at a time.
    """

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_ROWS):
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, block in zip(batch.column("tree"), batch.column("block")):
                tree, a = pickle.loads(packed.as_py()), pickle.loads(block.as_py())
                own, label, widest = np.array(a["vec_id"]), np.array(a["label"]), max(map(len, a["low"]))

                def allowed(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
                    same = label[:, None] == labels
                    return same & (own[:, None] != ids) if same_label else ~same

                # an anchor with fewer windows gets empty ones at the end
                low, high = (np.array([row + [fill] * (widest - len(row)) for row in a[name]], float) for name, fill in (("low", np.inf), ("high", -np.inf)))
                window, score, ids = search(tree, _matrix(a["vector"]), allowed, low, high, most)
                yield pa.RecordBatch.from_arrays([pa.array(own[window // widest], pa.int64()), pa.array(window % widest, pa.int32()), pa.array(ids, pa.int64()), pa.array(score.astype(np.int64))],
                                                 ["anchor_id", "window", "id", "score"])

    slots = trees.agg(F.coalesce(F.max("slot"), F.lit(0)).alias("last")).first().last
    blocks = anchors.coalesce(1 + anchors.count() // (4 * BLOCK_ROWS)).mapInArrow(blocked, "block binary").select("block", F.explode(F.sequence(F.lit(0), F.lit(slots))).alias("slot"))
    found = trees.join(blocks, "slot").select("tree", "block").mapInArrow(searched, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("anchor_id", "window", "rank", "id", "score")


def mine_negatives(vectors: DataFrame, anchors_one_in: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, greatest: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors' best positives.

    vectors: vec_id, label, embedding.  Scores are inner products of `integer_vectors`; greater ones
    come first, ties by smaller vec_id.  Anchors are the rows whose id is divisible by `anchors_one_in`, their positives
    the first other rows of their label.  Negatives have another label and a score from `least` to
    `greatest` percent of the positive's.
    """
    rows = checkpointed(integer_vectors(vectors))
    trees = pack_trees(rows)
    anchors = rows.where(F.col("vec_id") % anchors_one_in == 0)
    everything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    found = checkpointed(best_rows(trees, everything, positives, True).select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("p"))
    part = lambda percent, end: F.transform("p", lambda p: end(p["positive_score"] * percent / 100.0).cast("double"))
    bounded = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", part(least, F.ceil).alias("low"), part(greatest, F.floor).alias("high"))
    chosen = best_rows(trees, bounded, negatives, False)
    return chosen.join(found, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
