import math

import numpy as np
import pytest

from skyfence.llm import negatives


def brute(rows, one_in, positives=5, wanted=3):
    """All pairs in plain Python."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in rows.items():
        if a % one_in:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, positive, k, i, -p, s) for k, (i, s) in enumerate(fits[:wanted], 1)]
    return sorted(out)


def mined(spark, rows, one_in=50):
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, label int, embedding array<float>, score double")
    return sorted(map(tuple, negatives.mine_negatives(table, one_in).collect()))


@pytest.fixture
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    return [(k, int(rng.integers(0, 4)), [float(np.float32(x)) for x in centres[k % 6] + rng.normal(size=8) / 3]) for k in range(900)]


def test_walk_of_a_deep_tree(monkeypatch, vectors):
    monkeypatch.setattr(negatives, "LEAF", 20)
    monkeypatch.setattr(negatives, "FANOUT", 3)
    ids, labels, v = np.arange(900), np.array([r[1] for r in vectors]), np.floor(np.array([r[2] for r in vectors]) * 256)
    anchors, low, high = v[:40], np.tile([-1e9, 0.0], (40, 1)), np.tile([1e9, 50_000.0], (40, 1))
    window, score, found = negatives.search(negatives.Tree(ids, labels, v), anchors, lambda i, x: np.ones((40, len(i)), bool), low, high, 4)
    expected = []
    for a in range(40):
        for w in range(2):
            ranked = sorted((-s, i) for i, s in enumerate(anchors[a] @ v.T) if low[a, w] <= s <= high[a, w])
            expected += [(2 * a + w, -s, i) for s, i in ranked[:4]]
    assert list(zip(window, score, found)) == expected


def test_equals_all_pairs(spark, vectors):
    found = mined(spark, vectors)
    assert len(found) > 50 and found == brute(vectors, 50)


def test_ties_copies_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(k, k % 2, [1.0, 0.5]) for k in range(30)] + [(k, k % 2, [0.7, 0.25]) for k in range(30, 60)]
    rows += [(100, None, [1.0, 1.0]), (150, 1, None), (200, 1, []), (250, 1, [nan, 1.0]), (300, 0, [inf, 1.0]), (350, 1, [None, 1.0]), (None, 1, [1.0, 1.0]),
             (61, 1, [0.75]), (62, 0, [1.0, 0.5, 9.0])]
    expected = brute(rows, 10)
    assert expected and mined(spark, rows + rows[:40], 10) == expected


def test_few_or_no_rows(spark):
    assert mined(spark, []) == [] and mined(spark, [(0, 1, [1.0])]) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.9])]) == [(0, 1, 1, 2, 65536, 58880)]
