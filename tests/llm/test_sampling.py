import hashlib
from collections import Counter

import numpy as np

from skyfence.llm import sampling


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_samples_follow_the_weighted_jaccard_similarity():
    errors = []
    for k in range(60):
        rng = np.random.default_rng(k)
        words = [f"w{k}_{x}" for x in rng.zipf(1.4, 400) % 500]
        cut = int(rng.integers(50, 390))
        a, b = " ".join(words), " ".join(words[:cut] + [f"v{k}_{x}" for x in range(400 - cut)])
        errors.append(sampling.likeness(sampling.signature(a), sampling.signature(b)) - jaccard(a, b))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_edits_take_the_next_document(spark, monkeypatch, prose):
    monkeypatch.setattr(sampling, "RANGE_ROWS", 3)
    texts = {k * 7: prose(5 + k, k) + "é😀" for k in range(20)} | {200: None, 201: "", 202: "x"}
    docs = spark.createDataFrame([(k, t, "f") for k, t in texts.items()], "doc_id long, text string, range string").repartition(5)
    rows = {r.doc_id: r for r in sampling.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for k, following in zip(ids, ids[1:] + ids[:1]):
        own, new = texts[k] or "", texts[following] or ""
        edited = own[:len(own) - len(own) // 2] + new[:len(own) // 2]
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[following].fingerprint == sampling.signature(new).astype(">u2").tobytes().hex()


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)], "doc_id long, text string")
    assert sampling.compare_with_edits(docs).count() == 5
    assert sampling.compare_with_edits(docs.limit(1)).first().near_next == 1.0
    assert sampling.compare_with_edits(docs.limit(0)).count() == 0
