import hashlib
import random

import pytest

from skyfence.llm import passages


def brute(rows, window):
    """Kept words by comparing every window with those of all smaller ids."""
    least = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            least[key] = min(least.get(key, float("inf")), float("inf") if i is None else i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        hit = set()
        for k in range(len(words) - window + 1):
            if least[tuple(words[k:k + window])] < (float("inf") if i is None else i):
                hit |= set(range(k, k + window))
        out.append((i, b" ".join(w for k, w in enumerate(words) if k not in hit).decode(), len(words), len(hit)))
    return sorted(out, key=str)


def test_passages_copies_and_odd_rows(spark, documents, prose):
    rng = random.Random(2)
    shared = [prose(n, 100 + n) for n in (49, 50, 51, 70, 120, 300)]
    rows = []
    for k in range(120):
        parts = [prose(rng.randint(0, 80), k)]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(shared).split()
            parts += [" ".join(words[rng.randint(0, 30):]), prose(rng.randint(0, 60), rng.random())]
        rows.append((k, "\n".join(parts)))
    rows += [(k, rows[k % 40][1]) for k in range(120, 160)]
    rows += [(k, rows[5][1].replace(" ", "  ", 9) + " tail" * k) for k in range(160, 170)]
    rows += [(170, None), (171, ""), (172, "é " * 200), (173, "é x " * 99), (174, "é " * 70), (None, rows[3][1]), (None, "only " * 60), (3, rows[3][1])]
    rng.shuffle(rows)
    found = sorted(map(tuple, passages.drop_repeats(documents(rows)).collect()), key=str)
    expected = brute(rows, 50)
    assert sum(r[3] for r in expected) > 5000 and found == expected


@pytest.mark.parametrize("window", [3, 20])
def test_short_windows(documents, window):
    rng = random.Random(window)
    rows = [(k, " ".join(rng.choices("ab", k=60))) for k in range(30)]
    found = sorted(map(tuple, passages.drop_repeats(documents(rows), window).collect()), key=str)
    assert found == brute(rows, window)


def test_empty_table(documents):
    assert passages.drop_repeats(documents([])).count() == 0


def test_repeats_in_the_documents_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, kept, n, removed in brute(rows, 50)]
    assert sorted(map(tuple, passages.document_repeats(spark, folder).collect()), key=str) == expected and any(r[2] for r in expected)
