import re

import pytest

import corpus_pipeline
from skyfence.llm import decontamination as d


def brute(text, items, window):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, other in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), other or ""))
        for k in range(max(1, len(w) - window + 1)) if w else []:
            part = w[k:k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**9, 150])
def test_hits_are_those_of_every_window(spark, documents, prose, block_chars):
    items = [(1, prose(20, 1)), (2, prose(9, 2)), (3, prose(2, 3)), (3, prose(12, 4)), (None, prose(6, 5)), (6, None), (7, "?!"), (8, prose(20, 1)[30:])]
    texts = [prose(200, 10), prose(30, 11) + ", " + prose(20, 1).upper(), prose(9, 2), None, "", "Ünïcode " + prose(12, 4)]
    marked = d.mark_overlap(documents(enumerate(texts)), spark.createDataFrame(items, "item_id long, text string"), "score_", 5, block_chars)
    for row in marked.select("doc_id", "score_", d.hit_words(marked.score_).alias("hits")).collect():
        assert (row.score_.n_words, row.hits, row.score_["items"]) == brute(texts[row.doc_id], items, 5)


def test_contaminated_rows_go_and_passages_can_be_cut(spark, documents, prose):
    item = " ".join(f"item{k}" for k in range(15))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(1, f"Before, {item}! After."), (2, prose(50, 1)), (3, f"{prose(500, 2)} {item}"), (4, None)])
    assert {r.doc_id for r in d.drop_contaminated(docs, items).collect()} == {2, 3, 4}
    cut = {r.doc_id: r.text for r in d.cut_passages(docs, items).collect()}
    assert cut[1] == "Before, ! After." and item in cut[3] and cut[4] is None


def test_long_passages_leave_the_documents_that_stay(spark, documents, prose, tmp_path):
    long, short = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("long", 59), ("short", 20)))
    spark.createDataFrame([(1, long), (2, short)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rest = prose(2000, 1)
    docs = documents([(1, f"{rest} {long}. And {short}"), (2, f"Before {long}"), (3, None)])
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()}
    assert kept == {1: f"{rest} . And {short}", 3: None}


def test_no_items(spark, documents):
    assert d.drop_contaminated(documents([(1, "a b")]), spark.createDataFrame([], "item_id long, text string")).count() == 1
