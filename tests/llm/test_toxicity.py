from skyfence.llm import toxicity


def test_learns_marked_words_and_keeps_clean_rows(spark, documents, prose):
    # "grumbok" is a made-up insult
    rows = [(i, prose(40, i) + (" grumboks " if i % 4 == 0 else " ") + prose(10, i + 1000)) for i in range(200)]
    docs = documents([*rows, (None, "alpha"), (900, None), (901, "")])
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(120)), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901] < 0.7
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 153


def test_without_labels_nothing_is_toxic(spark, documents):
    model = toxicity.train_toxicity(documents([(1, "alpha")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents([(1, "alpha"), (2, None)]), model).where("score > 0.01").count() == 0


def test_long_texts_are_read_across_blocks(monkeypatch):
    import numpy as np

    from skyfence.llm import charcodes
    text = "alpha beta gamma " * 50
    grams = lambda size: sorted(int(h) for codes, _ in charcodes.letter_blocks([text], 3, size) for hashes, _ in charcodes.gram_hashes(codes, (4,)) for h in np.unique(hashes))
    assert set(grams(64)) == set(grams(1 << 20))
