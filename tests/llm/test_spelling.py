import random

from skyfence.llm import spelling


def one_edit(a, b):
    """True if one inserted, deleted or replaced character turns `a` into `b`."""
    if len(a) < len(b):
        a, b = b, a
    cut = {a[:k] + a[k + 1:] for k in range(len(a))}
    if len(a) > len(b):
        return len(a) == len(b) + 1 and b in cut
    return sum(x != y for x, y in zip(a, b)) == 1


def brute(counts, times=10):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for word in out:
        while out[out[word][1]][0]:
            out[word][1] = out[out[word][1]][0]
    return {w: tuple(v) for w, v in out.items()}


def variants(spark, counts):
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(500)}
    long = "lantern" * 9
    words |= {long, long[1:], long[:30] + "x" + long[31:], long[:-1] + "x", long + "s", "xx" + long}
    counts = {w: 10 ** rng.randint(0, 4) for w in sorted(words)}
    assert variants(spark, counts) == brute(counts)


def test_forms_lead_to_the_root(spark):
    found = variants(spark, {"harbours": 5, "harbour": 60, "harbor": 600, "meadows": 3})
    assert found["harbours"] == ("harbour", "harbor", 5, 1, 60) and found["meadows"] == (None, "meadows", 3, 0, None)


def test_words_of_odd_texts(documents):
    docs = documents([(1, "Größe,ÄRGER x×y 12"), (2, None), (3, ""), (None, "Größe"), (None, "Größe")])
    words = [r.word for r in spelling.words_of(docs).collect()]
    assert sorted(words) == sorted(["größe", "Ärger", "x×y", "größe", "größe"])
    assert [tuple(r) for r in spelling.count_words(spelling.words_of(docs), 5).collect()] == [("größe", 3)]


def test_empty_table(documents):
    assert spelling.group_variants(spelling.count_words(spelling.words_of(documents([])))).count() == 0
