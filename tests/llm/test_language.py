from pyspark.sql import functions as F

from skyfence.llm import language


def test_held_out_texts_and_texts_without_letters(spark, prose):
    own = {"aa": "alpha beta gamma delta river stone", "bb": "olmu vekti surra pinto kleft brona"}  # two made-up languages
    import random
    rows = [(k, " ".join(random.Random(k).choices(own[l].split(), k=30)), l) for k in range(60) for l in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !?", None), (None, "olmu", "bb"), (92, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.detect_languages(docs, language.train_languages(docs.where("doc_id < 40"))).collect()}
    assert all(found[k][0] == lang for k, _, lang in rows) and found[None][0] == "bb"
    assert [found[k] for k in (90, 91, 92)] == [("und", 0.0)] * 3
    assert all(0 <= s <= 1 for _, s in found.values())


def test_few_rows_of_a_large_language_are_ranked(spark):
    known = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20, "aa").otherwise("bb").alias("lang"))
    first = {r.doc_id for r in known.where("lang = 'bb'").orderBy(F.xxhash64("doc_id"), "doc_id").limit(50).collect()}
    found = language.first_parts(known, 50).collect()
    large = {r.doc_id for r in found if r.lang == "bb"}
    assert first <= large and len(large) < 150 and len(found) - len(large) == 20


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "alpha", None)], "doc_id long, text string, lang string")
    assert language.detect_languages(docs, language.train_languages(docs)).first().lang_pred == "und"


def test_more_languages_than_bits_in_a_number(spark):
    made_up = {f"x{k:02}": " ".join(chr(0x4E00 + 40 * k + i) * 3 for i in range(30)) for k in range(70)}
    docs = spark.createDataFrame([(k, text, lang) for k, (lang, text) in enumerate(made_up.items())], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    assert len(model.languages) == 70
    assert all(r.lang_pred == f"x{r.doc_id:02}" for r in language.detect_languages(docs, model).collect())


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train_languages(none)
    assert language.detect_languages(none, model).count() == 0 and model.predict(["words", None])[0] == ["und", "und"]
