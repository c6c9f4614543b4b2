import random
import string

from skyfence.llm import secrets

# All keys and passwords here are made up for the tests.
HEX = "0123456789abcdef0123456789abcdef"


def found(documents, text, model=None):
    docs = documents([(1, text)])
    row = secrets.find_secrets(docs, model or [0.0] * len(secrets.ALPHABET) ** 2, "score_").first()
    return [(s.kind, s.start, s.end) for s in row.score_["all"]]


def test_known_formats_and_positions(documents):
    assert found(documents, "é😀 Api_Key: 'abcdef'") == [("assign", 3, 19)]
    assert found(documents, "secret: token = abcdefgh") == []  # the first match takes 'token' as its value, which is too short
    assert found(documents, f"x{HEX} AKIA{'A1' * 8} AKIA1") == [("hex", 1, 33), ("access", 34, 54)]
    assert found(documents, f"token={HEX}") == [("assign", 0, 38), ("hex", 6, 38)]
    assert found(documents, None) == found(documents, "") == []


def test_random_strings_are_told_from_identifiers(spark, documents):
    rng = random.Random(1)
    chance = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    words = "compute average window length forest garden value reader writer table index stream buffer".split()
    samples = [*((chance(30), True) for _ in range(300)), *(("_".join(rng.choices(words, k=3)), False) for _ in range(300)), (None, True), ("abc", None)]
    model = secrets.train_markov(spark.createDataFrame(samples, "value string, random boolean"))
    strange = chance(32)
    assert found(documents, f"see {strange} there", model) == [("random", 4, 36)]
    assert found(documents, "see reader_buffer_average_length_index there", model) == []


def test_redaction_keeps_other_text_and_columns(spark):
    docs = spark.createDataFrame([(1, f"a token={HEX} b", 99), (2, "plain", 5), (3, None, 7)], "doc_id long, text string, n_chars long")
    rows = [tuple(r) for r in secrets.redact_secrets(docs, secrets.train_markov(spark.createDataFrame([], "value string, random boolean"))).orderBy("doc_id").collect()]
    assert rows == [(1, "a <redacted> b", 14), (2, "plain", 5), (3, None, 7)]
