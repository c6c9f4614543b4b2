import hashlib
import os

import pytest
from tokenizers import Tokenizer

from skyfence.llm import bpe
from skyfence.llm.lexicon import Lexicon, compile_lexicon

TEXTS = ["", "  ", None, "\x1ca b\x1d!\x1e!", "ΑΣ ΣΑΣ", "İstanbul ǅ ß ﬁ", "it's I'LL <|endoftext|>x<|startoftext|>", "é \u0085a b c​d﻿",
         "123 ①½٣", "😀👩‍👩‍👧 !!!???", "a\x00b\x7f", "한국어 คำ हिन्दी", "antidisestablishmentarianism " * 3, "aaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000]


@pytest.fixture(scope="module")
def reference():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_same_ids_and_text_as_the_tokenizers_library(reference, documents):
    rows = {r.doc_id: r for r in bpe.encode_documents(documents(enumerate(TEXTS)), bpe.default_vocabulary()).collect()}
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.default_vocabulary()))
    for k, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[k].ids == ids and rows[k].n_tokens == len(ids)
        assert encoder.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_tables_of_ids_are_decoded(reference, spark, documents):
    path, ids = bpe.default_vocabulary(), [reference.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    tokens = spark.createDataFrame([*enumerate(ids), (99, None)], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in bpe.decode_documents(tokens, path).collect()}
    assert texts == {**{k: reference.decode(i, skip_special_tokens=False) for k, i in enumerate(ids)}, 99: None}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in bpe.token_digests(documents(enumerate(TEXTS)), path).collect():
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids[r.doc_id]), sha(" ".join(map(str, ids[r.doc_id]))), sha(texts[r.doc_id]))


def test_lexicon_round_trip(tmp_path):
    words = {w: [len(w), k] for k, w in enumerate(["", "a", "ab", "abs", "tabs", "tab", "é", "ébs"])}
    (tmp_path / "words").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert {w: lexicon.get(w) for w in words} == words
    assert [lexicon.get(w) for w in ("b", "t", "absx", "è")] == [None] * 4


def test_empty_lexicon_and_table(reference, documents):
    assert bpe.encode_documents(documents([]), bpe.default_vocabulary()).count() == 0
