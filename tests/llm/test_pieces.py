"""Encoding into pieces equals the sentencepiece library's on mixed and odd texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from centrum.llm import pieces, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.read(PATH)


def sample_texts(vocabulary):
    rng = random.Random(5)
    alphabet = list("aaaabcdeth nio  \n\t'sré1234#!|ßñ中文😀  \x1c\x85_-▁²\0")
    names = list(vocabulary.ids)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 90))) for _ in range(600)]
    texts += ["".join(rng.choice(names) for _ in range(rng.randrange(0, 12))).replace("▁", " ")
              for _ in range(600)]
    return texts + [None, "", " ", "   ", "a" * 5_000, "ab" * 3_000, "word " * 20_000, "</s><unk> <0x41>"]


def test_same_ids_and_decoded_text(spark, library, vocabulary):
    texts = sample_texts(vocabulary)
    # The clashing names are extra columns that the operator must not mistake for its own.
    docs = spark.createDataFrame([(i % 300, i, t, "k") for i, t in enumerate(texts)],
                                 "n_tokens int, doc_id int, text string, key string")
    rows = {r.doc_id: r for r in pieces.encode(docs, PATH).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected, text[:100]
        assert rows[i].n_tokens == len(expected)
        assert rows[i].decoded == library.decode(expected)


def test_any_ids_decode_as_in_the_library(library, vocabulary):
    rng, decoder = random.Random(6), pieces.Decoder(vocabulary)
    for _ in range(3000):  # many bytes that form no characters, begins and ends anywhere
        ids = [rng.randrange(32_000 if rng.random() < 0.4 else 259) for _ in range(rng.randrange(9))]
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_forgetting_words_changes_nothing(monkeypatch, vocabulary):
    texts = [t or "" for t in sample_texts(vocabulary)[:300]]
    plain = pieces.Encoder(vocabulary)
    expected = [plain.encode(t) for t in texts]
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    forgetful = pieces.Encoder(vocabulary)
    assert [forgetful.encode(t) for t in texts] == expected


def test_words_are_cut_only_where_no_piece_reaches():
    assert pieces.word_finder(["▁a", "b1", "▁▁", ".."])("▁ab1..▁▁x") == ["▁ab1", "..", "▁▁x"]
    assert pieces.word_finder(["▁ab", "b.c"])("▁ab.c▁d") == ["▁ab.c", "▁d"]
    assert pieces.word_finder(["a▁b"])("a▁b\nc") == ["a▁b\nc"]


def test_other_models_are_refused(tmp_path):
    path = tmp_path / "empty.model"
    path.write_bytes(b"")
    with pytest.raises(ValueError, match="no|not"):
        pieces.Vocabulary.read(str(path))


def test_empty_table(spark):
    assert pieces.encode(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


def test_digests_of_the_documents_table(spark, small, library):
    import hashlib

    rows = {r.doc_id: r for r in queries.piece_digests(spark, small).collect()}
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        decoded = library.decode(ids).encode()
        assert rows[doc_id][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                    hashlib.sha256(decoded).hexdigest())
