"""Encoding equals the tokenizers library's on mixed and odd texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from centrum.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def sample_texts():
    rng = random.Random(5)
    alphabet = list("aaaabcdeth nio  \n\t'sré1234#!|ßñ中文😀  \x1c\x85_-")
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 90))) for _ in range(600)]
    return texts + [
        None, "", " ", "aaaaaaaaaaaaaaaaaaa", "the the  the", "it's we'll I'd 'S",
        "one<|endoftext|>two <|endoftext|><|endoftext|>", "\0special<|endoftext|>\0special",
        "<|endoftext|>\0special", "word " * 20_000, "x" * 5_000, "É́ \r\n\r\n  end  "]


def test_same_ids_and_decoded_text(spark, library):
    texts = sample_texts()
    # The clashing names are extra columns that the operator must not mistake for its own.
    docs = spark.createDataFrame([(i % 300, i, t, "k") for i, t in enumerate(texts)],
                                 "n_tokens int, doc_id int, text string, key string")
    rows = {r.doc_id: r for r in bpe.encode(docs, PATH).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == expected, text[:100]
        assert rows[i].n_tokens == len(expected)
        assert rows[i].decoded == library.decode(expected, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs, PATH).collect() == []
