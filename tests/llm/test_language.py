"""Held-out accuracy on made-up languages, and the results for odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from centrum.llm import language

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch en ung ich ver", "cc": "eau oi ux que é",
             "dd": "ción ado ñ os ll", "ee": "ska ny vi jo øk", "ff": "zz wy prz cz ow"}


def sentence(rng, name, words):
    parts = SYLLABLES[name].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, n, 12), n) for i, n in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.train(docs.filter("doc_id div 6 % 3 > 0"), F.col("text"), F.col("lang"))
    test = language.identify(docs.filter("doc_id div 6 % 3 = 0"), model)
    right = test.filter("lang_pred = lang").count()
    assert right >= 0.98 * test.count()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "ka lo mi ka tu", "aa", 0.5), (2, "schen ung ver", "bb", 0.5), (3, None, "aa", 0.5),
         (4, "", "aa", 0.5), (5, "123 !?", None, 0.5), (6, "ka " * 50_000, None, 0.5),
         (None, "ka lo mi", None, 0.5), (None, "ka lo mi", None, 0.5)],
        "doc_id int, text string, lang string, lang_score double")
    model = language.train(docs, F.col("text"), F.col("lang"))
    found = language.identify(docs, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score", "lang_ambiguous"]
    rows = found.collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 8
    assert [by_id[i].lang_pred for i in (1, 2, 3, 4, 5, 6)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_without_training_rows_or_input(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    model = language.train(docs, F.col("text"), F.lit(None).cast("string"))
    assert model is None
    assert language.identify(docs, model).first().lang_pred == "und"
    assert language.identify(docs.limit(0), model).collect() == []


def test_codewords_differ_and_use_both_sides():
    for n in (1, 2, 4, 5, 9, 40):
        code = language.codewords(n)
        assert code.shape[0] == n == len({tuple(w) for w in code})
        if n > 1:
            assert (np.abs(code.sum(0)) < n).all()
