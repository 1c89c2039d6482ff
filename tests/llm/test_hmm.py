"""Counts equal plain ones; likelihoods equal a sum over all state paths."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.llm import blocks, hmm


@pytest.fixture()
def small_model(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 2)
    monkeypatch.setattr(hmm, "CLASSES", 3)
    return hmm.StateModel(np.array([0.7, 0.3]), np.array([[0.9, 0.1], [0.4, 0.6]]),
                          np.array([[0.5, 0.1], [0.3, 0.3], [0.2, 0.6]]))


def path_sum(model, classes):
    total = 0
    for path in itertools.product(range(2), repeat=len(classes)):
        p = model.start[path[0]]
        for i, (s, c) in enumerate(zip(path, classes, strict=True)):
            p *= model.emit[c, s] * (model.step[path[i - 1], s] if i else 1)
        total += p
    return math.log10(total)


def test_likelihood_is_exact(small_model):
    rng = np.random.default_rng(0)
    sizes = [1, 5, 9, 3]
    classes = rng.integers(0, 3, sum(sizes))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = small_model.log10(classes, bounds)
    for i, value in enumerate(found):
        assert value == pytest.approx(path_sum(small_model, classes[bounds[i]:bounds[i + 1]]))


def test_each_pass_makes_the_texts_likelier(small_model):
    rng = np.random.default_rng(1)
    classes = np.concatenate([rng.choice(3, 30, p=p) for p in [(.8, .1, .1), (.1, .1, .8)] * 20])
    bounds = np.arange(0, len(classes) + 1, 60)
    model, before = small_model, -np.inf
    for _ in range(5):
        now = model.log10(classes, bounds).sum()
        assert now > before
        counts = model.expected_counts(classes, bounds)
        assert hmm._split(counts)[2].sum() == pytest.approx(len(classes))
        model, before = hmm.StateModel.from_counts(counts), now


@pytest.mark.parametrize("block", [blocks.BLOCK_BYTES, 2_000])
def test_counts_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    rng = random.Random(8)
    kinds = [["ka", "Lo", "mié", "tur"], ["that", "Of", "the", "was,"]]
    texts = [" ".join(rng.choices(kinds[i % 2], k=rng.randrange(1, 90))) for i in range(200)]
    texts += [None, "", " \t\n", "new words", "a\x0bb\x85c", "la " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "ka", "x"), (3, "ka", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learn string")
    found = hmm.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    assert len(found) == len(rows)

    def split(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]

    counts = Counter(w for i, t, _ in rows if i is not None and i % 10 for w in split(t))
    total = sum(counts.values())
    below = math.log10(total + 0.1 * (len(counts) + 1))
    by_id = {r.doc_id: r for r in found if r.doc_id not in (None, 3)}
    for i, text, _ in rows:
        if i in by_id:
            words = split(text)
            row = by_id[i]
            assert (row.n_tokens, row.train_tokens) == (len(words), total)
            assert row.n_known == sum(counts[w] > 0 for w in words)
            assert row.base_score == pytest.approx(
                sum(math.log10(counts[w] + 0.1) - below for w in words))
            assert row.score < 0
    held_out = [by_id[i] for i in range(0, 200, 10)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_states_learn_from_every_text(spark):
    """The model equals one fitted to all texts in one place, so none was left out."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["ka", "lo", "mi", "that", "was"], k=i % 7)) for i in range(9_000)]
    found = hmm.train_states(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    data = "".join(texts).encode()
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    _, classes, bounds = hmm.tokens(np.frombuffer(data, np.uint8), offsets, hmm.Hasher())
    model = hmm.StateModel.initial()
    for _ in range(hmm.PASSES):
        model = hmm.StateModel.from_counts(model.expected_counts(classes, bounds))
    assert np.allclose(found.emit, model.emit) and np.allclose(found.step, model.step)


def test_empty_and_untrained(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert hmm.score_texts(docs.limit(0), F.lit(True)).collect() == []
    row = hmm.score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and row.score < 0
