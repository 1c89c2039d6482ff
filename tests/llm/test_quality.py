"""Held-out accuracy on made-up good and bad texts, and the results for odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from centrum.llm import quality


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randrange(1, 9))) for _ in range(900)]

    def text(good):
        words = rng.choices(vocabulary, k=rng.randrange(40, 200))
        return " ".join(words) + "." if good else " | ".join(w.upper() for w in words)

    rows = [(i, text(i % 2), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    stats = quality.with_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = quality.fit(stats.filter("doc_id % 5 > 0"), F.col("label"))
    scored = quality.score(stats.filter("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == bool(r.label) for r in scored]) > 0.95


def test_scores_equal_the_plain_gaussian_densities():
    rng = np.random.default_rng(0)
    mean, root = rng.normal(size=(2, 3)), np.linalg.cholesky(np.array([np.eye(3), 2 * np.eye(3)]))
    model = quality.Discriminant(mean, np.linalg.inv(root), np.array([0.0, -1.5 * np.log(2)]))
    x = rng.normal(size=(5, 3))
    apart = (((x - mean[0]) ** 2).sum(1) - ((x - mean[1]) ** 2).sum(1) / 2) / 2 - 1.5 * np.log(2)
    assert ((model.score(x) > 0.5) == (apart > 0)).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n  "), (4, "word " * 60_000),
                                  (None, "a b"), (None, "a b")], "doc_id int, text string")
    stats = quality.with_statistics(docs)
    assert quality.fit(stats, F.lit(None)) is None
    assert [r.quality_score for r in quality.score(stats, None).collect()] == [0.5] * 6
    model = quality.fit(stats, F.when(F.col("doc_id") > 2, 1).otherwise(0))
    assert all(0 <= r.quality_score <= 1 for r in quality.score(stats, model).collect())
    assert quality.score(quality.with_statistics(docs.limit(0)), model).collect() == []
