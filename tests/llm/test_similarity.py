"""Groups and link counts equal a brute-force comparison of all pairs."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from centrum.llm import similarity
from centrum.llm.components import connected_components

VOCABULARY = [a + b + c for a in "klmnprst" for b in "aeo" for c in ("", "é", "r")]


def ngrams(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(docs):
    sets = [ngrams(t) for _, t in docs]
    links, group = [0] * len(docs), list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(docs):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, least[root(i)], links[i]) for i, (key, _) in enumerate(docs))


def made_up_docs():
    rng = random.Random(4)
    docs = []
    for _ in range(60):
        base = rng.choices(VOCABULARY, k=rng.randrange(20, 120))
        for _ in range(rng.choice([1, 1, 2, 4, 12])):
            text = list(base)
            for _ in range(rng.randrange(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(VOCABULARY)
            docs.append(", ".join(text) if rng.random() < 0.5 else " ".join(text).upper())
    docs += [None, "", "!?", "one two", "One, two", "la " * 30_000, "la la la la la la"]
    rng.shuffle(docs)
    return [(i + 5, t) for i, t in enumerate(docs)] + [(9, docs[4]), (9, docs[4])]


@pytest.mark.parametrize("tile", [512, 3])  # whole buckets, and buckets cut into tiles
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(similarity, "TILE", tile)
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "doc_id long, text string, key int, node string")
    found = similarity.similar(table).collect()
    assert sorted(map(tuple, found)) == brute(docs)


def test_empty_table_and_null_keys(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, None)],
                                  "doc_id long, text string")
    assert similarity.similar(table.limit(0)).collect() == []
    rows = sorted(similarity.similar(table).collect(), key=str)
    assert [tuple(r) for r in rows] == [(3, 3, 1), (None, 3, 1), (None, None, 0)]


def test_banding_reaches_the_recall():
    for wanted, recall in ((0.8, 0.999), (0.9, 0.95), (0.5, 0.9)):
        plan = similarity.banding(wanted, recall)
        assert plan.recall(wanted) >= recall
        assert plan.recall(wanted / 3) < 0.5


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame(pairs + [(7, 7), (200, 201), (201, 200)], "a long, b long")
    rows = connected_components(links).groupBy("component").agg(F.count("*"), F.max("node"))
    assert sorted(map(tuple, rows.collect())) == [(0, 41, 40), (100, 40, 139), (200, 2, 201)]
    assert connected_components(links.limit(0)).collect() == []
