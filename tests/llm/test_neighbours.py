"""Recall against brute force, exact distances, ties and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.llm import neighbours

ASKS = "vec_id % 10 = 0"


def brute(rows, k):
    rows = {i: np.array(v, float) for i, v in rows}
    result = {}
    for q in (i for i in rows if i % 10 == 0):
        result[q] = sorted((float(np.sqrt(((rows[q] - v) ** 2).sum())), i)
                           for i, v in rows.items() if i != q)[:k]
    return result


def collected(frame):
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.score, r.vec_id))
    return found


@pytest.mark.parametrize("part", [10_000, 40])  # whole cells, and cells cut into parts
def test_recall(spark, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART_ROWS", part)
    monkeypatch.setattr(neighbours, "LEAST_VISITED", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) * 4
    rows = [(i, (centres[i % 12] + rng.normal(size=8)).tolist()) for i in range(3000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, query int")
    found, true = collected(neighbours.nearest(table, F.expr(ASKS))), brute(rows, 10)
    assert found.keys() == true.keys()
    hits = [len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true]
    assert np.mean(hits) >= 9
    exact = dict(rows)
    for q, near in found.items():
        for score, i in near:
            assert score == pytest.approx(np.linalg.norm(np.subtract(exact[q], exact[i])), rel=1e-12)


def test_equal_vectors_and_odd_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(i, [float(i), 0.5]) for i in range(60, 75)]
    odd = [(80, None), (90, []), (100, [0.0, 0.0]), (110, [1.0, float("nan")]), (120, [float("inf"), 1.0]),
           (130, [1.0, None]), (None, [1.0, 2.0]), (140, [1.0, 2.0, 3.0]), (60, [60.0, 0.5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    assert collected(neighbours.nearest(table, F.expr(ASKS))) == brute(rows, 10)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [4.0])], "vec_id int, embedding array<float>")
    assert collected(neighbours.nearest(table, F.expr(ASKS))) == {0: [(1.0, 1), (3.0, 2)]}
    assert neighbours.nearest(table.limit(0), F.expr(ASKS)).collect() == []
    assert neighbours.nearest(table.limit(1), F.expr(ASKS)).collect() == []
