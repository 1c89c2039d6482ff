"""Comparisons of saved models equal plain recounts over all points."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from centrum.plans import comparisons
from centrum.plans.evaluation import final_model_table
from centrum.sources.tables import read_table


def nearest(vector, centres):
    """The id of the nearest centre at a finite distance, the lowest on ties, or None."""
    if vector is None or any(v is None for v in vector):
        return None
    found = []
    for i, c in centres:
        if len(c) == len(vector):
            distance = math.sqrt(sum((a - b) * (a - b) for a, b in zip(vector, c, strict=True)))
            if math.isfinite(distance):
                found.append((distance, i))
    return min(found)[1] if found else None


def mean_silhouette(groups):
    """By the definition: mean squared distances between all pairs of points."""
    def apart(x, others):
        return sum(sum((a - b) ** 2 for a, b in zip(x, y, strict=True)) for y in others)

    scores = []
    for i, members in groups.items():
        for x in members:
            b = min(apart(x, other) / len(other) for j, other in groups.items() if j != i)
            a = apart(x, members) / (len(members) - 1) if len(members) > 1 else None
            scores.append(0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return sum(scores) / len(scores)


@pytest.fixture(scope="module")
def labelled(spark, small):
    """Per finished model: its row, and each stored point's vector and label."""
    points = defaultdict(dict)
    for r in read_table(spark, small, "point_vectors").collect():
        points[r.dataset][r.point_id] = r.features
    return {m.model_id: (m, {p: (v, nearest(v, m.centres)) for p, v in points[m.dataset].items()})
            for m in final_model_table(spark, small).collect()}


def test_silhouettes_of_odd_clusters(spark):
    rng = random.Random(1)
    rows = [(1, c, [1e6 + c * 3 + rng.random(), rng.random()]) for c in (1, 2, 5) for _ in range(12)]
    rows += [(1, 7, [1e6, 9.0]), (2, 1, [1.0, 1.0]), (2, 1, [2.0, 1.0]), (3, 1, [0.0]), (3, 1, [0.0]), (3, 2, [4.0])]
    got = {r.model_id: r for r in comparisons.silhouettes(
        spark.createDataFrame(rows, "model_id long, cluster_id int, features array<double>")).collect()}
    groups = defaultdict(lambda: defaultdict(list))
    for m, c, v in rows:
        groups[m][c].append(v)
    assert got[1].silhouette == pytest.approx(mean_silhouette(groups[1]), abs=1e-6)
    assert got[3].silhouette == pytest.approx(2 / 3)
    assert (got[2].clusters, got[2].points, got[2].silhouette) == (1, 2, None)


def test_silhouettes_of_saved_models(spark, small, labelled):
    rows = comparisons.silhouette_sample(spark, small).collect()
    assert {r.model_id for r in rows} == set(labelled)
    for r in rows:
        model, points = labelled[r.model_id]
        groups = defaultdict(list)
        for vector, label in points.values():
            if label is not None:
                groups[label].append(vector)
        assert (r.dataset, r.k, r.clusters) == (model.dataset, model.k, len(groups))
        assert r.points == sum(map(len, groups.values()))
        expected = mean_silhouette(groups) if len(groups) > 1 else None
        assert r.silhouette == (expected if expected is None else pytest.approx(expected, abs=1e-9))


def adjusted_rand(pairs):
    """From the definition, by looking at every two points."""
    together = Counter((a[0] == b[0], a[1] == b[1]) for a, b in combinations(pairs, 2))
    one, two = (together[True, True] + together[k] for k in ((True, False), (False, True)))
    every = together.total()
    room = (one + two) / 2 - one * two / every if every else 0
    return (together[True, True] - one * two / every) / room if room else None


def test_agreement_of_saved_models(spark, small, labelled):
    rows = {(r.model_a, r.model_b): r for r in comparisons.model_label_agreement(spark, small).collect()}
    expected = {(a, b) for a in labelled for b in labelled
                if a < b and labelled[a][0].dataset == labelled[b][0].dataset}
    assert set(rows) == expected
    for (a, b), row in rows.items():
        one, two = labelled[a][1], labelled[b][1]
        pairs = [(one[p][1], two[p][1]) for p in one if one[p][1] is not None and two[p][1] is not None]
        value = adjusted_rand(pairs)
        assert row.points == len(pairs)
        assert row.adjusted_rand == (value if value is None else pytest.approx(value, abs=1e-9))


def test_agreement_does_not_depend_on_cluster_numbers(spark):
    rows = [(1, 1, 4, 5), (1, 2, 3, 6), (2, 1, 1, 1), (3, 1, 1, 9)]
    got = {r.k: r.adjusted_rand for r in comparisons.agreement(
        spark.createDataFrame(rows, "k int, label_a int, label_b int, n long"), ["k"]).collect()}
    assert got == {1: 1.0, 2: None, 3: None}


def test_shift_of_streamed_points(spark, small, labelled):
    first = {}
    for e in read_table(spark, small, "point_stream").collect():
        if e.event_id not in first or e.arrival_time < first[e.event_id].arrival_time:
            first[e.event_id] = e
    streamed = defaultdict(list)
    for e in first.values():
        if e.model_id in labelled:
            streamed[e.model_id, nearest(e.features, labelled[e.model_id][0].centres)].append(e.features)
    rows = comparisons.model_to_data_shift(spark, small).collect()
    assert len(rows) == sum(len(m.centres) for m, _ in labelled.values())
    for r in rows:
        old = [v for v, label in labelled[r.model_id][1].values() if label == r.cluster_id]
        new = streamed[r.model_id, r.cluster_id]
        assert (r.stored_points, r.streamed_points) == (len(old), len(new))
        if old and new:
            means = [[math.fsum(x) / len(v) for x in zip(*v, strict=True)] for v in (old, new)]
            assert r.shift == pytest.approx(math.dist(*means), rel=1e-9, abs=1e-9)
        else:
            assert r.shift is None


def test_merge_trees_of_saved_models(spark, small, labelled):
    """Every union is the one that raises the error least, measured on the points."""
    def error(points):
        return float(((points - points.mean(0)) ** 2).sum())

    trees = defaultdict(list)
    for r in comparisons.cluster_merge_tree(spark, small).collect():
        trees[r.model_id].append(r)
    checked = 0
    for model, points in labelled.values():
        groups = defaultdict(list)
        for vector, label in points.values():
            if label is not None:
                groups[label].append(vector)
        tree = sorted(trees[model.model_id], key=lambda r: -r.clusters_left)
        assert [r.clusters_left for r in tree] == list(range(len(groups) - 1, 0, -1))
        groups = {i: np.array(v, float) for i, v in groups.items()}
        for r in tree:
            added = {(a, b): error(np.vstack([groups[a], groups[b]])) - error(groups[a]) - error(groups[b])
                     for a, b in combinations(sorted(groups), 2)}
            assert added[r.kept_id, r.merged_id] == pytest.approx(min(added.values()), rel=1e-6, abs=1e-6)
            groups[r.kept_id] = np.vstack([groups[r.kept_id], groups.pop(r.merged_id)])
            assert r.points == len(groups[r.kept_id])
            assert r.sse == pytest.approx(sum(map(error, groups.values())), rel=1e-9, abs=1e-6)
            checked += 1
    assert checked


def test_equal_unions_go_to_the_lowest_ids():
    clusters = pd.DataFrame({"cluster_id": [7, 2, 4, 9], "num_points": [1, 1, 1, 1],
                             "center": [[3.0], [0.0], [1.0], [2.0]], "spread": [0.0] * 4})
    rows = comparisons.merge_order(5, clusters)
    assert rows[["clusters_left", "kept_id", "merged_id"]].values.tolist() == [[3, 2, 4], [2, 7, 9], [1, 2, 7]]
