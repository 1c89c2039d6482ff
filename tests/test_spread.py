"""Spread starting centres are near the best choice, repeatable, and fitted correctly."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from centrum.operators.spread import choose_spread, spread_starts
from centrum.plans.spread_fits import fit_from_spread_centres
from centrum.sources.centroid_text import read_centroid_dir
from centrum.sources.tables import read_table


def error(points, centres):
    return ((np.array(points)[:, None] - np.array(centres)[None]) ** 2).sum(2).min(1).sum()


def test_choice_is_near_the_best():
    rng = np.random.default_rng(3)
    for seed in range(30):
        points = rng.normal(size=(12, 2)) * rng.choice([1, 50], size=(12, 1))
        weights = rng.integers(1, 9, 12).astype(float)
        for k in (1, 2, 4, 12):
            def cost(chosen):
                return (weights * ((points[:, None] - points[None, list(chosen)]) ** 2).sum(2).min(1)).sum()
            found = choose_spread(points, weights, k, seed)
            assert len(set(found.tolist())) == k
            assert cost(found) <= 2 * min(map(cost, combinations(range(12), k))) + 1e-9


def test_every_group_gets_a_centre(spark):
    """Groups of very different sizes, repeated points, an outlier, and a folder with two vectors."""
    rng = random.Random(1)
    groups = [(0, 0, 3000), (100, 0, 40), (0, 100, 40), (1e9, 1e9, 1)]
    rows = [("a", [x + rng.random(), y + rng.random()], 1 + i % 3) for x, y, n in groups for i in range(n)]
    rows += [("b", [0.0], 5), ("b", [1.0], 1)]
    ks, salts, folders = {1: 4, 2: 2, 3: 3, 4: 1}, {1: 5, 2: -6, 3: 7, 4: 8}, {1: "a", 2: "b", 3: "b", 4: "none"}

    def starts(rows, parts):
        frame = spark.createDataFrame(rows, "input_path string, features array<double>, n long")
        return spread_starts(spark, frame.repartition(parts), ks, salts, folders)

    found = starts(rows, 3)
    assert set(found) == {1, 2}
    assert {(round(x, -2), round(y, -2)) for x, y in found[1].centers} == {(x, y) for x, y, _ in groups}
    assert found[1].ids == (1, 2, 3, 4) and found[1].counts == (0,) * 4
    assert set(found[2].centers) == {(0.0,), (1.0,)}
    assert starts(rows[::-1], 5) == found
    assert starts([], 1) == {}


def test_fits_of_all_requests(spark, small, scratch):
    out = f"{scratch}/fits"
    rows = fit_from_spread_centres(spark, small, out).collect()
    models = {r.model_id: r for r in read_table(spark, small, "cluster_models").collect()}
    points = {}
    for p in {r.point_id: r for r in read_table(spark, small, "point_vectors").collect()}.values():
        v = p.features
        if v and None not in v and np.isfinite(np.square(v).sum()):
            points.setdefault(p.dataset, {}).setdefault(len(v), []).append(v)
    points = {d: max(by.items(), key=lambda x: (len(x[1]), -x[0]))[1] for d, by in points.items()}
    gens = {}
    for r in rows:
        gens.setdefault(r.model_id, {}).setdefault(r.generation, {})[r.cluster_id] = (r.num_points, r.center)
    assert gens
    for m, by in gens.items():
        own = np.array(points[models[m].dataset])
        assert sorted(by) == list(range(models[m].iterations + 1))
        assert sorted(by[0]) == list(range(1, models[m].k + 1))
        assert {tuple(c) for _, c in by[0].values()} <= set(map(tuple, own.tolist()))
        for g in range(models[m].iterations):
            ids = sorted(by[g])
            label = np.sqrt(((own[:, None] - np.array([by[g][i][1] for i in ids])) ** 2).sum(2)).argmin(1)
            for j, i in enumerate(ids):
                members = own[label == j]
                assert (i in by[g + 1]) == bool(len(members))
                if len(members):
                    n, centre = by[g + 1][i]
                    assert n == len(members) and np.allclose(centre, members.mean(0))
    m = min(gens)
    saved = read_centroid_dir(spark, f"{out}/model-{m}/cluster-1").collect()
    assert {r.cluster_id: (r.num_points, r.center) for r in saved} == gens[m][1]
    labels = {r.model_id: r["count"] for r in spark.read.parquet(f"{out}/labels").groupBy("model_id").count().collect()}
    assert labels == {m: len(points[models[m].dataset]) for m in gens}
    missing = spark.read.parquet(f"{out}/not_fitted").filter(F.col("reason").isNotNull()).collect()
    assert {r.model_id for r in missing} == set(models) - set(gens)
