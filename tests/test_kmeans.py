import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.operators.kmeans import (
    cluster_sums,
    fit_many,
    kmeans_fit,
    kmeans_step,
    persisted,
    seed_by_hash,
    seed_by_hash_many,
)
from centrum.sources.centroid_text import Centres


def pts(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)],
                                 "point_id bigint, features array<double>")


def C(ids, centers, counts=None):
    return Centres(tuple(ids), tuple(counts or [0] * len(ids)),
                   tuple(tuple(float(x) for x in c) for c in centers))


def test_empty_cluster_vanishes(spark):
    out = kmeans_step(pts(spark, [[0.0, 0.0], [2.0, 0.0]]), C([1, 2], [[0, 0], [100, 100]]))
    assert out == C([1], [[1, 0]], [2])


def test_duplicates_each_count(spark):
    out = kmeans_step(pts(spark, [[0.0], [0.0], [3.0]]), C([5], [[0]]))
    assert out == C([5], [[1]], [3])


def test_label_generation(spark):
    p = pts(spark, [[0.0], [1.0], [2.0], [10.0]])
    fit = kmeans_fit(p, C([1, 2], [[0], [1]]), 1)
    from centrum.operators.assign import label_points

    def labels(g):
        return [r.cluster_id for r in label_points(p, g.literal()).orderBy("point_id").collect()]

    assert labels(fit.labelling_generation(False)) == [1, 2, 2, 2]
    assert labels(fit.labelling_generation(True)) == [1, 1, 1, 2]


def brute_force_fit(x, centers, steps):
    ids = list(range(1, len(centers) + 1))
    c = {i: np.array(v, float) for i, v in zip(ids, centers)}
    for _ in range(steps):
        keys = sorted(c)
        mat = np.array([c[k] for k in keys])
        d = np.sqrt(((x[:, None, :] - mat[None]) ** 2).sum(axis=2))
        lab = np.array(keys)[d.argmin(axis=1)]
        c = {k: x[lab == k].mean(axis=0) for k in keys if (lab == k).any()}
    return c


def test_fit_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(m, 1.0, size=(60, 3)) for m in (0, 5, 10)])
    seeds = [x[0].tolist(), x[1].tolist(), x[100].tolist(), x[170].tolist()]
    fit = kmeans_fit(pts(spark, x.tolist()), C([1, 2, 3, 4], seeds), 6)
    want = brute_force_fit(x, seeds, 6)
    assert list(fit.final.ids) == sorted(want)
    for i, c in zip(fit.final.ids, fit.final.centers):
        assert np.allclose(c, want[i], atol=1e-9)
    assert sum(fit.final.counts) == len(x)


def test_fit_is_partition_independent(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)).tolist()
    seeds = C([1, 2, 3], x[:3])
    a = kmeans_fit(pts(spark, x).repartition(1), seeds, 4).final
    b = kmeans_fit(pts(spark, x).repartition(7), seeds, 4).final
    assert a.ids == b.ids and a.counts == b.counts
    assert np.allclose(a.centers, b.centers, atol=1e-9)


def test_sse_never_rises(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 2)) * [3, 1]
    p = pts(spark, x.tolist())
    fit = kmeans_fit(p, C([1, 2, 3], x[:3].tolist()), 5)
    sse = []
    for g in fit.generations[1:]:
        mat = np.array(g.centers)
        sse.append(float((((x[:, None] - mat[None]) ** 2).sum(axis=2)).min(axis=1).sum()))
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


def test_until_stable_stops(spark):
    p = pts(spark, [[0.0], [0.1], [10.0], [10.1]])
    fit = kmeans_fit(p, C([1, 2], [[0], [0.1]]), 50, until_stable=True)
    assert fit.steps < 50 and fit.changes[-1] == 0
    assert fit.final == C([1, 2], [[0.05], [10.05]], [2, 2])


def test_fit_many_equals_single_fits(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(150, 2)).tolist()
    p = pts(spark, x)
    models = {2: C([1, 2], x[:2]), 3: C([1, 2, 3], x[:3])}
    many = fit_many(p, models, 3)
    for k, seeds in models.items():
        single = kmeans_fit(p, seeds, 3)
        assert many[k].final.ids == single.final.ids
        assert np.allclose(many[k].final.centers, single.final.centers, atol=1e-12)


def test_seed_by_hash_is_repeatable_and_distinct(spark):
    rows = [[float(i % 7), 1.0] for i in range(100)]
    a = seed_by_hash(pts(spark, rows).repartition(1), 5, 7)
    b = seed_by_hash(pts(spark, rows).repartition(5).orderBy(F.rand(1)), 5, 7)
    assert a == b and len(set(a.centers)) == 5 and a.ids == (1, 2, 3, 4, 5)
    assert set(a.counts) == {0}
    with pytest.raises(ValueError):
        seed_by_hash(pts(spark, rows), 8, 7)


def test_cluster_sums_of_splits(spark):
    p = pts(spark, [[1.0, 2.0], [3.0, 4.0]]).withColumn("cluster_id", F.lit(1))
    row = cluster_sums(p).first()
    assert row.num_points == 2 and row.center == [2.0, 3.0]


def test_persisted_releases(spark):
    p = pts(spark, [[1.0]])
    with persisted(p) as cached:
        assert cached.is_cached
    assert not p.is_cached


def test_seeding_many_models_equals_one_at_a_time(spark):
    rows = [[float(i % 11), float(i % 3)] for i in range(200)]
    p = pts(spark, rows)
    cands = p.select(F.lit(7).cast("bigint").alias("model_id"), "point_id", "features") \
        .unionByName(p.select(F.lit(9).cast("bigint").alias("model_id"), "point_id", "features"))
    params = spark.createDataFrame([(7, 4, 11), (9, 6, 5), (8, 2, 1)],
                                   "model_id bigint, k int, salt bigint")
    many = seed_by_hash_many(cands, params)
    assert many[7] == seed_by_hash(p, 4, 11)
    assert many[9] == seed_by_hash(p, 6, 5)
    assert 8 not in many
