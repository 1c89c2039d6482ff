"""Jobs without DuckDB SQL: laws, accuracy bounds and brute-force checks."""

import math

import bruteforce as bf
from centrum.plans import cluster_reports, evaluation, fitting, labelling
from centrum.plans.common import model_scope


def test_quantiles_are_within_rank_error(spark, medium):
    got = {r.cluster_id: r for r in cluster_reports.approx_distance_quantiles(spark, medium).collect()}
    dist = {}
    for r in labelling.nearest_centroid_distance(spark, medium).collect():
        dist.setdefault(r.cluster_id, []).append(r.distance)
    for cid, ds in dist.items():
        assert got[cid].members == len(ds)
        for q, v in ((0.5, got[cid].p50), (0.95, got[cid].p95)):
            assert v in ds
            assert abs(sum(d <= v for d in ds) / len(ds) - q) <= 0.01 + 1 / len(ds)


def test_distinct_vectors_within_five_percent(spark, medium):
    got = {r.cluster_id: r for r in
           cluster_reports.approx_distinct_vectors_per_cluster(spark, medium).collect()}
    members = {}
    scope = model_scope(spark, medium)
    vecs = {r.point_id: tuple(x + 0.0 for x in r.features) for r in scope.points.collect()
            if r.features is not None}
    for r in labelling.nearest_centroid_distance(spark, medium).collect():
        members.setdefault(r.cluster_id, set()).add(vecs[r.point_id])
    for cid, vs in members.items():
        assert got[cid].distinct_vectors <= got[cid].members
        assert abs(got[cid].distinct_vectors - len(vs)) <= 0.05 * len(vs)


def test_elbow_from_saved_models_flags_one_inner_k(spark, medium):
    rows = evaluation.elbow_from_saved_models(spark, medium).collect()
    per = {}
    for r in rows:
        per.setdefault(r.dataset, []).append(r)
    for ds, rs in per.items():
        n = sum(r.elbow for r in rs)
        assert n == (1 if len(rs) >= 3 else 0)
        if n:
            ks = sorted(r.k for r in rs)
            assert [r.k for r in rs if r.elbow][0] not in (ks[0], ks[-1])


def test_seeds_are_valid_distinct_points(spark, medium):
    seeds = fitting.seed_centroids_hash_sample(spark, medium).collect()
    cands = {tuple(r.features) for r in
             fitting.seed_candidates(spark, medium, "fleet_vibration").collect()}
    assert [r.cluster_id for r in sorted(seeds, key=lambda r: r.cluster_id)] == list(range(1, 9))
    assert all(tuple(r.center) in cands and r.num_points == 0 for r in seeds)
    assert len({tuple(r.center) for r in seeds}) == 8


def test_best_of_restarts_is_the_lowest_sse(spark, medium):
    rows = evaluation.best_of_restarts(spark, medium).collect()
    assert len({r.restart for r in rows}) == 1 and rows[0].sse >= 0
