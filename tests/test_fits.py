"""The fitting jobs against the plain rules in ``bruteforce`` on real tables."""

import math

import pytest

import bruteforce as bf
from centrum.plans import evaluation, fitting
from centrum.plans.common import resolve_model
from centrum.sources.centroid_text import load_generation
from centrum.sources.tables import dataset_points, read_table


def close(a, b, tol=1e-9):
    return all(math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b)) \
        and len(a) == len(b)


@pytest.fixture(scope="module")
def subject(spark, medium):
    req = resolve_model(spark, medium, None)
    lines = read_table(spark, medium, "centroid_lines")
    seeds = load_generation(spark, lines, req.model_id, 0)
    pts = {r.point_id: r.features for r in dataset_points(spark, medium, req.dataset).collect()}
    gens = bf.fit(list(pts.values()), seeds.ids, seeds.centers, req.iterations)
    return req, seeds, pts, gens


def test_fixed_iterations(spark, medium, subject):
    req, _, _, gens = subject
    got = {r.cluster_id: r for r in fitting.kmeans_fit_fixed_iterations(spark, medium).collect()}
    ids, centres, counts = gens[-1]
    assert sorted(got) == ids
    for i, c, n in zip(ids, centres, counts):
        assert got[i].num_points == n and close(got[i].center, c)


def test_generation_history(spark, medium, subject):
    _, seeds, _, gens = subject
    hist = fitting.centroid_generation_history(spark, medium).collect()
    by_gen = {}
    for r in hist:
        by_gen.setdefault(r.generation, {})[r.cluster_id] = r
    assert sorted(by_gen) == list(range(len(gens)))
    assert [by_gen[0][i].num_points for i in seeds.ids] == list(seeds.counts)
    for g, (ids, centres, counts) in enumerate(gens[1:], start=1):
        assert sorted(by_gen[g]) == ids
        assert sum(counts) == sum(r.num_points for r in by_gen[g].values())
        for i, c in zip(ids, centres):
            assert close(by_gen[g][i].center, c)


def test_table_run_labels(spark, medium, subject):
    req, _, pts, gens = subject
    ids, centres, _ = gens[-1] if req.label_final else gens[-2]
    want = bf.labels(pts, ids, centres)
    got = {r.point_id: r.cluster_id for r in fitting.kmeans_table_run(spark, medium).collect()}
    assert got == want


def test_until_converged(spark, medium, subject):
    _, seeds, pts, _ = subject
    gens = [(list(seeds.ids), [list(c) for c in seeds.centers], None)]
    prev_labels = None
    steps = 0
    while steps < 100:
        ids, centres, _ = gens[-1]
        cur = bf.labels(pts, ids, centres)
        gens.append(bf.step(list(pts.values()), ids, centres))
        steps += 1
        if cur == prev_labels:
            break
        prev_labels = cur
    rows = fitting.kmeans_until_converged(spark, medium).collect()
    assert {r.steps for r in rows} == {steps}
    got = {r.cluster_id: r for r in rows}
    for i, c in zip(gens[-1][0], gens[-1][1]):
        assert close(got[i].center, c)


def test_cluster_sse(spark, medium, subject):
    req, _, pts, _ = subject
    lines = read_table(spark, medium, "centroid_lines")
    lab = load_generation(spark, lines, req.model_id, req.iterations - 1)
    members = {}
    for key, cid in bf.labels(pts, lab.ids, lab.centers).items():
        members.setdefault(cid, []).append(pts[key])
    want = {}
    for cid, xs in members.items():
        m = [sum(col) / len(xs) for col in zip(*xs)]
        want[cid] = sum(sum((a - b) ** 2 for a, b in zip(x, m)) for x in xs)
    got = {r.cluster_id: r for r in evaluation.cluster_sse(spark, medium).collect()}
    assert got[None].members == sum(len(v) for v in members.values())
    for cid, sse in want.items():
        assert got[cid].members == len(members[cid])
        assert math.isclose(got[cid].sse, sse, rel_tol=1e-9)
    assert math.isclose(got[None].sse, sum(want.values()), rel_tol=1e-9)


def test_elbow_sweep_sse_matches_its_fits(spark, medium):
    rows = {r.k: r for r in evaluation.elbow_sweep(spark, medium).collect()}
    assert sorted(rows) == list(range(2, 9))
    assert sum(r.elbow for r in rows.values()) == 1
    seeds = fitting.seed_centroids_hash_sample(spark, medium, k=8).orderBy("cluster_id").collect()
    cands = {r.point_id: r.features for r in
             fitting.seed_candidates(spark, medium, "fleet_vibration").collect()}
    for k in (2, 5, 8):
        gens = bf.fit(list(cands.values()), list(range(1, k + 1)),
                      [s.center for s in seeds[:k]], 10)
        ids, centres, _ = gens[-2]
        means = dict(zip(gens[-1][0], gens[-1][1]))
        sse = sum(sum((a - b) ** 2 for a, b in zip(cands[p], means[c]))
                  for p, c in bf.labels(cands, ids, centres).items())
        assert rows[k].clusters_final == len(gens[-1][0])
        assert math.isclose(rows[k].sse, sse, rel_tol=1e-9)
