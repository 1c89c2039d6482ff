"""Lloyd's k-means as DataFrame jobs.

One step assigns every point to its nearest centre and recomputes, per cluster,
the point count and the element-wise mean.  In Spark that is a narrow projection
(the arg-min) followed by a single ``groupBy(cluster_id)`` whose partial
aggregation runs before the shuffle, so each task sends at most k rows however
large or skewed the clusters are.  Only the k new centres return to the driver,
where they become the constant of the next step; the plan therefore never grows
with the number of steps.  The points themselves are persisted once and rescanned
per step.

Clusters that receive no points vanish from the next generation and ids never
change.  Generation ``i`` is the list of centres after ``i`` steps; generation 0
is the seeds.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centrum.operators.aggregates import collect_vector_sums, divide_array, vector_sums
from centrum.operators.assign import DistanceLike, label_points, nearest
from centrum.operators.joins import local_table
from centrum.sources.centroid_text import Centres, centres_frame, centres_literal
from centrum.functions.vectors import all_finite, has_null_element, squared_euclidean


@contextlib.contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that several jobs rescan, and release it afterwards.

    Memory first, spilling to disk; a lost block is rebuilt from its lineage.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def cluster_sums(assigned: DataFrame, keys: Sequence[str] = ("cluster_id",),
                 features: str = "features") -> DataFrame:
    """Per group: ``num_points`` and ``center``, the element-wise mean.

    The sums are computed per (group, coordinate) with partial aggregation
    before the shuffle (see ``vector_sums``), so each task sends at most
    k times d small rows, and models of different dimensions can share a pass.
    """
    s = vector_sums(assigned, keys, features, rows_as="num_points")
    return s.select(*keys, "num_points",
                    divide_array(F.col("sums"), F.col("num_points")).alias("center"))


def _means(groups: dict[tuple, dict]) -> Centres:
    """Centres from collected per-cluster counts and sums, in id order."""
    keys = sorted(groups)
    return Centres(tuple(k[-1] for k in keys), tuple(groups[k]["n"] for k in keys),
                   tuple(tuple(v / groups[k]["n"] for v in groups[k]["sums"]) for k in keys))


def kmeans_step(points: DataFrame, centres: Centres, distance: DistanceLike = None,
                features: str = "features") -> Centres:
    """One Lloyd step from ``centres``; returns the next generation."""
    assigned = label_points(points.select(features), centres, features=features,
                            distance=distance, distance_col=None)
    return _means(collect_vector_sums(assigned, ["cluster_id"], features))


@dataclass
class FitResult:
    """Every generation of a fit, 0 (the seeds) to the last, and the number of
    points whose label changed in each step (when tracked)."""

    generations: list[Centres]
    changes: list[int | None]

    @property
    def final(self) -> Centres:
        return self.generations[-1]

    @property
    def steps(self) -> int:
        return len(self.generations) - 1

    def labelling_generation(self, label_final: bool = False) -> Centres:
        """Labels come from generation N-1 unless the final generation N is asked for."""
        return self.generations[-1] if label_final else self.generations[-2]


def _step_with_changes(points: DataFrame, cur: Centres, prev: Centres,
                       distance: DistanceLike, features: str) -> tuple[Centres, int]:
    """A step that also counts points whose label under ``cur`` differs from
    their label under ``prev``, in the same scan and aggregate."""
    pair = F.struct(nearest(features, cur, distance)["cluster_id"].alias("cluster_id"),
                    nearest(features, prev, distance)["cluster_id"].alias("_prev"))
    assigned = (points.select(features, F.explode(F.array(pair)).alias("_p"))
                .filter(F.col("_p.cluster_id").isNotNull())
                .select(features, "_p.cluster_id", "_p._prev"))
    changed = (~F.col("cluster_id").eqNullSafe(F.col("_prev"))).cast("bigint")
    groups = collect_vector_sums(assigned, ["cluster_id"], features, totals={"changed": changed})
    return _means(groups), sum(int(g["changed"] or 0) for g in groups.values())


def kmeans_fit(points: DataFrame, seeds: Centres, iterations: int,
               distance: DistanceLike = None, features: str = "features",
               until_stable: bool = False) -> FitResult:
    """Run exactly ``iterations`` steps from ``seeds``; with ``until_stable``,
    stop after the first step whose assignment equals the previous step's
    (``iterations`` is then the cap).  The caller persists ``points``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    if len(seeds) == 0:
        raise ValueError("no starting centres")
    gens = [seeds]
    changes: list[int | None] = [None]
    pts = points.select(features)
    for i in range(iterations):
        if until_stable and i > 0:
            nxt, changed = _step_with_changes(pts, gens[-1], gens[-2], distance, features)
        else:
            nxt, changed = kmeans_step(pts, gens[-1], distance, features), None
        if len(nxt) == 0:
            raise ValueError("no point could be assigned to any centre")
        gens.append(nxt)
        changes.append(changed)
        if changed == 0:
            break
    return FitResult(gens, changes)


def history_frame(spark, result: FitResult, model_id: int | None = None) -> DataFrame:
    """All generations as rows ``(generation, cluster_id, num_points, center)``."""
    rows = [(g, i, n, list(c)) for g, cen in enumerate(result.generations)
            for i, n, c in zip(cen.ids, cen.counts, cen.centers)]
    df = spark.createDataFrame(
        rows, "generation int, cluster_id int, num_points bigint, center array<double>")
    if model_id is not None:
        df = df.select(F.lit(model_id).cast("bigint").alias("model_id"), "*")
    return df


def valid_vector(features: Column, dim: Column | int | None = None) -> Column:
    """Non-null, all elements finite and non-null, and of length ``dim`` if given."""
    ok = features.isNotNull() & ~has_null_element(features) & all_finite(features)
    if dim is not None:
        ok = ok & (F.size(features) == (dim if isinstance(dim, Column) else F.lit(dim)))
    return F.coalesce(ok, F.lit(False))


def most_frequent_length(points: DataFrame, keys: Sequence[str] = (),
                         features: str = "features") -> DataFrame:
    """Per group of ``keys``, the most frequent length among non-null vectors
    (ties to the smaller length) as column ``d``."""
    counts = (points.filter(F.col(features).isNotNull())
              .groupBy(*keys, F.size(features).alias("len")).count())
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("len").alias("len")))
    return counts.groupBy(*keys).agg(best["len"].alias("d"))


def seed_by_hash(candidates: DataFrame, k: int, seed: int, features: str = "features",
                 key: str = "point_id") -> Centres:
    """Pick ``k`` distinct candidate vectors as starting centres, numbered 1..k
    with count 0.

    Each candidate gets a 64-bit hash of ``(seed, key, vector)``; each distinct
    vector keeps its smallest hash, and the k smallest win.  The choice depends
    only on the seed and the candidates, not on how the data are split or
    ordered.  Grouping by vector combines repeated readings before the shuffle,
    and the top-k keeps k rows per task.  Fewer than k distinct vectors is an
    error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key), F.col(features))
    per_vector = (candidates.groupBy(F.col(features).alias("v"))
                  .agg(F.min(F.struct(h.alias("h"), F.col(key).alias("k"))).alias("m")))
    top = per_vector.orderBy("m").limit(k).select("v").collect()
    if len(top) < k:
        raise ValueError(f"only {len(top)} distinct candidate vectors for k = {k}")
    return Centres(tuple(range(1, k + 1)), (0,) * k,
                   tuple(tuple(float(x) for x in r.v) for r in top))


def assign_many(points: DataFrame, models: dict[int, Centres], features: str = "features",
                distance: DistanceLike = None) -> DataFrame:
    """Assign every point under several models in one scan: one output row per
    (point, model) where the point is assignable, with columns ``model``,
    ``cluster_id`` and ``distance`` added to ``points``' columns."""
    per_model = [F.struct(F.lit(m).alias("model"),
                          nearest(features, c, distance).alias("best"))
                 for m, c in models.items()]
    # explode (unlike inline) keeps the per-model arithmetic in generated code.
    return (points.select("*", F.explode(F.array(*per_model)).alias("_m"))
            .filter(F.col("_m.best").isNotNull())
            .select(*points.columns, F.col("_m.model").alias("model"),
                    F.col("_m.best.cluster_id").alias("cluster_id"),
                    F.col("_m.best.distance").alias("distance")))


def seed_by_hash_many(candidates: DataFrame, params: DataFrame, features: str = "features",
                      key: str = "point_id") -> dict[int, Centres]:
    """``seed_by_hash`` for many models in one job.

    ``candidates`` holds ``model_id, key, features`` (valid vectors of each
    model); ``params`` holds ``model_id, k, salt`` (a small table).
    Each distinct vector of a model keeps its smallest hash of (salt, key,
    vector) and the k smallest win; the rank filter lets Spark keep only that
    many rows per model in each task before the shuffle.  Models with fewer
    than k distinct vectors are left out of the result.
    """
    ks = {r.model_id: r.k for r in params.select("model_id", "k").collect()}
    if not ks:
        return {}
    c = candidates.join(params, "model_id")
    h = F.xxhash64(F.col("salt").cast("bigint"), F.col(key), F.col(features))
    per_vector = (c.groupBy("model_id", F.col(features).alias("v"))
                  .agg(F.min(F.struct(h.alias("h"), F.col(key).alias("k"))).alias("m"),
                       F.first("k").alias("_k")))
    ranked = (per_vector
              .withColumn("_r", F.row_number().over(Window.partitionBy("model_id").orderBy("m")))
              .filter((F.col("_r") <= F.lit(max(ks.values()))) & (F.col("_r") <= F.col("_k"))))
    picked: dict[int, list] = {}
    for r in ranked.select("model_id", "_r", "v").collect():
        picked.setdefault(r.model_id, []).append((r._r, tuple(float(x) for x in r.v)))
    out = {}
    for m, rows in picked.items():
        if len(rows) == ks[m]:
            rows.sort()
            out[m] = Centres(tuple(range(1, ks[m] + 1)), (0,) * ks[m],
                             tuple(v for _, v in rows))
    return out


def fit_many(points: DataFrame, models: dict[int, Centres], iterations: int,
             features: str = "features", distance: DistanceLike = None
             ) -> dict[int, FitResult]:
    """Fit several models over the same points, advancing all of them in one
    scan per step: each point is assigned under every model and one aggregate
    groups by ``(model, cluster_id)``.  Used by sweeps over k and restarts."""
    gens = {m: [c] for m, c in models.items()}
    pts = points.select(features)
    for _ in range(iterations):
        assigned = assign_many(pts, {m: g[-1] for m, g in gens.items()}, features, distance)
        groups = collect_vector_sums(assigned, ["model", "cluster_id"], features)
        for m in gens:
            mine = {k: g for k, g in groups.items() if k[0] == m}
            if not mine:
                raise ValueError(f"model {m}: no point could be assigned")
            gens[m].append(_means(mine))
    return {m: FitResult(g, [None] * len(g)) for m, g in gens.items()}


def sse_many(points: DataFrame, labellers: dict[int, Centres], means: dict[int, Centres],
             features: str = "features") -> DataFrame:
    """Per (model, cluster): members and the sum of squared distances from the
    points each model's ``labellers`` generation assigns to that cluster's
    centre in ``means`` (usually the next generation: the members' own mean).
    All models in one scan."""
    means_of = local_table(
        points.sparkSession, [(int(m), int(i), list(c)) for m, cen in means.items()
                              for i, c in zip(cen.ids, cen.centers)],
        "model int, cluster_id int, _mean array<double>")
    assigned = assign_many(points.select(features), labellers, features)
    return _squared_errors(assigned, means_of, ["model", "cluster_id"], features)


def sse_of_labelling(points: DataFrame, label_with: Centres, means: Centres,
                     features: str = "features", keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster: members and the sum of squared distances of the points
    labelled by ``label_with`` to ``means`` of the same id (usually the next
    generation, i.e. the means of those very members)."""
    means_of = centres_frame(points.sparkSession, means).select(
        "cluster_id", F.col("center").alias("_mean"))
    labelled = label_points(points.select(features, *keys), label_with,
                            features=features, distance_col=None)
    return _squared_errors(labelled, means_of, ["cluster_id"], features, keys)


def _squared_errors(labelled: DataFrame, means: DataFrame, on: list[str], features: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Members and summed squared distances to ``_mean``. The means come by a join, so the
    plan stays the same however many centres and dimensions there are."""
    return (labelled.join(means, on, "left")
            .withColumn("_sq", squared_euclidean(F.col(features), F.col("_mean")))
            .groupBy(*keys, *on)
            .agg(F.count(F.lit(1)).alias("members"), F.sum("_sq").alias("sse")))


__all__ = ["Centres", "FitResult", "assign_many", "seed_by_hash_many", "centres_literal", "cluster_sums", "fit_many",
           "history_frame", "kmeans_fit", "kmeans_step", "most_frequent_length",
           "persisted", "seed_by_hash", "sse_many", "sse_of_labelling", "valid_vector"]
