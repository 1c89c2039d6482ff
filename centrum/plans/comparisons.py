"""Judging saved models by the points they group: how well clusters are apart, how far two
models agree, how new points move a cluster, and whether saved runs can be repeated.

All finished models are compared in shared passes: a point meets every model of its data
set inside its row, and only counts and means per cluster leave the points.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.vectors import euclidean_distance, squared_euclidean
from centrum.operators.assign import label_points
from centrum.operators.joins import local_table, small_table
from centrum.operators.kmeans import cluster_sums, persisted
from centrum.operators.multi import count_label_pairs, label_by_key
from centrum.plans.common import unique_events
from centrum.plans.evaluation import final_model_table
from centrum.plans.point_files import fit_requests, registry_requests
from centrum.sources.centroid_text import Centres, centre_rows, centres_from_rows, generation_checks
from centrum.sources.tables import read_table

MEMBER = ["model_id", "cluster_id"]


def _stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "point_vectors").select("point_id", "dataset", "features")
            .dropDuplicates(["point_id"]))


def _by_dataset(models: DataFrame) -> DataFrame:
    """The models of ``final_model_table`` as ``label_by_key`` takes them."""
    return small_table(models.groupBy("dataset").agg(F.collect_list(F.struct(
        "model_id", F.lit("euclidean").alias("distance"), "centres")).alias("models")))


def cluster_spreads(members: DataFrame) -> DataFrame:
    """Per cluster of ``members`` (``model_id, cluster_id, features``): ``num_points``,
    ``center``, their mean, and ``spread``, their summed squared distances to it."""
    means = small_table(cluster_sums(members, MEMBER))
    spread = (members.join(means, MEMBER).groupBy(*MEMBER)
              .agg(F.sum(squared_euclidean(F.col("features"), F.col("center"))).alias("spread")))
    return means.join(spread, MEMBER)


def silhouettes(members: DataFrame) -> DataFrame:
    """Per ``model_id``: ``clusters``, ``points`` and ``silhouette``, the mean of
    ``(b - a) / max(a, b)`` over all members (``model_id, cluster_id, features``).

    ``a`` is a point's mean squared distance to the others of its cluster, ``b`` the
    smallest such mean over another cluster.  No pair of points is formed: the squared
    distances from x to n points of mean m sum to ``n |x - m|^2`` plus their summed squared
    distances to m.  An only member counts as 0, and a model with one cluster gives null.
    """
    clusters = small_table(cluster_spreads(members).groupBy("model_id").agg(
        F.collect_list(F.struct("cluster_id", "num_points", "center", "spread")).alias("clusters")))
    # To each cluster: its summed squared distances from the point. One generated column,
    # so that they are computed once.
    sums = F.transform("clusters", lambda c: F.struct(
        c["cluster_id"].alias("id"), c["num_points"].alias("n"),
        (c["num_points"] * squared_euclidean(F.col("features"), c["center"]) + c["spread"]).alias("sum")))
    own = F.filter("to", lambda c: c["id"] == F.col("cluster_id"))[0]
    others = F.filter("to", lambda c: c["id"] != F.col("cluster_id"))
    a, b = own["sum"] / (own["n"] - 1), F.array_min(F.transform(others, lambda c: c["sum"] / c["n"]))
    larger = F.greatest("a", "b")
    score = F.when((F.col("n") == 1) | (larger == 0), 0.0).otherwise((F.col("b") - F.col("a")) / larger)
    return (members.join(clusters, "model_id")
            .select("model_id", "cluster_id", F.size("clusters").alias("clusters"), F.explode(F.array(sums)).alias("to"))
            .select("model_id", "clusters", own["n"].alias("n"), F.when(own["n"] > 1, a).alias("a"), b.alias("b"))
            .groupBy("model_id", "clusters")
            .agg(F.count("*").alias("points"),
                 F.when(F.col("clusters") > 1, F.avg(score)).alias("silhouette")))


def silhouette_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean silhouette of every finished model over all stored points of its data set,
    to compare cluster counts beside the elbow."""
    models = small_table(final_model_table(spark, tables_dir))
    labelled = label_by_key(_stored_points(spark, tables_dir), _by_dataset(models), "dataset")
    with persisted(labelled.select(*MEMBER, "features")) as members:
        scores = local_table(spark, [tuple(r) for r in silhouettes(members).collect()],
                             "model_id bigint, clusters int, points bigint, silhouette double")
    return (models.select("model_id", "dataset", "k").join(scores, "model_id", "left")
            .select("model_id", "dataset", "k", F.coalesce("clusters", F.lit(0)).alias("clusters"),
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "silhouette"))


def merge_order(model_id: int, clusters: pd.DataFrame) -> pd.DataFrame:
    """Merge one model's clusters, given as in ``cluster_spreads``, two at a time.

    A union of n and m points whose means lie d apart adds ``n m / (n + m) d^2`` to the
    summed squared error; the cheapest comes first (ties: the lowest ids), and keeps the
    lower id.  The work depends on the number of clusters, not on that of points.
    """
    clusters = clusters.sort_values("cluster_id")
    ids, n = clusters.cluster_id.to_numpy(), clusters.num_points.to_numpy().astype(float)
    means, sse = np.array(clusters.center.tolist(), float), math.fsum(clusters.spread)

    def added(i: int) -> np.ndarray:
        return n[i] * n / (n[i] + n) * ((means - means[i]) ** 2).sum(1)

    costs = np.array([np.where(np.arange(len(ids)) > i, added(i), np.inf) for i in range(len(ids))])
    rows = []
    for left in range(len(ids) - 1, 0, -1):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        sse += costs[a, b]
        means[a] = (n[a] * means[a] + n[b] * means[b]) / (n[a] + n[b])
        n[a] += n[b]
        costs[b], costs[:, b] = np.inf, np.inf
        # Only unions with the new cluster changed; those of merged ones stay out.
        new = added(a)
        costs[a] = np.where(np.isfinite(costs[a]), new, np.inf)
        costs[:, a] = np.where(np.isfinite(costs[:, a]), new, np.inf)
        rows.append((model_id, left, ids[a], ids[b], int(n[a]), sse))
    return pd.DataFrame(rows, columns=["model_id", "clusters_left", "kept_id", "merged_id", "points", "sse"])


def cluster_merge_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every finished model's clusters two at a time down to one, cheapest first, to
    judge smaller cluster counts without fitting again."""
    models = final_model_table(spark, tables_dir)
    labelled = label_by_key(_stored_points(spark, tables_dir), _by_dataset(models), "dataset")
    with persisted(labelled.select(*MEMBER, "features")) as members:
        clusters = small_table(cluster_spreads(members))
    return clusters.groupBy("model_id").applyInPandas(
        lambda key, rows: merge_order(key[0], rows),
        "model_id bigint, clusters_left int, kept_id int, merged_id int, points bigint, sse double")


def agreement(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the number of ``points`` and the adjusted Rand index of two
    labellings, from ``n`` points for each pair of labels (``label_a, label_b``).

    1 means equal groupings whatever the numbers of the clusters, 0 what chance gives; null
    below two points, or when neither labelling parts or joins any.
    """
    def joined(n: Column) -> Column:  # pairs of points within a group of n
        return n * (n - 1) / 2

    def within(label: str) -> DataFrame:
        return (pairs.groupBy(*keys, label).agg(F.sum("n").cast("double").alias("n"))
                .groupBy(*keys).agg(F.sum(joined(F.col("n"))).alias(f"of_{label}")))

    both = pairs.groupBy(*keys).agg(F.sum("n").alias("points"),
                                    F.sum(joined(F.col("n").cast("double"))).alias("both"))
    every = joined(F.col("points").cast("double"))
    expected = F.col("of_label_a") * F.col("of_label_b") / every
    room = (F.col("of_label_a") + F.col("of_label_b")) / 2 - expected
    return (both.join(within("label_a"), keys).join(within("label_b"), keys)
            .select(*keys, "points", F.when((F.col("points") > 1) & (room != 0), (F.col("both") - expected) / room)
                    .alias("adjusted_rand")))


def model_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every two finished models of one data set group its stored points alike, to
    tell stable clusters from chance."""
    models = small_table(final_model_table(spark, tables_dir))
    keys = ["model_a", "model_b"]
    counts = small_table(count_label_pairs(_stored_points(spark, tables_dir), _by_dataset(models), "dataset"))
    one, other = (models.select(F.col("model_id").alias(k), "dataset") for k in keys)
    return (one.join(other, "dataset").filter("model_a < model_b")
            .join(agreement(counts, keys), keys, "left")
            .select(*keys, "dataset", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "adjusted_rand"))


def model_to_data_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the mean of each cluster's newly streamed points lies from the mean of its
    stored points, for every centre of every finished model."""
    models = small_table(final_model_table(spark, tables_dir))
    stored = label_by_key(_stored_points(spark, tables_dir), _by_dataset(models), "dataset")
    events = unique_events(read_table(spark, tables_dir, "point_stream")
                           .select("event_id", "arrival_time", "model_id", "features"))
    streamed = label_points(events.join(models.select("model_id", "centres"), "model_id"), "centres")

    def means(labelled: DataFrame, kind: str) -> DataFrame:
        return cluster_sums(labelled.select(*MEMBER, "features"), MEMBER).select(
            *MEMBER, F.col("num_points").alias(f"{kind}_points"), F.col("center").alias(kind))

    centres = models.select("model_id", F.explode("centres").alias("c")).select("model_id", "c.cluster_id")
    return (centres.join(means(stored, "stored"), MEMBER, "left").join(means(streamed, "streamed"), MEMBER, "left")
            .select(*MEMBER, *(F.coalesce(f"{k}_points", F.lit(0)).cast("bigint").alias(f"{k}_points")
                               for k in ("stored", "streamed")),
                    euclidean_distance(F.col("stored"), F.col("streamed")).alias("shift")))


def saved_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finished saved generation after the first, with the ``reason`` why it cannot be
    repeated from the one before it, or null."""
    models = read_table(spark, tables_dir, "cluster_models").select("model_id", "distance")
    checks = generation_checks(read_table(spark, tables_dir, "centroid_lines"))

    def problem(prefix: str) -> Column:
        def c(name: str) -> Column:
            return F.col(prefix + name)

        return (F.when(F.coalesce(c("lines"), F.lit(0)) == 0, "no_centres")
                .when(c("bad_lines") > 0, "bad_line").when(c("repeated_id"), "repeated_id")
                .when(c("dims") != 1, "mixed_dimensions"))

    before = checks.select("model_id", (F.col("generation") + 1).alias("generation"),
                           *(F.col(c).alias(f"before_{c}") for c in ("lines", "bad_lines", "repeated_id", "dims", "dim")))
    distance = F.lower(F.trim("distance"))
    return (checks.filter("generation >= 1 and has_marker").join(before, ["model_id", "generation"], "left")
            .join(models, "model_id", "left")
            .select("model_id", "generation",
                    F.when(distance != "euclidean", "other_distance")
                    .otherwise(F.coalesce(problem(""), F.concat(F.lit("before_"), problem("before_")),
                                          F.when(F.col("dim") != F.col("before_dim"), "other_dimension")))
                    .alias("reason")))


def replay_saved_runs(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Recompute every saved generation from the one before it and the request's point
    files, and show where saved counts or centres differ.

    All generations of all runs advance by their one step in shared passes over the lines.
    With ``output_path`` (a new folder) the result is written to ``steps`` below it, and the
    generations that cannot be checked to ``unchecked``, each with a reason.
    """
    steps = small_table(saved_steps(spark, tables_dir))
    wanted = [tuple(r) for r in steps.filter("reason is null").select("model_id", "generation").collect()]
    needed = {*wanted, *((m, g - 1) for m, g in wanted)}
    rows = (centre_rows(read_table(spark, tables_dir, "centroid_lines"))
            .join(local_table(spark, sorted(needed), "model_id bigint, generation int"), ["model_id", "generation"])
            .collect())
    lines: dict[tuple[int, int], list] = {}
    for r in rows:
        lines.setdefault((r.model_id, r.generation), []).append(r)
    saved = {step: centres_from_rows(found) for step, found in lines.items()}
    requests = {r.model_id: r for r in registry_requests(spark, tables_dir)}
    numbered = {i: step for i, step in enumerate(wanted) if step[0] in requests}
    again = fit_requests(spark, tables_dir, {i: replace(requests[m], model_id=i) for i, (m, _) in numbered.items()},
                         {i: saved[m, g - 1] for i, (m, g) in numbered.items()}, dict.fromkeys(numbered, 1))
    result = local_table(
        spark, [(*step, *_differences(saved[step], again[i][-1])) for i, step in numbered.items()],
        "model_id bigint, generation int, clusters_saved int, clusters_recomputed int, "
        "count_mismatches int, max_shift double")
    if output_path:
        result.write.parquet(f"{output_path.rstrip('/')}/steps")
        steps.filter("reason is not null").write.parquet(f"{output_path.rstrip('/')}/unchecked")
    return result


def _differences(saved: Centres, again: Centres) -> tuple[int, int, int, float | None]:
    """Numbers of clusters, ids with unequal or missing counts, and the largest shift."""
    counts, recounts = saved.counts_map(), again.counts_map()
    centres, recentred = saved.centre_map(), again.centre_map()
    shifts = [math.dist(centres[i], recentred[i]) for i in centres.keys() & recentred.keys()]
    return (len(saved), len(again), sum(counts.get(i) != recounts.get(i) for i in counts.keys() | recounts.keys()),
            max(shifts, default=None))
