"""Scoring clusterings: SSE of a run, elbow sweeps over k, scores of saved
generations and models, restarts, and fits on samples or mini-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.operators.assign import label_points
from centrum.operators.joins import small_table
from centrum.operators.multi import label_by_key
from centrum.operators.kmeans import (
    assign_many,
    cluster_sums,
    fit_many,
    kmeans_fit,
    kmeans_step,
    persisted,
    seed_by_hash,
    sse_many,
    sse_of_labelling,
)
from centrum.plans.common import model_scope, resolve_model
from centrum.plans.fitting import seed_candidates
from centrum.sources.centroid_text import (
    Centres,
    centre_rows,
    centres_frame,
    generation_checks,
    last_complete_generation,
    load_generations,
)
from centrum.sources.tables import dataset_points, read_table


def cluster_sse(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """SSE of a request's labelling (generation N-1) against each cluster's own
    member mean, per cluster plus a total row with a null cluster_id."""
    scope = model_scope(spark, tables_dir, model_id, offset_from_last=1)
    with persisted(scope.points.select("features")) as pts:
        means = kmeans_step(pts, scope.centres)
        per = sse_of_labelling(pts, scope.centres, means).collect()
    rows = [(r.cluster_id, r.members, float(r.sse)) for r in per]
    rows.append((None, sum(r[1] for r in rows), float(sum(r[2] for r in rows))))
    return spark.createDataFrame(rows, "cluster_id int, members bigint, sse double")


def _elbow_flags(df: DataFrame, order: str, partition: tuple[str, ...] = ()) -> DataFrame:
    """Flag the inner row with the largest second difference of ``sse`` (lowest
    ``order`` on ties); rows come sorted by ``order`` within ``partition``.
    A group needs at least three rows to have an elbow."""
    w = Window.partitionBy(*partition).orderBy(order)
    bend = F.lag("sse").over(w) - 2 * F.col("sse") + F.lead("sse").over(w)
    scored = df.withColumn("_bend", bend)
    wp = Window.partitionBy(*partition).orderBy(F.col("_bend").desc_nulls_last(), F.col(order))
    return (scored.withColumn("_r", F.row_number().over(wp))
            .withColumn("elbow", (F.col("_r") == 1) & F.col("_bend").isNotNull())
            .drop("_bend", "_r"))


def sweep_k(spark: SparkSession, points: DataFrame, ks: list[int], iterations: int,
            seed: int) -> DataFrame:
    """Fit every k in ``ks`` on the same persisted points, advancing all fits in
    one scan per step.  Seeds for k are the first k of one repeatable hash
    ranking of the distinct candidate vectors.  Labels come from generation
    N-1 and SSE is measured against each cluster's member mean."""
    with persisted(points.select("point_id", "features")) as pts:
        top = seed_by_hash(pts, max(ks), seed)
        seeds = {k: Centres(tuple(range(1, k + 1)), (0,) * k, top.centers[:k]) for k in ks}
        fits = fit_many(pts, seeds, iterations)
        prev = {k: f.generations[-2] for k, f in fits.items()}
        final = {k: f.final for k, f in fits.items()}
        sse = sse_many(pts, prev, final).groupBy("model").agg(F.sum("sse").alias("sse")).collect()
    sse_by_k = {r.model: float(r.sse) for r in sse}
    rows = [(k, len(final[k]), sse_by_k.get(k, 0.0)) for k in ks]
    df = spark.createDataFrame(rows, "k int, clusters_final int, sse double")
    return _elbow_flags(df, "k")


def elbow_sweep(spark: SparkSession, tables_dir: str, dataset: str = "fleet_vibration",
                ks: tuple[int, ...] = tuple(range(2, 9)), iterations: int = 10,
                seed: int = 7) -> DataFrame:
    """SSE against k for one data set, with the elbow flagged.  One cleaned copy
    of the points (valid vectors of the data set's usual length) serves every k."""
    return sweep_k(spark, seed_candidates(spark, tables_dir, dataset), list(ks), iterations,
                   seed)


def approx_elbow_on_sample(spark: SparkSession, tables_dir: str,
                           dataset: str = "fleet_vibration",
                           ks: tuple[int, ...] = tuple(range(2, 9)), iterations: int = 10,
                           seed: int = 7, fraction: float = 0.2) -> DataFrame:
    """The elbow sweep on a repeatable Bernoulli sample of the points (each
    point kept when a hash of (seed, point_id) falls below ``fraction``), for
    data sets too large to fit once per k.  Adds the sample size."""
    cands = seed_candidates(spark, tables_dir, dataset)
    u = (F.xxhash64(F.lit(seed).cast("bigint"), F.col("point_id")).cast("double")
         / F.lit(2.0 ** 64) + F.lit(0.5))
    sample = cands.filter(u < F.lit(fraction))
    with persisted(sample) as s:
        n = s.count()
        out = sweep_k(spark, s, list(ks), iterations, seed)
    return out.withColumn("sample_points", F.lit(n).cast("bigint"))


def _valid_generations(lines: DataFrame) -> DataFrame:
    return generation_checks(lines).filter("valid")


def sse_by_generation(spark: SparkSession, tables_dir: str,
                      model_id: int | None = None) -> DataFrame:
    """Score every valid saved generation of a model on its data set's points in
    a single scan: assignable points, summed squared distance to the nearest
    centre, and the number of clusters."""
    req = resolve_model(spark, tables_dir, model_id)
    lines = read_table(spark, tables_dir, "centroid_lines").filter(
        F.col("model_id") == F.lit(req.model_id))
    gens = sorted(r.generation for r in _valid_generations(lines).select("generation").collect())
    # One job loads every valid generation (keyed here by generation number).
    keyed = lines.withColumn("model_id", F.col("generation").cast("bigint"))
    models = load_generations(spark, keyed, {g: g for g in gens})
    pts = dataset_points(spark, tables_dir, req.dataset)
    scored = (assign_many(pts.select("features"), models)
              .groupBy("model").agg(F.count(F.lit(1)).alias("points"),
                                    F.sum(F.col("distance") * F.col("distance")).alias("sse"))
              .collect())
    got = {r.model: r for r in scored}
    rows = [(g, len(models[g]), int(got[g].points) if g in got else 0,
             float(got[g].sse) if g in got else 0.0) for g in sorted(models)]
    return spark.createDataFrame(rows, "generation int, clusters int, points bigint, sse double")


def final_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished requests with a valid last complete generation, one row each:
    ``model_id, dataset, k, generation, dim, centres`` (the centres as an
    array of ``(cluster_id, center)``)."""
    lines = read_table(spark, tables_dir, "centroid_lines")
    models = read_table(spark, tables_dir, "cluster_models").filter(F.col("status") == "done")
    last = last_complete_generation(lines).withColumnRenamed("last_complete", "generation")
    checks = generation_checks(lines).join(last, ["model_id", "generation"])
    valid = checks.filter(~F.col("repeated_id") & (F.col("dims") == 1)).select(
        "model_id", "generation", "dim")
    rows = (centre_rows(lines).filter("parsed")
            .join(small_table(valid), ["model_id", "generation"]))
    centres = (rows.groupBy("model_id", "generation", "dim")
               .agg(F.array_sort(F.collect_list(F.struct("cluster_id", "center")))
                    .alias("centres")))
    return models.select("model_id", "dataset", "k").join(centres, "model_id")


def saved_models_sse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finished model's final centres scored on its data set's points:
    clusters, assignable points, SSE and mean squared distance.

    All models are scored in one scan: the small model table is joined to the
    points on the data set.
    """
    table = final_model_table(spark, tables_dir)
    table = small_table(table)
    by_dataset = small_table(table.groupBy("dataset").agg(F.collect_list(F.struct(
        "model_id", F.lit("euclidean").alias("distance"), "centres")).alias("models")))
    pts = (read_table(spark, tables_dir, "point_vectors")
           .select("point_id", "dataset", "features").dropDuplicates(["point_id"]))
    scored = (label_by_key(pts, by_dataset, "dataset")
              .groupBy("model_id").agg(F.count(F.lit(1)).alias("points"),
                                       F.sum(F.col("distance") * F.col("distance")).alias("sse")))
    return (table.join(small_table(scored), "model_id", "left")
            .select("model_id", "dataset", "k", F.size("centres").alias("clusters"),
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse"),
                    F.when(F.col("points") > 0, F.col("sse") / F.col("points"))
                    .alias("mean_sq")))


def elbow_from_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set, the lowest SSE of the finished models for each k and the
    elbow of that curve, read off saved models without refitting."""
    scored = saved_models_sse(spark, tables_dir)
    per_k = (scored.groupBy("dataset", "k")
             .agg(F.min("sse").alias("sse"), F.count(F.lit(1)).alias("models")))
    counts = Window.partitionBy("dataset")
    flagged = _elbow_flags(per_k, "k", ("dataset",))
    return (flagged.withColumn("_n", F.count(F.lit(1)).over(counts))
            .withColumn("elbow", F.col("elbow") & (F.col("_n") >= 3))
            .select("dataset", "k", "sse", "models", "elbow"))


def best_of_restarts(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                     restarts: int = 4) -> DataFrame:
    """Fit a request's k and step count from ``restarts`` repeatable seedings
    (salts init_salt + r) in one scan per step, and keep the run with the
    lowest SSE: its final centres with the restart number, salt and SSE."""
    req = resolve_model(spark, tables_dir, model_id)
    cands = seed_candidates(spark, tables_dir, req.dataset)
    with persisted(cands) as pts:
        seeds = {r: seed_by_hash(pts, req.k, req.init_salt + r) for r in range(restarts)}
        fits = fit_many(pts, seeds, req.iterations)
        prev = {r: f.generations[-2] for r, f in fits.items()}
        final = {r: f.final for r, f in fits.items()}
        sse = {r.model: float(r.sse) for r in
               sse_many(pts, prev, final).groupBy("model").agg(F.sum("sse").alias("sse"))
               .collect()}
    best = min(sse, key=lambda r: (sse[r], r))
    return (centres_frame(spark, final[best])
            .select(F.lit(best).alias("restart"),
                    F.lit(req.init_salt + best).cast("bigint").alias("salt"),
                    F.lit(sse[best]).alias("sse"), "*"))


def sampled_kmeans_fit(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                       fraction: float = 0.25, seed: int = 11) -> DataFrame:
    """Fit from the request's saved seeds on a repeatable Bernoulli sample of its
    points, then score the sample's final centres on all points.  Returns the
    centres with their sample counts, the full-data SSE of the sample fit and
    the full-data SSE of the saved seeds as a yardstick."""
    scope = model_scope(spark, tables_dir, model_id, generation=0)
    u = (F.xxhash64(F.lit(seed).cast("bigint"), F.col("point_id")).cast("double")
         / F.lit(2.0 ** 64) + F.lit(0.5))
    # Only the sample is kept and rescanned; all points are read once, to score the fit.
    with persisted(scope.points.filter(u < F.lit(fraction)).select("features")) as sample:
        fit = kmeans_fit(sample, scope.centres, scope.request.iterations)
    scored = (assign_many(scope.points.select("features"), {0: fit.final, 1: scope.centres})
              .groupBy("model").agg(F.sum(F.col("distance") * F.col("distance"))
                                    .alias("sse")).collect())
    sse = {r.model: float(r.sse) for r in scored}
    return (centres_frame(spark, fit.final)
            .withColumn("sse_full_data", F.lit(sse.get(0)))
            .withColumn("sse_seeds", F.lit(sse.get(1))))


def minibatch_kmeans_fit(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                         batch_fraction: float = 0.1, seed: int = 5) -> DataFrame:
    """Mini-batch k-means from the request's saved seeds: each of ``iterations``
    steps draws a repeatable random batch, assigns it, and moves each centre
    towards its batch mean with a per-centre learning rate 1/count
    (``c <- (v c + s) / (v + m)``, ``v <- v + m``).  Centres without batch points
    stay.  Returns the centres with their cumulative counts."""
    scope = model_scope(spark, tables_dir, model_id, generation=0)
    cur = Centres(scope.centres.ids, (0,) * len(scope.centres), scope.centres.centers)

    def drawn(step: Column) -> Column:
        u = (F.xxhash64(F.lit(seed).cast("bigint"), step.cast("bigint"), F.col("point_id"))
             .cast("double") / F.lit(2.0 ** 64) + F.lit(0.5))
        return u < F.lit(batch_fraction)

    # One pass draws all batches; sorted by step, a step reads its own part of the cache.
    steps = F.array(*[F.lit(i) for i in range(scope.request.iterations)])
    batches = (scope.points.select("features", F.explode(F.filter(steps, drawn)).alias("step"))
               .sortWithinPartitions("step"))
    with persisted(batches) as pts:
        for step in range(scope.request.iterations):
            batch = pts.filter(F.col("step") == F.lit(step))
            assigned = label_points(batch.select("features"), cur, distance_col=None)
            sums = {r.cluster_id: r for r in cluster_sums(assigned).collect()}
            ids, counts, centers = [], [], []
            for i, v, c in zip(cur.ids, cur.counts, cur.centers):
                if i in sums:
                    m, mean = sums[i].num_points, sums[i].center
                    centers.append(tuple((v * cj + m * sj) / (v + m) for cj, sj in zip(c, mean)))
                    counts.append(v + m)
                else:
                    centers.append(c)
                    counts.append(v)
                ids.append(i)
            cur = Centres(tuple(ids), tuple(counts), tuple(centers))
    return centres_frame(spark, cur)
