"""Fitting jobs: seeding, single steps, fixed-length and converging fits, and the
vector-table run that labels every point id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.assign import classify_points, label_points
from centrum.operators.joins import small_table
from centrum.operators.kmeans import (
    cluster_sums,
    history_frame,
    kmeans_fit,
    most_frequent_length,
    persisted,
    seed_by_hash,
    valid_vector,
)
from centrum.operators.multi import label_by_key
from centrum.plans.common import model_scope
from centrum.sources.centroid_text import (
    Centres,
    centre_rows,
    centres_frame,
    generation_checks,
    write_generation,
)
from centrum.sources.tables import read_table

def _generation_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    return centres_frame(spark, centres)


def kmeans_single_step(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                       generation: int = 0) -> DataFrame:
    """One k-means step from a saved generation (saved counts ignored): each
    cluster that receives points, with its count and the mean of its points."""
    scope = model_scope(spark, tables_dir, model_id, generation)
    assigned = label_points(scope.points, scope.centres, distance_col=None)
    return cluster_sums(assigned)


def _fit_from_saved_seeds(spark, tables_dir, model_id, until_stable=False, cap=None):
    scope = model_scope(spark, tables_dir, model_id, generation=0)
    steps = cap if cap is not None else scope.request.iterations
    with persisted(scope.points.select("features")) as pts:
        result = kmeans_fit(pts, scope.centres, steps, until_stable=until_stable)
    return scope, result


def kmeans_fit_fixed_iterations(spark: SparkSession, tables_dir: str,
                                model_id: int | None = None) -> DataFrame:
    """Exactly ``iterations`` steps from the saved starting centres; the final
    centres with their counts."""
    _, result = _fit_from_saved_seeds(spark, tables_dir, model_id)
    return _generation_frame(spark, result.final)


def centroid_generation_history(spark: SparkSession, tables_dir: str,
                                model_id: int | None = None,
                                output_path: str | None = None) -> DataFrame:
    """Every generation 0..N of a fit from the saved seeds as one table
    (generation 0 with its saved counts).  With ``output_path`` the history is
    also written as a Parquet table partitioned by generation."""
    _, result = _fit_from_saved_seeds(spark, tables_dir, model_id)
    hist = history_frame(spark, result)
    if output_path:
        hist.write.mode("errorifexists").partitionBy("generation").parquet(output_path)
    return hist


def kmeans_until_converged(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                           cap: int = 100) -> DataFrame:
    """Steps from the saved seeds until an assignment equals the previous one,
    at most ``cap``; the last generation and the number of steps run."""
    _, result = _fit_from_saved_seeds(spark, tables_dir, model_id, until_stable=True, cap=cap)
    return (_generation_frame(spark, result.final)
            .withColumn("steps", F.lit(result.steps).cast("int")))


def kmeans_table_run(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                     output_path: str | None = None) -> DataFrame:
    """Cluster a vector table from a request's saved seeds and label each point id.

    Runs ``iterations`` steps, then labels every assignable point with
    generation N-1 (or N when the request's ``label_with`` is ``final``).  With
    ``output_path`` the rejected points (with reasons), the centre history and
    the labelled points are written as tables below it.
    """
    scope = model_scope(spark, tables_dir, model_id, generation=0)
    req = scope.request
    with persisted(scope.points) as pts:
        result = kmeans_fit(pts, scope.centres, req.iterations)
        labelling = result.labelling_generation(req.label_final)
        classified = classify_points(pts, labelling, labelling.dim)
        labels = (classified.filter(F.col("reason").isNull())
                  .select("point_id", "cluster_id"))
        if output_path:
            base = output_path.rstrip("/")
            classified.filter(F.col("reason").isNotNull()).select("point_id", "reason") \
                .write.mode("errorifexists").parquet(f"{base}/rejected")
            history_frame(spark, result, req.model_id).write.mode("errorifexists") \
                .partitionBy("generation").parquet(f"{base}/history")
            labels.write.mode("errorifexists").parquet(f"{base}/labels")
            return spark.read.parquet(f"{base}/labels")
        return labels


def seed_candidates(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Valid stored points of a data set: one per point_id, non-null, finite,
    no null element, of the data set's most frequent length (ties: smaller)."""
    pts = (read_table(spark, tables_dir, "point_vectors")
           .filter(F.col("dataset") == F.lit(dataset))
           .select("point_id", "features").dropDuplicates(["point_id"]))
    d = most_frequent_length(pts).first()
    if d is None:
        raise ValueError(f"data set {dataset!r} has no vectors")
    return pts.filter(valid_vector(F.col("features"), int(d.d)))


def seed_centroids_hash_sample(spark: SparkSession, tables_dir: str,
                               dataset: str = "fleet_vibration", k: int = 8, seed: int = 7,
                               output_path: str | None = None) -> DataFrame:
    """k repeatable starting centres from a data set's valid points, ids 1..k,
    count 0.  With ``output_path`` they are saved as generation 0 text under
    ``cluster-0/``."""
    cands = seed_candidates(spark, tables_dir, dataset)
    seeds = seed_by_hash(cands, k, seed)
    df = centres_frame(spark, seeds)
    if output_path:
        write_generation(df, f"{output_path.rstrip('/')}/cluster-0")
    return df


def kmeans_multi_model_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance every finished model by one step in a single pass over the points.

    Each finished model with a valid generation 0 becomes one entry of a small
    table keyed by data set; every
    point meets all models of its data set inside its row, and one aggregate
    groups by (model_id, cluster_id).  A point may serve several models.
    """
    lines = read_table(spark, tables_dir, "centroid_lines")
    models = read_table(spark, tables_dir, "cluster_models").filter(F.col("status") == "done")
    checks = generation_checks(lines.filter(F.col("generation") == 0)).filter("valid")
    rows = centre_rows(lines.filter(F.col("generation") == 0))
    model_centres = (rows.join(checks.select("model_id", "dim"), "model_id")
                     .groupBy("model_id", "dim")
                     .agg(F.array_sort(F.collect_list(F.struct("cluster_id", "center")))
                          .alias("centres")))
    table = models.select("model_id", "dataset").join(model_centres, "model_id")
    by_dataset = small_table(table.groupBy("dataset").agg(F.collect_list(F.struct(
        "model_id", F.lit("euclidean").alias("distance"), "centres")).alias("models")))
    pts = (read_table(spark, tables_dir, "point_vectors")
           .select("point_id", "dataset", "features").dropDuplicates(["point_id"]))
    assigned = label_by_key(pts, by_dataset, "dataset")
    return cluster_sums(assigned.select("model_id", "cluster_id", "features"),
                        keys=("model_id", "cluster_id"))
