"""Labelling stored points with a saved model: nearest centre and distance,
rejected points with reasons, other distances, and label comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.vectors import euclidean_distance
from centrum.operators.assign import attach_centre, classify_points, label_points, nearest
from centrum.plans.common import model_scope, resolve_model
from centrum.sources.centroid_text import (
    centres_frame,
    load_generation,
)
from centrum.sources.tables import dataset_points, read_table


def nearest_centroid_distance(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                              generation: int | None = None) -> DataFrame:
    """Every assignable point of the model's data set with its nearest centre in
    the generation (by default the last, ``iterations``) and the distance."""
    scope = model_scope(spark, tables_dir, model_id, generation)
    return label_points(scope.points, scope.centres).select(
        "point_id", "cluster_id", "distance")


def reject_unassignable_points(spark: SparkSession, tables_dir: str,
                               model_id: int | None = None, generation: int | None = None,
                               output_path: str | None = None) -> DataFrame:
    """The points a generation cannot label, each with the first reason that
    applies: null_vector, wrong_dimension, null_element or no_finite_distance.
    With ``output_path`` the rejects are also written as a side table."""
    scope = model_scope(spark, tables_dir, model_id, generation)
    rejects = (classify_points(scope.points, scope.centres, scope.centres.dim)
               .filter(F.col("reason").isNotNull()).select("point_id", "reason"))
    if output_path:
        rejects.write.mode("errorifexists").parquet(output_path)
        return spark.read.parquet(output_path)
    return rejects


def _assign_with(spark, tables_dir, model_id, generation, distance) -> DataFrame:
    scope = model_scope(spark, tables_dir, model_id, generation)
    return label_points(scope.points, scope.centres, distance=distance).select(
        "point_id", "cluster_id", "distance")


def assign_manhattan(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                     generation: int | None = None) -> DataFrame:
    """Assignment under Manhattan distance, sum |x_j - c_j|."""
    return _assign_with(spark, tables_dir, model_id, generation, "manhattan")


def assign_cosine(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                  generation: int | None = None) -> DataFrame:
    """Assignment under cosine distance, 1 - x.c / (|x| |c|); a zero or
    non-finite norm leaves the distance undefined."""
    return _assign_with(spark, tables_dir, model_id, generation, "cosine")


def attach_assigned_centre(spark: SparkSession, tables_dir: str,
                           model_id: int | None = None) -> DataFrame:
    """Label points with generation N-1, then attach the centre and count that
    generation N saved for that cluster (nulls when the cluster vanished)."""
    scope = model_scope(spark, tables_dir, model_id, offset_from_last=1)
    lines = read_table(spark, tables_dir, "centroid_lines")
    final = load_generation(spark, lines, scope.request.model_id, scope.generation + 1)
    labelled = label_points(scope.points, scope.centres, distance_col=None)
    return attach_centre(labelled.select("point_id", "cluster_id"),
                         centres_frame(spark, final)).select(
        "point_id", "cluster_id", "num_points", "center")


def distance_to_query_vector(spark: SparkSession, tables_dir: str, dataset: str | None = None,
                             query: list[float] | None = None) -> DataFrame:
    """Euclidean distance of every stored point of a data set to one query
    vector.  By default the data set of the first finished request and the
    centre of its cluster 1 in generation 0.  Null for a null vector, a null
    element or another length."""
    if dataset is None or query is None:
        req = resolve_model(spark, tables_dir, None)
        seeds = load_generation(spark, read_table(spark, tables_dir, "centroid_lines"),
                                req.model_id, 0)
        dataset = dataset or req.dataset
        query = query or list(seeds.centre_map()[1])
    pts = dataset_points(spark, tables_dir, dataset)
    q = F.array(*[F.lit(float(v)) for v in query])
    return pts.select("point_id", euclidean_distance(F.col("features"), q).alias("distance"))


def label_generation_changes(spark: SparkSession, tables_dir: str,
                             model_id: int | None = None) -> DataFrame:
    """How labels by generation N-1 (what the job writes) differ from labels by
    generation N, as counts per (cluster_prev, cluster_final) pair."""
    scope = model_scope(spark, tables_dir, model_id, offset_from_last=1)
    lines = read_table(spark, tables_dir, "centroid_lines")
    final = load_generation(spark, lines, scope.request.model_id, scope.generation + 1)
    # A generator computes both arg-mins once per row; a filter on its output
    # stays above it instead of re-evaluating them.
    pairs = scope.points.select(F.explode(F.array(F.struct(
        nearest("features", scope.centres)["cluster_id"].alias("cluster_prev"),
        nearest("features", final)["cluster_id"].alias("cluster_final")))).alias("_p")
    ).select("_p.cluster_prev", "_p.cluster_final")
    return (pairs.filter(F.col("cluster_prev").isNotNull() & F.col("cluster_final").isNotNull())
            .groupBy("cluster_prev", "cluster_final").agg(F.count(F.lit(1)).alias("points"))
            .withColumn("changed", F.col("cluster_prev") != F.col("cluster_final")))
