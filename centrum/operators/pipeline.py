"""The whole clustering run in one call: seed, fit, label.

``kmeans_pipeline`` works on any DataFrame of vectors; ``run_text_job`` is the
path-to-path form of a run: it reads a folder of
comma-separated point files, saves every generation of centres as
``cluster-<i>/`` text and the labelled lines as ``clusteredInstances/``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.assign import DistanceLike, classify_points
from centrum.operators.kmeans import (
    FitResult,
    kmeans_fit,
    most_frequent_length,
    persisted,
    seed_by_hash,
    valid_vector,
)
from centrum.sources.centroid_text import (
    Centres,
    centres_frame,
    collect_centres,
    read_centroid_dir,
    write_generation,
)
from centrum.sources.folders import refuse_existing
from centrum.sources.point_text import labelled_line, read_point_files, write_labelled_lines


@dataclass
class PipelineResult:
    """Every generation of the fit, the labelled rows and the rejected rows."""

    fit: FitResult
    labelled: DataFrame
    rejected: DataFrame


def kmeans_pipeline(points: DataFrame, k: int, iterations: int, seed: int,
                    label_with: str = "previous", distance: DistanceLike = None,
                    features: str = "features", key: str = "point_id",
                    seeds: Centres | None = None) -> PipelineResult:
    """Seed (unless ``seeds`` are given), run ``iterations`` steps and label.

    Starting centres are k distinct valid vectors of the most frequent length,
    picked repeatably from ``seed`` and each row's ``key``.  Labels come from
    generation N-1 (``label_with='previous'``, what a text run writes) or
    N (``'final'``).  Rows keep all their columns and gain ``cluster_id`` and
    ``distance``; rows that cannot be assigned are returned with a reason.
    """
    if k < 1 or iterations < 1:
        raise ValueError("k and iterations must be at least 1")
    with persisted(points) as pts:
        if seeds is None:
            length = most_frequent_length(pts.select(features), features=features).first()
            if length is None:
                raise ValueError("no vectors to cluster")
            cands = pts.filter(valid_vector(F.col(features), int(length.d)))
            seeds = seed_by_hash(cands.select(key, features), k, seed, features, key)
        fit = kmeans_fit(pts, seeds, iterations, distance=distance, features=features)
    labeller = fit.labelling_generation(label_with.strip().lower() == "final")
    classified = classify_points(points, labeller, labeller.dim, features, distance)
    return PipelineResult(fit,
                          classified.filter(F.col("reason").isNull()).drop("reason"),
                          classified.filter(F.col("reason").isNotNull())
                          .drop("cluster_id", "distance"))


def run_text_job(spark: SparkSession, input_path: str, output_path: str, k: int,
                 iterations: int, seed: int = 0, label_with: str = "previous",
                 strict: bool = True, distance: DistanceLike = None,
                 seeds_path: str | None = None) -> PipelineResult:
    """A whole run from text to text.

    Reads every point file below ``input_path``; writes the seeds to
    ``cluster-0/``, generation i to ``cluster-<i>/`` (``id,count,c1,...,cd``),
    and each assignable line followed by ``,<cluster id>`` to
    ``clusteredInstances/``.  An existing output folder is refused.  The run starts from
    the centres saved in the folder ``seeds_path``, if given, whatever ``k`` is.  With
    ``strict`` a line that does not parse stops the job;
    otherwise such lines are left out and returned among the rejected rows.
    """
    refuse_existing(spark, output_path)
    seeds = collect_centres(read_centroid_dir(spark, seeds_path), seeds_path) if seeds_path else None
    lines = read_point_files(spark, input_path)
    if strict:
        bad = lines.filter(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"{bad[0].file_path}: line {bad[0].line!r} is {bad[0].reason}")
    # A line's identity for seeding: its file and its text.
    points = (lines.filter(F.col("reason").isNull())
              .withColumn("point_id", F.xxhash64("file_path", "line")))
    result = kmeans_pipeline(points, k, iterations, seed, label_with, distance, seeds=seeds)
    base = output_path.rstrip("/")
    for i, gen in enumerate(result.fit.generations):
        write_generation(centres_frame(spark, gen), f"{base}/cluster-{i}")
    write_labelled_lines(result.labelled.withColumn("labeled_line", labelled_line()),
                         f"{base}/clusteredInstances")
    if not strict:
        rejected = lines.filter(F.col("reason").isNotNull()).select("file_path", "line", "reason")
        result = PipelineResult(result.fit, result.labelled,
                                rejected.unionByName(result.rejected.select(
                                    "file_path", "line", "reason")))
    return result
