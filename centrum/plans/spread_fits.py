"""Fitting every clustering request from starting centres spread over its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.vectors import has_null_element, is_finite, squared_norm
from centrum.operators.joins import local_table
from centrum.operators.kmeans import most_frequent_length, persisted
from centrum.operators.multi import fit_models, folder_model_table, label_by_folder, model_groups
from centrum.operators.spread import spread_starts
from centrum.plans.point_files import write_generations
from centrum.sources.folders import refuse_existing
from centrum.sources.tables import ClusterRequest, read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable stored points of every data set's most frequent vector length."""
    features = F.col("features")
    points = (read_table(spark, tables_dir, "point_vectors")
              .select("point_id", F.col("dataset").alias("input_path"), "features").dropDuplicates(["point_id"])
              .filter(features.isNotNull() & (F.size(features) > 0) & ~has_null_element(features))
              .filter(is_finite(squared_norm(features))))
    lengths = most_frequent_length(points, ["input_path"])
    return points.join(lengths, "input_path").filter(F.size("features") == F.col("d")).drop("d")


def _problem(req: ClusterRequest) -> str | None:
    if (req.k or 0) < 1:
        return "no_cluster_count"
    if (req.iterations or 0) < 1:
        return "no_iterations"
    return None if req.distance_name == "euclidean" else "not_euclidean"


def fit_from_spread_centres(spark: SparkSession, tables_dir: str,
                            output_root: str | None = None) -> DataFrame:
    """Fit every Euclidean clustering request on the stored points of its data set, from
    centres spread over them (``operators.spread``), and keep every generation.

    Random starts often end in a poor fit; these begin within a small factor of the best
    sum of squared errors.  All requests advance together in shared passes.

    With ``output_root``, which must be new, each request's generations are written as text
    under ``<output_root>/model-<id>/cluster-<i>/``, the labelled points to
    ``<output_root>/labels``, and requests that cannot be fitted, with the reason, to
    ``<output_root>/not_fitted``.
    """
    if output_root:
        refuse_existing(spark, output_root)
    fields = list(ClusterRequest.__dataclass_fields__)
    every = {r.model_id: ClusterRequest(**r.asDict())
             for r in read_table(spark, tables_dir, "cluster_models").select(*fields).collect()}
    problems = {m: _problem(r) for m, r in every.items()}
    reqs = {m: r for m, r in every.items() if problems[m] is None}
    folders = {m: r.dataset for m, r in reqs.items()}
    with persisted(_points(spark, tables_dir)) as points:
        with persisted(points.groupBy("input_path", "features").agg(F.count("*").alias("n"))) as vectors:
            starts = spread_starts(spark, vectors, {m: r.k for m, r in reqs.items()},
                                   {m: r.init_salt for m, r in reqs.items()}, folders)
        history = fit_models(spark, points, starts, {m: reqs[m].iterations for m in starts}, folders)
        if output_root:
            root = output_root.rstrip("/")
            for m, generations in history.items():
                write_generations(spark, generations, f"{root}/model-{m}")
            labellers = {m: g[-1 if reqs[m].label_final else -2] for m, g in history.items()}
            for part in model_groups(labellers) if labellers else []:
                (label_by_folder(points, folder_model_table(spark, part, folders))
                 .select("model_id", "point_id", "cluster_id").write.mode("append").parquet(f"{root}/labels"))
            local_table(spark, [(m, problems[m] or "too_few_vectors") for m in every if m not in starts],
                        "model_id bigint, reason string").write.parquet(f"{root}/not_fitted")
    rows = [(m, i, c, n, list(v)) for m, generations in history.items() for i, g in enumerate(generations)
            for c, n, v in zip(g.ids, g.counts, g.centers, strict=True)]
    return local_table(spark, rows, "model_id bigint, generation int, cluster_id int, num_points bigint, "
                                    "center array<double>")
