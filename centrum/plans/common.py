"""Shared set-up of the named jobs: which model, which generation, which points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.centroid_text import Centres, load_generation
from centrum.sources.tables import (
    ClusterRequest,
    dataset_points,
    first_done_model,
    load_request,
    read_table,
)


@dataclass
class ModelScope:
    """A clustering request, one saved generation of its centres and the stored
    points of its data set (one row per point_id)."""

    request: ClusterRequest
    generation: int
    centres: Centres
    points: DataFrame


def resolve_model(spark: SparkSession, tables_dir: str, model_id: int | None) -> ClusterRequest:
    """The named request, or by default the finished one with the smallest id."""
    mid = first_done_model(spark, tables_dir) if model_id is None else model_id
    return load_request(spark, tables_dir, mid)


def model_scope(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                generation: int | None = None, offset_from_last: int = 0,
                columns: tuple[str, ...] = ("point_id", "features")) -> ModelScope:
    """Load a request, its generation ``generation`` (by default the request's
    ``iterations - offset_from_last``) and its data set's points."""
    req = resolve_model(spark, tables_dir, model_id)
    if generation is None:
        if req.iterations is None:
            raise ValueError(f"model {req.model_id} has no iteration count")
        generation = req.iterations - offset_from_last
    centres = load_generation(spark, read_table(spark, tables_dir, "centroid_lines"),
                              req.model_id, generation)
    points = dataset_points(spark, tables_dir, req.dataset, columns)
    return ModelScope(req, generation, centres, points)


def unique_events(stream_rows: DataFrame) -> DataFrame:
    """Batch form of the stream's de-duplication: per event_id, the row with the
    earliest arrival (rows equal in event_id and arrival_time are copies)."""
    cols = stream_rows.columns
    earliest = F.min_by(F.struct(*cols), F.col("arrival_time"))
    return (stream_rows.groupBy("event_id").agg(earliest.alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))
