"""Access to the project's tables and its clustering-request registry.

Tables are Parquet files named ``<name>.parquet`` inside one folder; readers pass
that folder.  Column selection and filters on these DataFrames reach the Parquet
scan, so a job that needs two columns of one data set reads only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ClusterRequest:
    """One row of the clustering-request registry (``cluster_models``)."""

    model_id: int
    dataset: str
    k: int | None
    iterations: int | None
    init_salt: int
    distance: str | None
    label_with: str | None
    input_path: str
    output_path: str
    status: str

    @property
    def label_final(self) -> bool:
        """Label with generation N when ``label_with`` says ``final``, else N-1."""
        return (self.label_with or "").strip().lower() == "final"

    @property
    def distance_name(self) -> str:
        return "euclidean" if self.distance is None else self.distance.strip().lower()


_REQUEST_COLUMNS = ["model_id", "dataset", "k", "iterations", "init_salt", "distance",
                    "label_with", "input_path", "output_path", "status"]


def load_request(spark: SparkSession, tables_dir: str, model_id: int) -> ClusterRequest:
    """Fetch one request by id (a single-row lookup in the registry)."""
    rows = (read_table(spark, tables_dir, "cluster_models")
            .filter(F.col("model_id") == F.lit(model_id))
            .select(*_REQUEST_COLUMNS).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"model {model_id} is not in the registry")
    return ClusterRequest(**rows[0].asDict())


def first_done_model(spark: SparkSession, tables_dir: str) -> int:
    """The finished request with the smallest model_id, the default subject of
    single-model reports."""
    row = (read_table(spark, tables_dir, "cluster_models")
           .filter(F.col("status") == "done")
           .agg(F.min("model_id").alias("m")).first())
    if row is None or row.m is None:
        raise ValueError("the registry holds no finished request")
    return int(row.m)


def dataset_points(spark: SparkSession, tables_dir: str, dataset: str,
                   columns: tuple[str, ...] = ("point_id", "features")) -> DataFrame:
    """The stored points of one data set, one row per point_id.

    Rows sharing a point_id are copies of one delivery, so any one of them
    stands for the point.  The dataset filter and the column list reach the scan;
    the de-duplication shuffles only the selected columns, hashed on point_id.
    """
    cols = list(dict.fromkeys(("point_id",) + tuple(columns)))
    return (read_table(spark, tables_dir, "point_vectors")
            .filter(F.col("dataset") == F.lit(dataset))
            .select(*cols)
            .dropDuplicates(["point_id"]))
