"""How devices move between a model's clusters from one reading to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.operators.joins import small_table
from centrum.operators.multi import label_by_key
from centrum.plans.evaluation import final_model_table
from centrum.sources.tables import read_table

_HOUR = 3_600_000_000  # microseconds


def count_moves(readings: DataFrame) -> DataFrame:
    """Moves between neighbouring readings of a source: ``model_id, from_cluster, to_cluster,
    moves, sources``, from ``model_id, source, observed_at, point_id, cluster_id``.

    Readings are ordered within hours.  From each hour only the first and the last reading
    meet those of the next one, so that no task holds all readings of a busy source.
    """
    hour = F.floor(F.unix_micros("observed_at") / _HOUR)
    # Dealt by hand, so that both uses below share one shuffle and labels are computed once.
    dealt = (readings.select("model_id", "source", hour.alias("hour"), "observed_at", "point_id", "cluster_id")
             .repartition("model_id", "source", "hour"))
    inside = dealt.select("model_id", "source", F.col("cluster_id").alias("from_cluster"), F.lead("cluster_id").over(
        Window.partitionBy("model_id", "source", "hour").orderBy("observed_at", "point_id")).alias("to_cluster"))
    reading = F.struct("observed_at", "point_id", "cluster_id")
    hours = dealt.groupBy("model_id", "source", "hour").agg(F.min(reading).alias("first"), F.max(reading).alias("last"))
    between = hours.select("model_id", "source", F.col("last.cluster_id").alias("from_cluster"), F.lead(
        "first.cluster_id").over(Window.partitionBy("model_id", "source").orderBy("hour")).alias("to_cluster"))
    return (inside.unionAll(between).filter("to_cluster is not null")
            .groupBy("model_id", "source", "from_cluster", "to_cluster").agg(F.count("*").alias("n"))
            .groupBy("model_id", "from_cluster", "to_cluster")
            .agg(F.sum("n").alias("moves"), F.count("*").alias("sources")))


def source_cluster_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how devices move between the clusters of every finished model from one reading
    to the next, staying included, to tell usual changes of state from rare ones.

    ``share`` is the part of all moves from the same cluster.  Readings without a source or
    a time, and those that the model cannot label, are passed over.
    """
    models = small_table(final_model_table(spark, tables_dir).groupBy("dataset").agg(F.collect_list(F.struct(
        "model_id", F.lit("euclidean").alias("distance"), "centres")).alias("models")))
    points = (read_table(spark, tables_dir, "point_vectors")
              .select("point_id", "dataset", "source", "observed_at", "features").dropDuplicates(["point_id"])
              .filter("source is not null and observed_at is not null"))
    leaving = F.sum("moves").over(Window.partitionBy("model_id", "from_cluster"))
    return count_moves(label_by_key(points, models, "dataset")).withColumn("share", F.col("moves") / leaving)
