"""Per-cluster reports over the points a saved generation assigns: sizes,
tightness, ranges, spread, outliers, representatives, mixes by source and day,
and approximate quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.timeparts import utc_date
from centrum.operators.assign import label_points
from centrum.operators.joins import small_table
from centrum.plans.common import model_scope


def _labelled(spark, tables_dir, model_id, generation, offset=0, columns=("point_id", "features")):
    scope = model_scope(spark, tables_dir, model_id, generation, offset_from_last=offset,
                        columns=columns)
    return scope, label_points(scope.points, scope.centres)


def cluster_sizes(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                  generation: int | None = None) -> DataFrame:
    """Points each cluster of a generation (by default ``iterations - 1``)
    receives: the counts the next generation records.  Empty clusters give no row."""
    _, lab = _labelled(spark, tables_dir, model_id, generation, offset=1)
    return lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("num_points"))


def cluster_distance_stats(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                           generation: int | None = None) -> DataFrame:
    """Members, mean, largest and root-mean-square distance to the centre."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    d = F.col("distance")
    return lab.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"), F.avg(d).alias("mean_distance"),
        F.max(d).alias("max_distance"), F.sqrt(F.avg(d * d)).alias("rms_distance"))


def _per_dimension(lab: DataFrame, aggs) -> DataFrame:
    """Aggregates per (cluster, coordinate): the vectors are exploded with their
    index and grouped, with partial aggregation before the shuffle."""
    exploded = lab.select("cluster_id", F.posexplode("features").alias("dim", "x"))
    return exploded.groupBy("cluster_id", "dim").agg(
        F.count(F.lit(1)).alias("members"), *[f(F.col("x")).alias(n) for n, f in aggs])


def cluster_bounding_box(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                         generation: int | None = None) -> DataFrame:
    """Smallest and largest member value of each cluster in every dimension."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    return _per_dimension(lab, [("lo", F.min), ("hi", F.max)]).select(
        "cluster_id", "dim", "lo", "hi")


def cluster_dimension_variance(spark: SparkSession, tables_dir: str,
                               model_id: int | None = None,
                               generation: int | None = None) -> DataFrame:
    """Mean and population variance of each cluster in every dimension."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    return _per_dimension(lab, [("mean", F.avg), ("variance", F.var_pop)]).select(
        "cluster_id", "dim", "members", "mean", "variance")


def cluster_outliers(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                     generation: int | None = None, factor: float = 3.0) -> DataFrame:
    """Members farther than ``factor`` times their cluster's root-mean-square
    distance.  The per-cluster rms (at most k rows) is broadcast back to the
    labelled points, so no cluster, however large, lands in a single task."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    lab = lab.select("point_id", "cluster_id", "distance")
    rms = lab.groupBy("cluster_id").agg(
        F.sqrt(F.avg(F.col("distance") * F.col("distance"))).alias("rms"))
    return (lab.join(small_table(rms), "cluster_id")
            .filter((F.col("rms") > 0) & (F.col("distance") > F.lit(factor) * F.col("rms")))
            .select("point_id", "cluster_id", "distance",
                    (F.col("distance") / F.col("rms")).alias("ratio")))


def nearest_points_to_centre(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                             generation: int | None = None, top: int = 5) -> DataFrame:
    """The ``top`` members closest to each centre (ties by point_id), ranked.

    The rank filter lets Spark keep only ``top`` rows per cluster in every task
    before the shuffle, so a huge cluster costs no more than a small one.
    """
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    w = Window.partitionBy("cluster_id").orderBy("distance", "point_id")
    return (lab.select("cluster_id", "point_id", "distance")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("cluster_id", "rank", "point_id", "distance"))


def cluster_mix_by_source(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                          generation: int | None = None) -> DataFrame:
    """Assigned points per (source, cluster) and their share of the source."""
    _, lab = _labelled(spark, tables_dir, model_id, generation,
                       columns=("point_id", "features", "source"))
    counts = lab.groupBy("source", "cluster_id").agg(F.count(F.lit(1)).alias("points"))
    total = F.sum("points").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("points") / total)


def cluster_share_by_day(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                         generation: int | None = None) -> DataFrame:
    """Assigned points per (UTC day of observation, cluster) and their share of
    the day; a missing observation time is a day of its own."""
    _, lab = _labelled(spark, tables_dir, model_id, generation,
                       columns=("point_id", "features", "observed_at"))
    counts = (lab.groupBy(utc_date("observed_at").alias("day"), "cluster_id")
              .agg(F.count(F.lit(1)).alias("points")))
    total = F.sum("points").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("points") / total)


def approx_distance_quantiles(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                              generation: int | None = None, accuracy: int = 10_000
                              ) -> DataFrame:
    """Median and 95th percentile of member distance per cluster, from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    q = F.percentile_approx("distance", [0.5, 0.95], accuracy)
    return (lab.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("members"), q.alias("_q"))
            .select("cluster_id", "members", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def approx_distinct_vectors_per_cluster(spark: SparkSession, tables_dir: str,
                                        model_id: int | None = None,
                                        generation: int | None = None,
                                        rsd: float = 0.01) -> DataFrame:
    """Members and a HyperLogLog estimate of their distinct vectors per cluster
    (0.0 and -0.0 count as equal), never above the member count."""
    _, lab = _labelled(spark, tables_dir, model_id, generation)
    normal = F.transform("features", lambda x: x + F.lit(0.0))
    return (lab.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.approx_count_distinct(F.xxhash64(normal), rsd).alias("_d"))
            .select("cluster_id", "members",
                    F.least("_d", "members").cast("bigint").alias("distinct_vectors")))
