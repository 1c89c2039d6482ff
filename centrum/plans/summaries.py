"""Per-shard cluster summaries: merging ``(count, mean)`` records without
rescanning points, daily roll-ups, validation, and folding summaries or newly
sent points into a finished model's latest centres.

Merging is associative: a mean is carried as ``(n, sum of n * c)``, so any split
of the input merges to the same result.  Every merge is one ``groupBy`` whose
partial aggregation runs before the shuffle, with one sum per coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.textform import centre_line
from centrum.operators.aggregates import divide_array, vector_sums
from centrum.operators.assign import label_points
from centrum.operators.joins import small_table
from centrum.plans.common import unique_events
from centrum.sources.centroid_text import (
    centre_rows,
    generation_checks,
    last_complete_generation,
)
from centrum.sources.folders import refuse_existing, write_text_folders
from centrum.sources.tables import read_table


def clean_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per summary_id (repeats are copies), real clusters only (id >= 1)."""
    return (read_table(spark, tables_dir, "cluster_summaries")
            .dropDuplicates(["summary_id"])
            .filter(F.col("cluster_id") >= 1))


def merge_summaries(summaries: DataFrame, keys: tuple[str, ...] = ("model_id", "cluster_id"),
                    day_key: str | None = None, with_shards: bool = False) -> DataFrame:
    """Merge ``(num_points, center)`` rows per ``keys`` (and ``day_key``).

    A row counts if ``num_points > 0``, its centre is non-null and its length is
    the most frequent length among the non-null centres of its ``keys`` group
    (ties: the smaller).  Returns ``num_points``, ``center`` (the weighted mean),
    ``rows_merged`` and, when ``with_shards``, ``shards`` (distinct shards
    among counting rows; a distinct count costs an extra expansion, so it is
    only computed on request).

    Per (group, length) the job counts centres and sums ``n * c`` element by
    element; the length to keep is chosen afterwards on that small result.
    """
    group = list(keys) + ([day_key] if day_key else [])
    cand = (F.col("num_points") > 0) & F.col("center").isNotNull()
    with_len = summaries.filter(F.col("center").isNotNull()).withColumn("len", F.size("center"))
    shards = ([F.count_distinct(F.when(cand, F.col("shard"))).alias("shards")]
              if with_shards else [])
    per_len = with_len.groupBy(*group, "len").agg(
        F.count(F.lit(1)).alias("freq"), F.sum(F.when(cand, F.col("num_points"))).alias("n"),
        F.count(F.when(cand, F.lit(1))).alias("rows_merged"), *shards)
    sums = vector_sums(with_len.filter(cand), [*group, "len"], "center",
                       weight=F.col("num_points"), rows_as="_rows")
    freq = (per_len.groupBy(*keys, "len").agg(F.sum("freq").alias("f")) if day_key
            else per_len.select(*keys, "len", F.col("freq").alias("f")))
    mode = (freq.groupBy(*keys)
            .agg(F.max_by("len", F.struct(F.col("f"), -F.col("len"))).alias("len")))
    chosen = per_len.join(mode, [*keys, "len"]).filter(F.col("rows_merged") > 0)
    return (chosen.join(sums, [*group, "len"])
            .select(*group, F.col("n").cast("bigint").alias("num_points"),
                    divide_array(F.col("sums"), F.col("n")).alias("center"),
                    F.col("rows_merged").cast("bigint"),
                    *([F.col("shards").cast("bigint")] if with_shards else [])))


def merge_cluster_summaries(spark: SparkSession, tables_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """One count and weighted mean per (model, cluster) from per-shard summaries.

    With ``output_path`` the merged table is written there and the rows left
    out for a null or odd-length centre go to ``<output_path>_left_out``.
    """
    s = clean_summaries(spark, tables_dir)
    merged = merge_summaries(s).select("model_id", "cluster_id", "num_points", "center",
                                       "rows_merged")
    if output_path:
        base = output_path.rstrip("/")
        merged.write.mode("errorifexists").parquet(base)
        mode = (s.filter(F.col("center").isNotNull())
                .groupBy("model_id", "cluster_id", F.size("center").alias("len")).count()
                .groupBy("model_id", "cluster_id")
                .agg(F.max_by("len", F.struct(F.col("count"), -F.col("len"))).alias("len")))
        (s.join(mode, ["model_id", "cluster_id"], "left")
         .filter(F.col("center").isNull() | (F.size("center") != F.col("len")))
         .withColumn("reason", F.when(F.col("center").isNull(), F.lit("null_center"))
                     .otherwise(F.lit("odd_length")))
         .drop("len").write.mode("errorifexists").parquet(f"{base}_left_out"))
        return spark.read.parquet(base)
    return merged


def daily_summary_rollup(spark: SparkSession, tables_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """One count and weighted mean per (model, cluster, day), with the number
    of shards that contributed.  The centre length is chosen per (model,
    cluster) over all days, so daily results merge to the all-days result.

    With ``output_path`` the result is written partitioned by summary_date,
    replacing only the days being written (dynamic partition overwrite).
    """
    s = clean_summaries(spark, tables_dir)
    out = merge_summaries(s, day_key="summary_date", with_shards=True).select(
        "model_id", "cluster_id", "summary_date", "num_points", "center", "shards")
    if output_path:
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("summary_date").parquet(output_path))
    return out


def _generation0_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "centroid_lines").filter(F.col("generation") == 0)
    return (centre_rows(lines).filter("parsed").groupBy("model_id")
            .agg(F.count_distinct(F.size("center")).alias("_n"),
                 F.min(F.size("center")).alias("_d"))
            .select("model_id", F.when(F.col("_n") == 1, F.col("_d")).alias("gen0_dim")))


def validate_cluster_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rows, repeated rows, and (over distinct summary ids) rows
    without a cluster, beyond the request's k, empty, with a null centre, with
    a centre of another length than generation 0, or with non-finite values."""
    raw = read_table(spark, tables_dir, "cluster_summaries")
    per_id = raw.groupBy("summary_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct("model_id", "cluster_id", "num_points", "center")).alias("r"))
    models = read_table(spark, tables_dir, "cluster_models").select("model_id", "k")
    dims = _generation0_dims(spark, tables_dir)
    j = (per_id.select("copies", "r.*")
         .join(small_table(models), "model_id", "left")
         .join(small_table(dims), "model_id", "left"))
    c = F.col("center")

    def count_if(cond: Column) -> Column:
        return F.sum(F.coalesce(cond, F.lit(False)).cast("bigint"))

    return j.groupBy("model_id").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        count_if(F.col("cluster_id") < 1).alias("no_cluster"),
        count_if(F.col("cluster_id") > F.col("k")).alias("unknown_cluster"),
        count_if(F.col("num_points") == 0).alias("empty"),
        count_if(c.isNull() & (F.col("num_points") > 0)).alias("null_center"),
        F.when(F.max(F.col("gen0_dim").isNull().cast("int")) == 0,
               count_if(c.isNotNull() & (F.size(c) != F.col("gen0_dim"))))
        .alias("odd_length"),
        count_if(c.isNotNull() & ~F.forall(c, lambda x: F.coalesce(
            (x < F.lit(float("inf"))) & (x > F.lit(float("-inf"))), F.lit(True))))
        .alias("not_finite"))


def base_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished models' latest complete generations that are usable (unique
    ids, one dimension): one row per cluster with ``model_id, generation,
    cluster_id, num_points, center, dim``."""
    lines = read_table(spark, tables_dir, "centroid_lines")
    done = (read_table(spark, tables_dir, "cluster_models")
            .filter(F.col("status") == "done").select("model_id"))
    last = (last_complete_generation(lines).join(done, "model_id")
            .withColumnRenamed("last_complete", "generation"))
    ok = (generation_checks(lines).join(last, ["model_id", "generation"])
          .filter(~F.col("repeated_id") & (F.col("dims") == 1))
          .select("model_id", "generation", "dim"))
    return (centre_rows(lines).filter("parsed").join(small_table(ok), ["model_id", "generation"])
            .select("model_id", "generation", "cluster_id", "num_points", "center", "dim"))


def model_centre_table(base: DataFrame) -> DataFrame:
    """One row per model with its centres as an array."""
    return small_table(base.groupBy("model_id", "dim").agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "center"))).alias("centres")))


def fold_into_base(base: DataFrame, additions: DataFrame) -> DataFrame:
    """Combine base clusters (n, c) with additions (``m`` points with
    element-wise sums ``sums``): ``n + m`` and ``(n c + s) / (n + m)``;
    clusters without additions keep n and c."""
    j = (base.join(additions, ["model_id", "cluster_id"], "left")
         .withColumnRenamed("num_points", "_n").withColumnRenamed("center", "_c"))
    m = F.coalesce(F.col("m"), F.lit(0))
    total = F.col("_n") + m
    new_c = F.zip_with("_c", "sums", lambda c, s: (F.col("_n") * c + s) / total)
    return j.select("model_id", "cluster_id", total.cast("bigint").alias("num_points"),
                    F.when(F.col("m").isNull() | (m == 0), F.col("_c"))
                    .otherwise(new_c).alias("center"))


def apply_summaries_to_models(spark: SparkSession, tables_dir: str,
                              output_path: str | None = None) -> DataFrame:
    """Fold merged per-shard summaries into each finished model's latest
    centres, weighting old and new by their counts.  With ``output_path`` the
    result is written as the next generation's text under
    ``<output_path>/<model_id>/cluster-<generation>/`` with a success marker, leaving
    the base generation unchanged."""
    base = base_models(spark, tables_dir)
    keys = base.select("model_id", "cluster_id", "dim")
    s = (clean_summaries(spark, tables_dir)
         .join(small_table(keys), ["model_id", "cluster_id"])
         .filter((F.col("num_points") > 0) & F.col("center").isNotNull()
                 & (F.size("center") == F.col("dim"))))
    adds = vector_sums(s, ["model_id", "cluster_id"], "center", weight=F.col("num_points"),
                       rows_as="_rows", totals={"m": F.col("num_points")})
    out = fold_into_base(base, adds)
    if output_path:
        _write_next_generation(out, base, output_path)
    return out


def _write_next_generation(out: DataFrame, base: DataFrame, output_path: str) -> None:
    refuse_existing(out.sparkSession, output_path)
    gens = base.select("model_id", (F.col("generation") + 1).alias("g")).distinct()
    write_text_folders(out.join(gens, "model_id").select(
        F.concat("model_id", F.lit("/cluster-"), "g").alias("folder"),
        F.col("cluster_id").alias("position"),
        centre_line(F.col("cluster_id"), F.col("num_points"), F.col("center")).alias("value")),
        output_path)


def observe_points_running_mean(spark: SparkSession, tables_dir: str,
                                output_path: str | None = None) -> DataFrame:
    """Fold newly sent points into each finished model's latest centres.

    Each stream event counts once (its earliest arrival).  Valid points go to
    their nearest base centre; a cluster that receives m points with sum s
    becomes ``(n + m, (n c + s) / (n + m))``, the same as observing them one at
    a time.  With ``output_path`` the result is written as the next generation.
    """
    base = base_models(spark, tables_dir)
    table = model_centre_table(base)
    events = unique_events(read_table(spark, tables_dir, "point_stream")).select(
        "model_id", "features")
    joined = events.join(table, "model_id")
    labelled = label_points(joined, "centres", distance_col=None)
    adds = vector_sums(labelled, ["model_id", "cluster_id"], "features", rows_as="m")
    out = fold_into_base(base, adds)
    if output_path:
        _write_next_generation(out, base, output_path)
    return out

