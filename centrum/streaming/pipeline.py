"""Micro-batch plumbing shared by the streaming jobs.

A table is read as a file stream in which copies of a row may be re-sent, in any order.
``run_stream`` keeps the earliest copy of every key in Spark's keyed streaming state, and
hands each micro-batch only the rows that are now the earliest: new keys, and corrections
where an earlier copy was read after a later one.  No batch reads what earlier ones wrote.

Everything else lies in Parquet folders under one state directory on shared storage (by
default below ``spark.checkpoint.dir``):

* ``checkpoint/``         - Spark's offsets, commit log and keyed state.
* ``amended/batch=<n>/``  - the keys that batch n corrected.
* ``<output>/batch=<n>/`` - each job's rows of that batch.

A replayed batch rewrites only its own folders with the same rows, so a restart neither loses
nor repeats anything.  ``read_standing`` reads an output without the rows that were corrected
later; results that combine rows are computed from it, so they equal those of a batch job over
the same table whatever the order of its files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators.kmeans import persisted
from centrum.session import scratch_path


# Files that one micro-batch reads at most.
FILES_PER_BATCH = 256


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read a table (a Parquet file or a folder of them) as a file stream."""
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    # A glob lets the file source accept a single file as well as a folder.
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
            .option("basePath", base)
            .parquet(f"{base}/{name}.parque[t]"))


def batch_folder(state_dir: str, output: str, batch_id: int) -> str:
    return f"{state_dir}/{output}/batch={batch_id}"


def write_batch(df: DataFrame, state_dir: str, output: str, batch_id: int) -> None:
    """Write one batch's rows, replacing whatever a failed attempt left."""
    df.write.mode("overwrite").parquet(batch_folder(state_dir, output, batch_id))


def read_output(spark: SparkSession, state_dir: str, output: str, schema: str,
                keep_batch: bool = False) -> DataFrame:
    """All batches of one output (empty, with ``schema``, before the first)."""
    try:
        rows = spark.read.parquet(f"{state_dir}/{output}")
        return rows if keep_batch else rows.drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def earliest_copies(source: DataFrame, key: str, order: str) -> DataFrame:
    """A stream of the rows that became the earliest of their key (by ``order``), with
    ``amends``: whether another copy stood before.  For output mode ``update``."""
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is replayed
    read = source.withColumn("_read", now)
    state = read.groupBy(key).agg(F.min_by(F.struct(*read.columns), order).alias("_row"),
                                  F.min("_read").alias("_from"), F.max("_read").alias("_to"))
    return (state.filter(F.col("_row._read") == now)
            .select(*(F.col(f"_row.{c}").alias(c) for c in source.columns),
                    ((F.col("_from") != now) | (F.col("_to") != now)).alias("amends")))


def read_standing(spark: SparkSession, state_dir: str, output: str, schema: str,
                  key: str) -> DataFrame:
    """All batches of one output, without rows that a later batch amended."""
    rows = read_output(spark, state_dir, output, f"{schema}, batch int", keep_batch=True)
    amended = (read_output(spark, state_dir, "amended", f"{key} bigint, batch int", keep_batch=True)
               .groupBy(key).agg(F.max("batch").alias("_since")))
    return (rows.join(amended, key, "left")
            .filter(F.col("_since").isNull() | (F.col("batch") >= F.col("_since")))
            .drop("batch", "_since"))


def run_stream(spark: SparkSession, source: DataFrame, key: str, order: str,
               handle: Callable[[DataFrame, int], None], state_dir: str) -> None:
    """Process everything the source holds now, batch by batch, then stop.

    ``handle`` gets each batch's rows that are now the earliest of their key.  Re-running
    with the same ``state_dir`` resumes after the last committed batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            write_batch(rows.filter("amends").select(key), state_dir, "amended", batch_id)
            handle(rows.drop("amends"), batch_id)

    query = (earliest_copies(source, key, order).writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def new_state_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else scratch_path(spark, job)
