"""Joining large tables to small ones without shuffling the large side."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A table of rows that the program holds, such as a model's centres.

    Spark knows its size, so it broadcasts the table in a join while it is small and
    shuffles it beyond.
    """
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return spark.createDataFrame(pa.Table.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, fields, strict=True)], schema=fields))


def small_table(df: DataFrame) -> DataFrame:
    """Compute a table expected to be small (one row per data set, model or cluster)
    once and keep it in Spark's cache.

    Spark then knows its size before it plans a join: it broadcasts the table up to
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it beyond.  Its rows never pass
    through the driver program.  ``spark.catalog.clearCache()`` frees it.
    """
    kept = df.persist()
    kept.count()
    return kept
