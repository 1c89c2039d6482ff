"""Element-wise sums of vector columns per group.

A vector column is exploded with its element index and summed per
``(group, index)``: one narrow expansion feeding a hash aggregate with partial
aggregation before the shuffle, whatever the vectors' length.  (One aggregate
column per coordinate is far slower for long vectors, and cannot serve groups
of different lengths.)  A second, small aggregate gathers each group's at most
``d`` sums back into an array in index order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_sums(df: DataFrame, keys: Sequence[str], vector: str,
                weight: Column | None = None, rows_as: str = "n",
                sums_as: str = "sums", totals: dict[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``: ``rows_as`` (rows with a non-empty vector),
    ``sums_as`` (the array of element-wise sums of ``weight * vector``, weight 1
    by default) and, for each entry of ``totals``, the sum of that per-row
    column.  Null elements are skipped as SQL sums skip them; NaN and infinities
    propagate."""
    totals = totals or {}
    w = F.lit(1.0) if weight is None else weight.cast("double")
    exploded = df.select(*keys, w.alias("_w"), *[c.alias(f"_t_{n}") for n, c in totals.items()],
                         F.posexplode(vector).alias("_j", "_x"))
    first = F.col("_j") == 0
    per = (exploded.groupBy(*keys, "_j")
           .agg(F.sum(F.col("_w") * F.col("_x")).alias("_s"),
                F.count(F.lit(1)).alias("_n"),
                *[F.sum(F.when(first, F.col(f"_t_{n}"))).alias(f"_t_{n}") for n in totals]))
    return (per.groupBy(*keys)
            .agg(F.max(F.when(first, F.col("_n"))).alias(rows_as),
                 *[F.max(F.when(first, F.col(f"_t_{n}"))).alias(n) for n in totals],
                 F.array_sort(F.collect_list(F.struct("_j", "_s"))).alias("_v"))
            .select(*keys, rows_as, *totals, F.transform("_v", lambda v: v["_s"]).alias(sums_as)))


def divide_array(arr: Column, by: Column) -> Column:
    """Each element of ``arr`` divided by ``by`` (a positive count)."""
    return F.transform(arr, lambda x: x / by)


def collect_vector_sums(df: DataFrame, keys: Sequence[str], vector: str,
                        totals: dict[str, Column] | None = None) -> dict[tuple, dict]:
    """Like ``vector_sums``, but the per-(group, coordinate) sums are collected
    and assembled on the driver: one shuffle fewer, for callers that need the
    result there anyway (each k-means step).  Only groups times coordinates
    rows are fetched, so the size is bounded by the model, not the data.

    Returns ``{group key tuple: {"n": rows, "sums": [...], <total>: value}}``.
    """
    totals = totals or {}
    exploded = df.select(*keys, *[c.alias(f"_t_{n}") for n, c in totals.items()],
                         F.posexplode(vector).alias("_j", "_x"))
    first = F.col("_j") == 0
    rows = (exploded.groupBy(*keys, "_j")
            .agg(F.sum("_x").alias("_s"), F.count(F.lit(1)).alias("_n"),
                 *[F.sum(F.when(first, F.col(f"_t_{n}"))).alias(f"_t_{n}") for n in totals])
            .collect())
    out: dict[tuple, dict] = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        g = out.setdefault(key, {"n": 0, "parts": {}})
        g["parts"][r["_j"]] = r["_s"]
        if r["_j"] == 0:
            g["n"] = r["_n"]
            for n in totals:
                g[n] = r[f"_t_{n}"]
    for g in out.values():
        parts = g.pop("parts")
        g["sums"] = [parts[j] for j in range(len(parts))]
    return out
