"""Nearest vectors through an inverted multi-index.

Vectors are cut in two halves, each quantised by its own k-means centroids; a pair of
centroids is a cell.  A query visits cells in the order of their summed distance to its
halves, taken from a heap, until they hold enough vectors.  Their exact distances then
decide.  How many are enough is measured when the index is fitted: the share of vectors
that holds ``RECALL`` of the true neighbours of sample queries.

Centroids are fitted to ``FIT_ROWS`` vectors at most.  Every vector is indexed, equal
ones once, and full cells are cut into parts of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIT_ROWS = 10_000
FIT_QUERIES = 200
RECALL = 0.97
LEAST_VISITED = 1_000
PART_ROWS = 10_000


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1), 0)


def _centroids(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = rows[rng.choice(len(rows), count, replace=False)].copy()
    for _ in range(12):
        nearest = _squares(rows, centres).argmin(1)
        for k in range(count):
            if (nearest == k).any():
                centres[k] = rows[nearest == k].mean(0)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    share: float     # of all vectors, to visit for each query

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each row's halves to all centroids of that half."""
        cut = self.left.shape[1]
        return _squares(rows[:, :cut], self.left), _squares(rows[:, cut:], self.right)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        left, right = self.halves(rows)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def visit(self, left: np.ndarray, right: np.ndarray) -> Iterator[int]:
        """All cells by rising summed distance to one query's halves."""
        a, b = np.argsort(left), np.argsort(right)
        heap = [(left[a[0]] + right[b[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(a[i]) * len(right) + int(b[j])
            if j + 1 < len(b):
                heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))


def fit(rows: np.ndarray, total: int, k: int, seed: int = 1) -> MultiIndex:
    """An index for ``total`` vectors, of which ``rows`` are a sample.  Cells hold about
    200 vectors each, up to 256 centroids a half."""
    rng, cut = np.random.default_rng(seed), max(1, rows.shape[1] // 2)
    count = int(np.clip(round((total / 200) ** 0.5), 1, min(256, len(rows))))
    index = MultiIndex(_centroids(rows[:, :cut], count, rng), _centroids(rows[:, cut:], count, rng), 1.0)
    if len(rows) <= 10 * k:
        return index
    queries = rng.choice(len(rows), min(FIT_QUERIES, len(rows)), replace=False)
    apart = _squares(rows[queries], rows)
    apart[np.arange(len(queries)), queries] = np.inf
    true, cells = np.argsort(apart, 1)[:, :k], index.cells(rows)
    sizes = np.bincount(cells, minlength=count ** 2)
    needed = []
    for left, right, own in zip(*index.halves(rows[queries]), true, strict=True):
        order = np.fromiter(index.visit(left, right), np.int64)
        before = np.zeros(count ** 2)
        before[order] = np.cumsum(sizes[order])
        needed.append(before[cells[own]] / len(rows))
    return MultiIndex(index.left, index.right, float(np.quantile(needed, RECALL)))


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return rows.reshape(len(column), -1 if len(column) else 0)


def nearest(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``queries`` is true, by Euclidean
    distance, its own key left out.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the distance, in double
    precision); equal distances rank by key.  Rows with a null key take no part, nor do
    vectors that are null, zero, hold null or non-finite components, or have another
    length than most.  Repeated rows count once.
    """
    value = F.col("vector")
    valid = (vectors.select(vectors[key].cast("long").alias("id"), queries.alias("asks"),
                            vectors[vector].cast("array<double>").alias("vector"))
             .filter("id is not null and vector is not null")
             .filter(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
             .filter(F.exists(value, lambda x: x != 0))
             .withColumn("same", F.xxhash64("vector")).dropDuplicates(["id", "same"]))
    lengths = (valid.groupBy(F.size("vector").alias("n")).count()
               .orderBy(F.desc("count"), "n").limit(1).collect())
    wide = lengths[0].n if lengths else 0
    valid = valid.filter(F.size("vector") == wide)
    # Of equal vectors only the k + 1 smallest keys can be among the nearest k of a row.
    ranked = valid.withColumn("place", F.row_number().over(Window.partitionBy("same").orderBy("id")))
    distinct = (ranked.filter(F.col("place") <= k + 1).groupBy("same")
                .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
                .checkpoint())
    asking = valid.filter("asks").select(F.col("id").alias("query_id"), F.col("same").alias("query"))
    total = distinct.count()
    sample = distinct.orderBy("same").limit(FIT_ROWS).select("vector").toPandas()
    if not total:
        return asking.select("query_id", F.lit(0).alias("rank"), F.col("query").alias(key),
                             F.lit(0.0).alias("score")).limit(0)
    index = fit(np.stack(sample.vector), total, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = index.cells(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)],
                                             names=[*batch.schema.names, "cell"])

    placed = distinct.mapInArrow(place, "same long, ids array<long>, vector array<double>, cell long")
    table = placed.groupBy("cell").count().toPandas()
    sizes = dict(zip(table["cell"].tolist(), table["count"].tolist(), strict=True))
    enough = max(index.share * total, LEAST_VISITED)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows, cells, parts = [], [], []
            for i, (left, right) in enumerate(zip(*index.halves(_matrix(batch.column("vector"))),
                                                  strict=True)):
                held = 0
                for cell in index.visit(left, right):
                    if held >= enough:
                        break
                    size = sizes.get(cell, 0)
                    held += size
                    for part in range(-(-size // PART_ROWS)):
                        rows.append(i)
                        cells.append(cell)
                        parts.append(part)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("same").take(at), batch.column("vector").take(at),
                 pa.array(cells, pa.int64()), pa.array(parts, pa.int64())],
                names=["query", "vector", "cell", "part"])

    probes = (distinct.join(asking.select(F.col("query").alias("same")).distinct(), "same", "left_semi")
              .select("same", "vector")
              .mapInArrow(probe, "query long, vector array<double>, cell long, part long"))
    full = F.create_map(*[F.lit(x) for cell, size in sizes.items() if size > PART_ROWS
                          for x in (cell, -(-size // PART_ROWS))])
    parts = F.coalesce(F.try_element_at(full, F.col("cell")), F.lit(1)) \
        if max(sizes.values()) > PART_ROWS else F.lit(1)
    dealt = placed.withColumn("part", F.pmod("same", parts).cast("long"))

    def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
        query, near, score = [], [], []
        if asked.num_rows and held.num_rows:
            rows = _matrix(held.column("vector").combine_chunks())
            ids = held.column("ids").to_pylist()
            first = np.array([i[0] for i in ids])
            for name, own in zip(asked.column("query").to_pylist(),
                                 _matrix(asked.column("vector").combine_chunks()), strict=True):
                apart = np.sqrt(((rows - own) ** 2).sum(1))
                best = np.lexsort((first, apart))[:k + 1]
                found = sorted((apart[b], i) for b in best for i in ids[b])[:k + 1]
                query += [name] * len(found)
                near += [i for _, i in found]
                score += [d for d, _ in found]
        return pa.table({"query": pa.array(query, pa.int64()), "near": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = (probes.groupBy("cell", "part").cogroup(dealt.groupBy("cell", "part"))
             .applyInArrow(rerank, "query long, near long, score double"))
    by_query = Window.partitionBy("query").orderBy("score", "near")
    best = found.withColumn("place", F.row_number().over(by_query)).filter(F.col("place") <= k + 1)
    by_row = Window.partitionBy("query_id").orderBy("score", "near")
    return (asking.join(best.select("query", "near", "score"), "query").filter("near <> query_id")
            .withColumn("rank", F.row_number().over(by_row)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("near").alias(key), "score"))
