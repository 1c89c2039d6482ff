"""Text quality by a regularised quadratic discriminant.

Each text is summarised by a few statistics (shares of kinds of characters, word
lengths, repetition), transformed so that they are roughly normal.  Each class has a
mean and a covariance, shrunk towards the pooled one.  A text's score compares its
log densities under the two classes: Mahalanobis distances computed with Cholesky
factors that are made once, when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.textbytes import Hasher, slices, view, words

STATISTICS = ("capitals", "digits", "stops", "symbols", "bars", "lines", "words", "word_length",
              "short_words", "distinct_words", "repeated_next", "words_per_line")

_KIND = np.zeros(256, np.int64)  # 0: small letters and bytes beyond ASCII
_KIND[65:91] = 1                 # capitals
_KIND[48:58] = 2                 # digits
_KIND[[9, 11, 12, 13, 32]] = 3   # blanks
_KIND[10] = 4                    # line ends
_KIND[[44, 46, 59, 58, 39, 34, 45, 40, 41, 63]] = 5  # , . ; : ' " - ( ) ?
_KIND[[*range(33, 34), *range(35, 39), 42, 43, 47, *range(60, 63), 64, *range(91, 97),
       123, 125, 126]] = 6       # other symbols
_KIND[124] = 7                   # bars
_IN_WORD = (_KIND != 3) & (_KIND != 4)


def _logit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share; the added counts keep short texts near the usual values."""
    return np.log((part + 0.5) / (whole - part + 25))


def statistics(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> np.ndarray:
    """One row of transformed statistics per text; zeros count for an empty text."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * 8 + _KIND[data], minlength=8 * n).reshape(n, 8)
    size = np.diff(offsets)
    starts, ends, first = words(data, offsets, _IN_WORD)
    count = np.diff(first)
    some = np.maximum(count, 1)
    mine = np.repeat(np.arange(n), count)
    hashes = hasher.ranges(hasher.prefix(data), starts, ends)
    order = np.lexsort((hashes, mine))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (mine[order][1:] != mine[order][:-1])
    distinct = np.bincount(mine[order][new], minlength=n)
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (mine[1:] == mine[:-1])
    lengths = ends - starts
    def by(values: np.ndarray) -> np.ndarray:
        return np.bincount(mine, values, minlength=n)

    return np.column_stack([
        *(_logit(kinds[:, k], size) for k in (1, 2, 5, 6, 7, 4)),
        np.log1p(count), np.log1p(by(lengths) / some), _logit(by(lengths <= 3), count),
        # A long text repeats words anyway; Heaps' law sets the expected number.
        np.log((distinct + 1) / (count + 1) ** 0.8), _logit(by(again), count),
        np.log1p(count / (kinds[:, 4] + 1))])


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` (array of doubles) for every row; null texts count as
    empty."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType([source.schema["key"],
                           T.StructField("statistics", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            rows = statistics(*view(batch.column("text")), hasher)
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), values],
                                             names=["key", "statistics"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


@dataclass(frozen=True)
class Discriminant:
    means: np.ndarray     # 2 x d
    factors: np.ndarray   # 2 x d x d, inverses of the Cholesky factors
    offsets: np.ndarray   # of each class: log prior less half the log determinant

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1."""
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets,
                                                   strict=True)]
        apart = density[1] - density[0]
        # Densities of unusual texts differ hugely; this keeps their order within 0 to 1.
        return 1 / (1 + np.exp(-apart / (1 + np.abs(apart) / 30)))


def fit(rows: DataFrame, label: Column, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit the discriminant on all rows whose ``label`` is 0 or 1, from each class's
    count, sums and sums of products.  None unless both classes have rows."""
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d, 1 + d))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), batch.column("statistics").flatten()
                                 .to_numpy(zero_copy_only=False).reshape(-1, d)])
            y = batch.column("label").to_numpy()
            for k in (0, 1):
                sums[k] += x[y == k].T @ x[y == k]
        flat = sums.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)],
                                         names=["cell", "total"])

    cells = (rows.select("statistics", label.cast("int").alias("label")).filter("label in (0, 1)")
             .mapInArrow(moments, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    sums = np.zeros(2 * (1 + d) ** 2)
    sums[cells.cell] = cells.total
    sums = sums.reshape(2, 1 + d, 1 + d)
    counts = sums[:, 0, 0]
    if not counts.all():
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    scatter = sums[:, 1:, 1:] - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / counts.sum()
    floor = np.eye(d) * max(np.trace(pooled) / d, 1e-9) * 1e-3
    own = scatter / counts[:, None, None]
    roots = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + floor)
    log_det = 2 * np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(roots), np.log(counts / counts.sum()) - log_det / 2)


def score(rows: DataFrame, model: Discriminant | None) -> DataFrame:
    """Add ``quality_score``: 0 to 1, higher for texts like those of class 1.  Without
    a model every row gets 0.5.  Equal statistics get equal scores."""

    @F.pandas_udf("double")
    def of(column):
        if model is None:
            return column.map(lambda _: 0.5).astype(float)
        return type(column)(model.score(np.stack(column.to_numpy())) if len(column) else [],
                            dtype=float)

    return rows.withColumn("quality_score", of("statistics"))
