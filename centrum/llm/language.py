"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each bit a binary n-gram
classifier separates the languages on its two sides; it is a naive Bayes log-odds
table over hashed byte n-grams.  A text's margins are decoded to the codeword with
the smallest loss, each bit weighted by how well its classifier separates its sides.
A second codeword nearly as close marks the text as ambiguous.

Training is one counting pass over all labelled texts: n-gram counts per language,
summed by Spark.  The driver sees one count per language and hash bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.textbytes import slices, view

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
UNDETERMINED = "und"
# Share of certainty below which a text counts as ambiguous.
AMBIGUOUS_BELOW = 0.6

# ASCII other than letters becomes a space; capitals become small letters.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256)], np.uint32)


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 per language.  Up to 5 languages get every distinct split
    into two sides; more get the random code with the largest smallest distance."""
    if n <= 5:
        bits = range(1, 1 << max(n - 1, 1)) if n > 1 else [1]
        return np.array([[1 if (b << 1) >> i & 1 else -1 for b in bits] for i in range(n)], np.int8)
    rng, width, best = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(n))), None
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.int8), (n, width))
        code = code[:, np.abs(code.sum(0)) < n]  # each bit needs both sides
        apart = (code.shape[1] - code.astype(int) @ code.T.astype(int)) // 2
        least = int((apart + np.eye(n, dtype=int) * width).min())
        if best is None or least > best[0]:
            best = (least, code)
    return best[1]


def _buckets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each n-gram that lies within one text, and its start."""
    folded = _FOLD[data]
    n = max(0, len(data) - size + 1)
    value = np.full(n, size, np.uint32)
    for k in range(size):
        value = (value ^ folded[k:k + n]) * np.uint32(0x01000193)
    value ^= value >> np.uint32(15)
    inside = np.ones(n, bool)
    for k in range(1, size):  # n-grams that would cross into the next text
        border = offsets[1:-1] - k
        inside[border[(border >= 0) & (border < n)]] = False
    at = np.flatnonzero(inside)
    return (value[at] & np.uint32(BUCKETS - 1)).astype(np.int64), at


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    odds: np.ndarray      # buckets x bits
    weights: np.ndarray   # of bits

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each language's share of certainty, by text."""
        n = len(offsets) - 1
        sums, counts = np.zeros((n, self.code.shape[1])), np.zeros(n)
        for size in SIZES:
            buckets, at = _buckets(data, offsets, size)
            cuts = np.searchsorted(at, offsets)
            full = np.flatnonzero(np.diff(cuts))
            if len(full):
                sums[full] += np.add.reduceat(self.odds[buckets], cuts[full], axis=0)
            counts += np.diff(cuts)
        # N-grams overlap, so evidence grows more slowly than their number.
        margins = sums / np.sqrt(np.maximum(counts, 1))[:, None]
        loss = np.zeros((n, len(self.languages)))
        for i, word in enumerate(self.code):
            loss[:, i] = (np.logaddexp(0, -margins * word) * self.weights).sum(1)
        near = np.exp(loss.min(1, keepdims=True) - loss)
        return near / near.sum(1, keepdims=True)


def train(docs: DataFrame, text: Column, language: Column) -> LanguageModel | None:
    """Count n-grams per language over all rows with a text and a language, and set
    up the binary classifiers.  None if there is no such row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            names = np.array(batch.column("language").to_pylist(), object)
            for name in sorted(set(names)):
                own = batch.filter(pa.array(names == name))
                data, offsets = view(own.column("text"))
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for size in SIZES:
                    total += np.bincount(_buckets(data, offsets, size)[0], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()),
                 pa.array(total[used])], names=["language", "bucket", "n"])

    counts = (docs.select(text.alias("text"), language.alias("language"))
              .filter("text is not null and language is not null")
              .mapInArrow(count, "language string, bucket long, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    languages = sorted(counts.language.unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    row = counts.language.map({name: i for i, name in enumerate(languages)}).to_numpy()
    table[row, counts.bucket.to_numpy()] += counts.n.to_numpy()
    shares = table / table.sum(1, keepdims=True)
    code = codewords(len(languages))
    odds, weights = [], []
    for bit in code.T:
        one = shares[bit > 0].mean(0) if (bit > 0).any() else shares.mean(0)
        two = shares[bit < 0].mean(0) if (bit < 0).any() else shares.mean(0)
        odds.append(np.log(one / two))
        weights.append(((one - two) * odds[-1]).sum())
    weights = np.array(weights)
    mean = weights.mean()
    return LanguageModel(languages, code, np.array(odds).T.astype(np.float32).copy(),
                         weights / mean if mean > 0 else np.ones_like(weights))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` to every row.

    A null text, one without letters, and any text when the model is None give
    ``und`` with score 0, not ambiguous.  Equal texts get equal results.  Input
    columns with the names of the three new ones are replaced.
    """
    result = T.StructType([T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType()),
                           T.StructField("lang_ambiguous", T.BooleanType())])
    kept = [c for c in docs.columns if c not in result.names]
    # Positional names keep the work free of clashes with the caller's columns.
    inner = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)],
                        F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    own = f"c{kept.index(text)}"
    schema = T.StructType([f for f in inner.schema if f.name != "letters"] + result.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, own):
            n, known = batch.num_rows, batch.column("letters").to_numpy(zero_copy_only=False)
            names, best, unsure = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n, bool)
            if model is not None:
                shares = model.score(*view(batch.column(own)))
                top = shares.argmax(1)
                names = np.where(known, np.array(model.languages, object)[top], UNDETERMINED)
                best = np.where(known, shares.max(1), 0.0)
                unsure = known & (best < AMBIGUOUS_BELOW)
            columns = [batch.column(f"c{i}") for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(best), pa.array(unsure)],
                names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*kept, *result.names)
