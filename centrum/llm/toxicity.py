"""Toxicity scores from a misspelling-tolerant lexicon and the context of its matches.

The lexicon holds words, and beginnings of words, that are much more frequent in texts
labelled toxic.  ``lexicon`` finds them in a text even when misspelled; words that harmless
texts use, such as "lower" beside "loser", are no misspellings.  Each match is judged in its context: within quotation marks it is reported speech, amid other matches
it is abuse.  A logistic model turns the counts of each kind into a score.

Lexicon and model are learned from at most ``FIT_ROWS`` labelled texts of each label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.lexicon import Matcher, Term
from centrum.llm.textbytes import Hasher, slices, view, words

FIT_ROWS = 4_000
# Log-likelihood ratio that a term needs; chance gives 25 about once in a million terms.
EVIDENCE = 40.0
USUAL_TEXTS = 2      # harmless texts that make a word usual
NEAR_WORDS = 20      # to each side of a match
QUOTE_BYTES = 300    # longest quotation

_LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_INNER = np.isin(np.arange(256), [ord(c) for c in "@$*!'-"])  # as in "tr@sh"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word borders, where symbols between letters belong to the word."""
    letter = _LETTER[data]
    inner = np.zeros(len(data), bool)
    inner[1:-1] = _INNER[data[1:-1]] & letter[:-2] & letter[2:]
    return words((letter | inner).astype(np.uint8), offsets, np.arange(256) == 1)


def statistics(matcher: Matcher, data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> np.ndarray:
    """One row per text: what the matches and their contexts amount to."""
    data, n = _LOWER[data], len(offsets) - 1
    starts, ends, first = _words(data, offsets)
    count = np.diff(first)
    hashes = hasher.ranges(hasher.prefix(data), starts, ends)
    _, one, number = np.unique(hashes, return_index=True, return_inverse=True)
    term, edits = (x[number] for x in matcher.match(data, starts[one], ends[one]))
    hit = np.flatnonzero(term >= 0)
    owner = np.repeat(np.arange(n), count)[hit]
    weight = np.array([t.weight for t in matcher.terms] or [0.0])[term[hit]]
    whole = np.array([not t.prefix for t in matcher.terms] or [True])[term[hit]]

    # A match is quoted if an odd number of marks precedes it in its text and one follows soon.
    marks = np.flatnonzero(data == 34)
    before = np.searchsorted(marks, starts[hit])
    odd = (before - np.searchsorted(marks, offsets[owner])) % 2 == 1
    closing = np.append(marks, len(data) + 2 * QUOTE_BYTES)[before]
    quoted = odd & (closing < offsets[owner + 1]) & (closing - starts[hit] < QUOTE_BYTES)

    abuse = weight * ~quoted
    sums = np.concatenate([[0], np.cumsum(abuse)])
    low = np.searchsorted(hit, np.maximum(hit - NEAR_WORDS, first[owner]))
    high = np.searchsorted(hit, np.minimum(hit + NEAR_WORDS, first[owner + 1] - 1), side="right")
    densest = np.zeros(n)
    np.maximum.at(densest, owner, sums[high] - sums[low])

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, minlength=n)

    exact, open_ = edits[hit] == 0, ~quoted
    pairs = np.unique(owner * (len(matcher.terms) + 1) + term[hit])
    kinds = np.bincount(pairs // (len(matcher.terms) + 1), minlength=n)
    per_word = total(abuse) / np.maximum(count, 20)
    return np.column_stack([
        np.log1p(total((whole & exact & open_).astype(float))),
        np.log1p(total((whole & ~exact & open_).astype(float))),
        np.log1p(total((~whole & exact & open_).astype(float))),
        np.log1p(total(quoted.astype(float))),
        np.log1p(densest), np.log1p(100 * per_word), np.log1p(kinds), np.log1p(count),
        np.log1p(total((~whole & ~exact & open_).astype(float)))])


def learn_terms(texts: DataFrame) -> list[Term]:
    """The terms that tell texts with ``label`` 1 from those with 0 best.

    Every text counts once for each of its words and their beginnings of four letters
    or more.  A word is its own longest beginning, so that with its inflected forms it
    stays whole.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in slices(batches, "text"):
            data, offsets = view(batch.column("text"))
            data = _LOWER[data]
            starts, ends, first = _words(data, offsets)
            raw = data.tobytes()
            for i, label in enumerate(batch.column("label").to_pylist()):
                terms = set()
                for a, b in zip(starts[first[i]:first[i + 1]].tolist(),
                                ends[first[i]:first[i + 1]].tolist(), strict=True):
                    word = raw[a:b].decode("utf-8", "ignore")[:30]
                    if len(word) > 2 and word + "$" not in terms:
                        terms.add(word + "$")
                        terms.update(word[:k] for k in range(4, len(word) + 1))
                found[label].update(terms)
        for label, counter in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counter), pa.string()), pa.array([label] * len(counter), pa.int32()),
                 pa.array(list(counter.values()), pa.int64())], names=["term", "label", "n"])

    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(totals) < 2:
        return []
    bad, good = F.col("bad"), F.col("good")
    share = (bad + good) / sum(totals.values())

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (part(bad, share * totals[1]) + part(good, share * totals[0])
                 + part(totals[1] - bad, (1 - share) * totals[1])
                 + part(totals[0] - good, (1 - share) * totals[0]))
    best = (texts.mapInArrow(count, "term string, label int, n long").groupBy("term")
            .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("bad"),
                 F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("good"))
            .withColumn("ratio", ratio)
            .filter((F.col("ratio") > EVIDENCE) & (bad / totals[1] > 2 * good / totals[0]))
            .orderBy(F.desc("ratio"), F.desc(F.length("term")), "term").collect())
    terms: list[Term] = []
    chosen, begun = set(), set()  # the terms' texts, and all beginnings of them
    for row in best:  # a term rules out its own beginnings and continuations
        text = row.term.removesuffix("$")
        beginnings = {text[:k] for k in range(1, len(text) + 1)}
        if text not in begun and chosen.isdisjoint(beginnings):
            chosen.add(text)
            begun |= beginnings
            odds = np.log((row.bad + 0.5) / totals[1] / ((row.good + 0.5) / totals[0]))
            terms.append(Term(text, float(odds), not row.term.endswith("$")))
    return terms


def usual_words(texts: DataFrame, matcher: Matcher) -> frozenset[bytes]:
    """Words that resemble a term but are words of their own: ``USUAL_TEXTS`` or more texts
    with ``label`` 0 hold them, and no smaller share of these than of the others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = view(batch.column("text"))
            data = _LOWER[data]
            starts, ends, first = _words(data, offsets)
            hit = np.flatnonzero(matcher.match(data, starts, ends)[1] > 0)
            owner = np.searchsorted(first, hit, side="right") - 1
            pairs = {(i, data[a:b].tobytes()) for i, a, b in
                     zip(owner.tolist(), starts[hit].tolist(), ends[hit].tolist(), strict=True)}
            labels = batch.column("label").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([word for _, word in pairs], pa.binary()),
                 pa.array([labels[i] for i, _ in pairs], pa.int32())], names=["word", "label"])

    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    good, bad = F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    found = (texts.mapInArrow(find, "word binary, label int").groupBy("word")
             .agg(good.alias("good"), bad.alias("bad"))
             .filter((F.col("good") >= USUAL_TEXTS)
                     & (F.col("good") * totals.get(1, 0) >= F.col("bad") * totals.get(0, 0))))
    return frozenset(bytes(r.word) for r in found.select("word").collect())


@dataclass(frozen=True)
class ToxicityModel:
    matcher: Matcher
    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray   # the last one is the constant

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = (rows - self.means) / self.spreads
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -35, 35)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))
        slope = x.T @ (y - p) - penalty @ weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "label") -> ToxicityModel | None:
    """Learn lexicon and model from texts whose key has a label of 0 or 1: the first
    ``FIT_ROWS`` of each label in the order of the keys' hashes.  Only they are looked up
    among the texts.  None unless both labels occur."""
    rows = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64("key"), "key").limit(FIT_ROWS)
              for k in (0, 1)]
    known = (docs.select(docs[key].alias("key"), docs[text].alias("text"))
             .join(F.broadcast(chosen[0].unionAll(chosen[1])), "key")
             .filter("text is not null").select("text", "label").checkpoint())
    terms = learn_terms(known)
    matcher = Matcher(terms)
    matcher.usual = usual_words(known, matcher)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            rows = statistics(matcher, *view(batch.column("text")), hasher)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows))],
                                             names=["label", "x"])

    found = known.mapInArrow(measure, "label int, x array<double>").toPandas()
    if found.label.nunique() < 2:
        return None
    x, y = np.stack(found.x), found.label.to_numpy()
    means, spreads = x.mean(0), x.std(0) + 1e-6
    weights = _logistic((x - means) / spreads, y)
    return ToxicityModel(matcher, means, spreads, weights)


def score(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``toxicity`` (0 to 1) for every row.  Null texts count as empty; without
    a model every score is 0.  Equal texts get equal scores."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType([source.schema["key"], T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            scores = np.zeros(batch.num_rows) if model is None else model.score(
                statistics(model.matcher, *view(batch.column("text")), hasher))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores)],
                                             names=["key", "toxicity"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
