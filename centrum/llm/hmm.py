"""A hidden Markov language model of whole texts.

Words are grouped into classes by their endings.  Latent states emit classes, and a
class emits its words by their counts in the training texts:

    P(text) = P(classes of its words | hidden Markov model) * product of P(word | class)

Baum-Welch fits the states: each task computes expected counts for its texts, Spark adds
them up, and the driver, which sees only one number per parameter, makes the next model.
A text's likelihood is exact: the scaled forward recursion runs over all of its words.

Word counts cover all training texts.  They live in a distributed table; blocks of
documents ask it for the words they hold (``blocks``).  Words are identified by 64-bit
hashes, so two words share a count with a chance of about 1 in 10**19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm.blocks import with_blocks
from centrum.llm.textbytes import Hasher, slices, view, words

CLASSES = 512   # class 0 is the end of a text
STATES = 8
PASSES = 15     # Baum-Welch passes, each over all training texts
# For training, texts are cut into stretches of so many words.
STRETCH = 64
ADDED = 0.1     # to every word's count

_END = np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(data: np.ndarray, offsets: np.ndarray, hasher: Hasher
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash and class, every text followed by its end, and where each text
    starts (one entry more than texts)."""
    data = _LOWER[data]
    starts, ends, first = words(data, offsets, ~_BLANK)
    sums = hasher.prefix(data)
    texts = np.arange(len(offsets) - 1)
    place = np.arange(len(starts)) + np.repeat(texts, np.diff(first))
    bounds = first + np.arange(len(offsets))
    hashes = np.full(bounds[-1], _END)
    hashes[place] = hasher.ranges(sums, starts, ends)
    classes = np.zeros(bounds[-1], np.int64)
    endings = hasher.ranges(sums, np.maximum(starts, ends - 3), ends)
    classes[place] = (endings % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    return hashes, classes, bounds


@dataclass(frozen=True)
class StateModel:
    start: np.ndarray   # states
    step: np.ndarray    # states x states
    emit: np.ndarray    # classes x states

    @classmethod
    def initial(cls, seed: int = 5) -> StateModel:
        """Lasting states with slightly different emissions."""
        emit = np.random.default_rng(seed).uniform(0.5, 1.5, (CLASSES, STATES))
        step = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * 0.9
        return cls(np.full(STATES, 1 / STATES), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> StateModel:
        """The most likely model for expected counts, each a little smoothed."""
        start, step, emit = _split(counts + 0.01)
        return cls(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    def log10(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 likelihood of every class sequence, by the scaled forward recursion."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        sizes, first = np.diff(bounds)[order], bounds[:-1][order]
        total, ahead = np.zeros(len(order)), np.tile(self.start, (len(order), 1))
        for i in range(int(sizes.max(initial=0))):
            m = int(np.searchsorted(-sizes, -i, side="left"))  # sequences longer than i
            ahead = ahead[:m] * self.emit[classes[first[:m] + i]]
            scale = ahead.sum(1)
            total[:m] += np.log10(scale)
            ahead = (ahead / scale[:, None]) @ self.step
        result = np.zeros(len(order))
        result[order] = total
        return result

    def expected_counts(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected starts, steps and emissions of these sequences, in one flat array."""
        cuts = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        sizes = np.diff(np.append(cuts, bounds[-1]))
        order = np.argsort(-sizes, kind="stable")
        sizes, cuts = sizes[order], cuts[order]
        opening = np.isin(cuts, bounds[:-1])
        counts = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
        start, step, emit = _split(counts)
        usual = np.linalg.matrix_power(self.step, 64)[0]  # for stretches within a text
        ahead, trail = np.where(opening[:, None], self.start, usual), []
        for i in range(int(sizes.max(initial=0))):
            m = int(np.searchsorted(-sizes, -i, side="left"))
            seen = self.emit[classes[cuts[:m] + i]]
            ahead = ahead[:m] * seen
            scale = ahead @ np.ones((STATES, 1))
            ahead /= scale
            trail.append((m, ahead, seen / scale))
            ahead = ahead @ self.step
        back = np.ones((0, STATES))
        for i in range(len(trail) - 1, -1, -1):
            m, forward, _ = trail[i]
            back = np.concatenate([back, np.ones((m - len(back), STATES))])
            share = forward * back
            seen = classes[cuts[:m] + i]
            for k in range(STATES):
                emit[:, k] += np.bincount(seen, share[:, k], minlength=CLASSES)
            if i == 0:
                start += share[opening].sum(0)
            else:
                ahead = trail[i][2] * back
                step += self.step * (trail[i - 1][1][:m].T @ ahead)
                back = ahead @ self.step.T
        return counts


def _split(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of a flat array of counts as starts, steps and emissions."""
    a, b = STATES, STATES + STATES ** 2
    return counts[:a], counts[a:b].reshape(STATES, STATES), counts[b:].reshape(CLASSES, STATES)


def _class_sequences(texts: DataFrame) -> DataFrame:
    """The classes of all words of the column ``text``, some texts to a row, with the
    sequences' bounds.  They take about a third of the texts' size."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            _, classes, bounds = tokens(*view(batch.column("text")), hasher)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.tobytes()]) for a in (classes.astype(np.int16), bounds.astype(np.int64))],
                names=["classes", "bounds"])

    return texts.mapInArrow(classify, "classes binary, bounds binary")


def _pass(sequences: DataFrame, model: StateModel) -> StateModel:
    """One Baum-Welch pass over all sequences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for classes, bounds in zip(*batch.columns, strict=True):
                total = total + model.expected_counts(
                    np.frombuffer(classes.as_buffer(), np.int16).astype(np.int64),
                    np.frombuffer(bounds.as_buffer(), np.int64))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["cell", "total"])

    cells = (sequences.mapInArrow(count, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    if cells.empty:
        return model
    counts = np.zeros(len(cells))
    counts[cells.cell] = cells.total
    return StateModel.from_counts(counts)


def train_states(texts: DataFrame) -> StateModel:
    """Fit the latent states to the column ``text``, all of its rows in every pass."""
    sequences = _class_sequences(texts).checkpoint()
    model = StateModel.initial()
    for _ in range(PASSES):
        model = _pass(sequences, model)
    return model


def _block_words(table: pa.Table) -> pa.Table:
    """A block's distinct words, and how often its training texts have each."""
    hasher, found = Hasher(), []
    for batch in slices(table.to_batches(), "text"):
        hashes, classes, bounds = tokens(*view(batch.column("text")), hasher)
        learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds))
        word, at, number = np.unique(hashes, return_index=True, return_inverse=True)
        found.append((word, classes[at], np.bincount(number, learn, minlength=len(word))))
    word, classes, n = (np.concatenate(column) for column in zip(*found, strict=True))
    word, at, number = np.unique(word, return_index=True, return_inverse=True)
    return pa.table({"word": word.view(np.int64), "class": classes[at].astype(np.int16),
                     "block": np.full(len(word), table.column("block")[0].as_py(), np.int32),
                     "n": np.bincount(number, n, minlength=len(word)).astype(np.int64)})


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a partition with all reports on its words: each word's total, for every block
    that has it.  ``lead`` marks one row of each word."""
    rows = pa.Table.from_batches(batches, pa.schema([
        ("word", pa.int64()), ("class", pa.int16()), ("block", pa.int32()), ("n", pa.int64())]))
    word, at, number = np.unique(rows.column("word").to_numpy(), return_index=True, return_inverse=True)
    totals = np.bincount(number, rows.column("n").to_numpy(), minlength=len(word)).astype(np.int64)
    lead = np.zeros(len(number), bool)
    lead[at] = True
    yield from pa.table({"block": rows.column("block"), "word": rows.column("word"),
                         "class": rows.column("class"), "n": totals[number], "lead": lead}
                        ).combine_chunks().to_batches()


RESULT = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                       T.StructField("train_tokens", T.LongType()),
                       T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the texts for which ``learn`` is true, and score every text.

    Returns one row per input row: ``key``, ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts have), ``train_tokens`` (all tokens of the
    training texts), ``base_score`` (log10 probability by word counts alone) and ``score``
    (log10 probability by the model).  Null texts count as empty: an end only.  Without
    training texts every word is unknown.  Other columns are not read.
    """
    source = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"),
                         F.coalesce(learn, F.lit(False)).alias("learn"))
    states = train_states(source.filter("learn").select("text"))
    dealt, n_blocks = with_blocks(source, "text")
    blocks = dealt.groupBy("block")
    counts = (blocks.applyInArrow(_block_words, "word long, class short, block int, n long")
              .repartition("word")
              .mapInArrow(_totals, "block int, word long, class short, n long, lead boolean"))
    # Every block also gets the totals of each class, one small row per class.
    by_class = (counts.filter("lead").groupBy("class")
                .agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("distinct"))
                .select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
                        F.col("class").cast("long").alias("word"), "n", "distinct"))
    answers = counts.select("block", "word", "n", F.lit(None).cast("long").alias("distinct")).unionAll(by_class)
    schema = T.StructType([source.schema["key"], *RESULT])

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:  # a block may be empty
            return pa.table({"key": table.column("key"), **{
                f.name: pa.array([], pa.float64() if "score" in f.name else pa.int64()) for f in RESULT}})
        totals = known.filter(pc.is_valid(known.column("distinct")))
        seen, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        seen[totals.column("word").to_numpy()] = totals.column("n").to_numpy()
        distinct[totals.column("word").to_numpy()] = totals.column("distinct").to_numpy()
        known = known.filter(pc.is_null(known.column("distinct")))
        word = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, n = word[order], known.column("n").to_numpy()[order]
        hasher, parts, sizes, sums = Hasher(), [], [], []
        per_class = np.log10(seen + ADDED * (distinct + 1))
        for batch in slices(table.to_batches(), "text"):
            hashes, classes, bounds = tokens(*view(batch.column("text")), hasher)
            count = n[np.searchsorted(word, hashes)]
            weight = np.log10(count + ADDED)
            parts.append(classes.astype(np.int16))
            sizes.append(np.diff(bounds))
            sums.append(np.column_stack([np.add.reduceat(column, bounds[:-1]) for column in (
                (count > 0).astype(float), weight, weight - per_class[classes])]))
        sizes, sums = np.concatenate(sizes), np.concatenate(sums)
        paths = states.log10(np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)]))
        total = int(seen.sum())
        base = sums[:, 1] - sizes * np.log10(total + ADDED * (distinct.sum() + 1))
        return pa.table({"key": table.column("key"), "n_tokens": sizes,
                         "n_known": sums[:, 0].astype(np.int64),
                         "train_tokens": np.full(len(sizes), total), "base_score": base,
                         "score": sums[:, 2] + paths})

    return (blocks.cogroup(answers.groupBy("block")).applyInArrow(score, schema)
            .withColumnRenamed("key", key))
