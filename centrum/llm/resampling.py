"""Draws the documents that resemble a target collection most, by importance weights.

Runs of consecutive words (n-grams) are hashed into buckets.  A bucket gains when it holds
a larger share of the target's n-grams than of the documents'; a document's weight is the
mean gain of its n-grams.  Noise made from the document's id (Gumbel noise) turns the
highest scores into a weighted draw without replacement that any rerun repeats.

Within a task, the n-grams of a batch are interned in an open-addressed table, so that each
distinct one is hashed into its bucket once; its occurrences keep the number of its slot.
What reaches the Spark driver is one number per bucket and one per different score; neither
grows with the number of documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from centrum.llm.textbytes import slices

BUCKETS = 10_000
# In UTF-8, all bytes of characters beyond ASCII are above 0x7F.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def intern(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number equal byte strings alike, in an open-addressed table.

    Returns the slot of every occurrence and, for each slot, the place of one of its
    occurrences, or -1 if the slot is free.  Strings with equal hashes are told apart by
    their bytes.
    """
    n = len(grams)
    mask = (1 << max(1, 2 * n - 1).bit_length()) - 1
    keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
    strings = np.empty(n, object)
    strings[:] = grams
    slots = (keys & np.uint64(mask)).astype(np.int64)
    owners = np.full(mask + 1, -1, np.int64)
    left = np.arange(n)
    while len(left):
        at = slots[left]
        free = owners[at] < 0
        owners[at[free]] = left[free]
        owner = owners[at]
        same = keys[owner] == keys[left]
        same[same] = strings[owner[same]] == strings[left[same]]
        left = left[~same]
        slots[left] = (slots[left] + 1) & mask
    return slots, owners


def _grams(text: str | None, most_words: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``most_words`` of them."""
    words = _WORDS((text or "").encode("utf-8", "replace").lower())
    grams = list(words)
    for size in range(2, most_words + 1):
        grams += [b" ".join(run) for run in zip(*(words[i:] for i in range(size)), strict=False)]
    return len(words), grams


class _Batch:
    """The n-grams of a batch of texts."""

    def __init__(self, texts: pa.Array, most_words: int, buckets: int) -> None:
        split = [_grams(t, most_words) for t in texts.to_pylist()]
        self.n_words = [n for n, _ in split]
        self.sizes = np.array([len(g) for _, g in split], np.int64)
        grams = [g for _, found in split for g in found]
        self.slots, owners = intern(grams)
        used = np.flatnonzero(owners >= 0)
        self.buckets = np.zeros(len(owners), np.int64)
        self.buckets[used] = [zlib.crc32(grams[i]) % buckets for i in owners[used].tolist()]
        self.counts = np.bincount(self.slots, minlength=len(owners))


def bucket_counts(docs: DataFrame, text: str = "text", most_words: int = 1,
                  buckets: int = BUCKETS) -> DataFrame:
    """How many n-grams of all whole texts fall into each ``bucket``: ``n``. Buckets without
    any have no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            found = _Batch(batch.column("text"), most_words, buckets)
            total += np.bincount(found.buckets, found.counts, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return (docs.select(docs[text].alias("text")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def gains(source: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket: 1000 times the log ratio of its shares of the target's and the source's
    n-grams, each count raised by one, rounded down."""
    s_all, t_all = float(sum(source.values()) + buckets), float(sum(target.values()) + buckets)
    return np.array([math.floor(1000 * math.log((target.get(b, 0) + 1.0) * s_all
                                                / ((source.get(b, 0) + 1.0) * t_all)))
                     for b in range(buckets)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text", key: str = "doc_id",
          most_words: int = 1) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight``, the
    mean gain of a text's n-grams, rounded down; 0 for a text without any."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType([source.schema["key"], *(T.StructField(c, T.LongType())
                                                   for c in ("n_words", "n_features", "weight"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = _Batch(batch.column("text"), most_words, len(gain))
            sums = np.concatenate([[0], np.cumsum(gain[found.buckets][found.slots])])
            ends = np.cumsum(found.sizes)
            weight = (sums[ends] - sums[ends - found.sizes]) // np.maximum(found.sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found.n_words, pa.int64()), pa.array(found.sizes),
                 pa.array(weight)], names=["key", "n_words", "n_features", "weight"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def noise(key: Column, seed: int) -> Column:
    """Repeatable Gumbel noise of a row, in thousandths, rounded down."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def rank_highest(scored: DataFrame, eligible: Column, most: int, key: str) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the ``most`` eligible rows of the highest ``score``
    (ties: the smaller key), null for all others.

    Only rows at or above the score that decides are sorted, over all tasks; a row's rank is
    its place in its task plus the rows of earlier tasks.  ``scored`` must not change when
    it is read again.
    """
    none = F.lit(None).cast("long")
    if not most:
        return scored.withColumn("rank", none)
    above = 0
    for score, n in sorted(map(tuple, scored.filter(eligible).groupBy("score").count().collect()), reverse=True):
        above += n
        if above >= most:
            break
    high = F.coalesce(eligible & (F.col("score") >= score), F.lit(False))
    place = F.monotonically_increasing_id()  # the task in the upper 31 bits, then the row
    ordered = (scored.filter(high).orderBy(F.desc("score"), F.asc(key))
               .withColumn("rank", place).checkpoint())
    task = F.shiftright("rank", 33)
    before, offsets = 0, []
    for number, n in sorted(map(tuple, ordered.groupBy(task.alias("task")).count().collect())):
        offsets += [F.lit(number), F.lit(before)]
        before += n
    rank = (F.col("rank").bitwiseAND((1 << 33) - 1) + 1 + F.create_map(*offsets)[task]).cast("long")
    return (ordered.withColumn("rank", rank)
            .withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
            .unionByName(scored.filter(~high).withColumn("rank", none)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             seed: int = 2024, text: str = "text", key: str = "doc_id", target_text: str = "text",
             most_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, those
    that resemble the texts of ``target`` most being likeliest.

    Words are runs of letters and digits, where all characters beyond ASCII count as letters
    and A to Z as small ones.  Returns one row per input row: ``key``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1 for the first drawn, null if not drawn).  A null or
    empty text has no words: weight 0, never drawn.  Rows that share a key or a text count
    one by one; a null key comes before all others on ties.  Other columns, whatever their
    names, are not read.  Empty tables are fine: without documents there are no rows,
    without a target all buckets gain by their rarity.
    """
    def counted(table: DataFrame, column: str) -> dict[int, int]:
        return dict(map(tuple, bucket_counts(table, column, most_words, buckets).collect()))

    gain = gains(counted(docs, text), counted(target, target_text), buckets)
    scored = (weigh(docs, gain, text, key, most_words)
              .withColumn("score", F.col("weight") + noise(F.col(key), seed)).checkpoint())
    eligible = F.col("n_words") >= least_words
    most = percent * scored.filter(eligible).count() // 100
    return rank_highest(scored, eligible, most, key).select(key, "n_features", "weight", "score", "rank")
