"""Benchmark passages in training text, found with spaced seeds.

A seed hashes five words at fixed distances and ignores the words between them, so
that it survives replaced words.  The three masks together have a seed in any 13
words of which up to three were replaced.  Training seeds are joined to benchmark
seeds; around each hit the words of both texts are compared in place, and a passage
counts when ``WINDOW`` words in a row agree but for ``SUBSTITUTIONS``.

All work is done by DataFrame functions.  Benchmarks are small beside a corpus: their
seeds are broadcast in blocks of bounded size, and a benchmark of many blocks takes as
many passes over the corpus.  The corpus is not shuffled: compiled code visits its words
one by one, and only those near a benchmark seed go on, with the words around them.
Texts are read in stretches, so that a long text full of benchmark words needs no more
memory than a short one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word positions that each mask looks at.
MASKS = ((0, 3, 5, 6, 8), (0, 2, 6, 7, 8), (0, 1, 3, 4, 5))
WINDOW = 13
SUBSTITUTIONS = 2
# Items with fewer words are too short to tell a copied passage from common speech.
LEAST_WORDS = 9
# Benchmark words per block; a word takes about 1 kB.
BLOCK_WORDS = 10_000
# Words of a text that are looked up together.
STRETCH = 100


def word_hashes(text: Column) -> Column:
    """The text's words (runs of letters and digits, in lower case) as hashes."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _with_seeds(texts: DataFrame) -> DataFrame:
    """One row per seed of the column ``words``: ``seed``; ``at``, the word where it starts,
    counted from 0; and in place of all words ``part``, the stretch of them around it."""
    words, at = F.col("words"), F.col("at")
    last = F.size(words) - 1 - min(mask[-1] for mask in MASKS)
    # A stretch also holds the words around it that its windows reach.
    stretches = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(STRETCH))).otherwise(F.array().cast("array<int>")),
        lambda start: F.struct(
            start.alias("start"), F.least(last, start + STRETCH - 1).alias("last"),
            F.greatest(start - WINDOW + 1, F.lit(0)).alias("first"),
            F.slice(words, F.greatest(start - WINDOW + 2, F.lit(1)), STRETCH + 2 * WINDOW).alias("words")))
    others = [c for c in texts.columns if c != "words"]
    here = at - F.col("part.first")
    seeds = [F.when(here + mask[-1] < F.size("part.words"),  # a mask may not leave the text
                    F.xxhash64(F.lit(number), *[F.get("part.words", here + k) for k in mask]))
             for number, mask in enumerate(MASKS)]
    return (texts.select(*others, F.explode(stretches).alias("part"))
            .withColumn("at", F.explode(F.sequence("part.start", "part.last")))
            .withColumn("seed", F.explode(F.array(*seeds))).filter("seed is not null"))


def _near(at: Column) -> Column:
    """The words of all windows that hold the word ``at``, and how many come before it."""
    before = F.least(at, F.lit(WINDOW - 1))
    return F.struct(before.alias("before"), F.slice(
        "part.words", at - F.col("part.first") - before + 1, before + WINDOW).alias("near"))


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id",
                  doc_text: str = "text", item_key: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The benchmark items found in each document.

    Returns one row per document key and item: ``doc_key``, ``item_key``,
    ``first_word`` (where in the document the first agreeing window starts, counted
    from 0) and ``same_words`` (most agreeing words in a window).  Documents without a
    passage give no row, nor do null or short texts and items of fewer than
    ``LEAST_WORDS`` words.  Rows that share a key count as one document; null keys
    form one.  Other columns are not read.
    """
    items = (benchmark.select(benchmark[item_key].alias("item"),
                              word_hashes(benchmark[item_text]).alias("words"))
             .filter(F.size("words") >= LEAST_WORDS))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    texts = docs.select(docs[doc_key].alias("doc"), word_hashes(docs[doc_text]).alias("words"))
    found = reduce(DataFrame.unionAll, [
        _hits(texts, items.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block))
        for block in range(blocks)])
    # Filtered after grouping, so that the comparison is no part of the join.
    return (found.groupBy("doc", "item")
            .agg(F.min(F.when(F.col("same").isNotNull(), F.col("first_word"))).alias("first_word"),
                 F.max("same").alias("same_words"))
            .filter("same_words is not null")
            .withColumnsRenamed({"doc": doc_key, "item": item_key}))


def _hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Verified hits of one block of items."""
    width = F.least(F.size("words"), F.lit(WINDOW))
    # Repetitive items have the same seed among the same words many times.
    places = (_with_seeds(items.withColumn("width", width))
              .select("item", "seed", "width", _near(F.col("at")).alias("theirs")).distinct())
    # Generated, so that a hit leaves the join with the words near it and no others.
    found = (_with_seeds(texts).join(F.broadcast(places), "seed")
             .select("doc", "item", "width", "theirs", "at", F.explode(F.array(_near(F.col("at")))).alias("ours")))

    def same(shift: Column) -> Column:
        """Agreeing words in the window that starts ``shift`` words into the item's."""
        ahead = F.col("ours.before") - F.col("theirs.before") + shift
        return F.aggregate(
            F.sequence(F.lit(0), F.col("width") - 1), F.lit(0),
            lambda n, k: n + F.when(F.get("ours.near", ahead + k)
                                    == F.get("theirs.near", shift + k), 1).otherwise(0))

    last = F.size("theirs.near") - F.col("width")
    windows = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda shift: F.struct(same(shift).alias("same"), (-shift).alias("back")))
    needed = F.col("width") - F.floor(F.col("width") * SUBSTITUTIONS / WINDOW)
    return (found.select("doc", "item", needed.alias("needed"), F.array_max(windows).alias("best"),
                         (F.col("at") - F.col("theirs.before")).alias("start"))
            .select("doc", "item",
                    F.when(F.col("best.same") >= F.col("needed"), F.col("best.same")).alias("same"),
                    (F.col("start") - F.col("best.back")).alias("first_word")))
