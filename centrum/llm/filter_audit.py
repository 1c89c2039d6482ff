"""Shows how text filters overlap, and what each one removes in every possible order.

Every document gets one bit per filter that it fails.  All questions about orders are then
answered from the counts of bit combinations, of which there are 32 per part of the corpus,
so the documents are read once however many orders there are.

The filter for copies asks whether an equal text of a smaller id exists: a left semi join
on the text's hash, the text itself and a smaller id.  The other side of the join holds
only texts that occur more than once, each with its smallest id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.session import scratch_path

# A: short, B: repetitive, C: many capitals, D: symbols of code, E: copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a whole text fails."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    # Whole-number comparisons, so that a text at a limit is judged alike everywhere.
    def count(column: Column) -> Column:
        return column.cast("long")

    failed = F.transform(F.array(F.struct(words.alias("words"))), lambda t: (
        F.when(F.size(t.words) < 200, 1).otherwise(0)
        + F.when(100 * count(F.size(F.array_distinct(t.words))) < 50 * count(F.size(t.words)), 2).otherwise(0)))[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return (failed + F.when(100 * count(capitals) > 3 * count(F.length(text)), 4).otherwise(0)
            + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0))


def copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` a row of a smaller ``doc_id`` has as well.
    ``hash`` must be a hash of the text."""
    spark = docs.sparkSession
    # Written first, so that Spark knows its size: it broadcasts a small table, and splits
    # the many copies of one text over tasks where it has to shuffle.
    path = scratch_path(spark, "repeated-texts")
    (docs.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
     .filter("n > 1").drop("n").write.parquet(path))
    repeated = spark.read.parquet(path)
    return docs.join(repeated, (docs["hash"] == repeated["hash"]) & (docs["text"] == repeated["text"])
                     & (docs["doc_id"] > repeated["first"]), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   part: str = "lang") -> DataFrame:
    """Per ``part`` and combination of failed filters (``bits``): the number of documents
    ``n``, and how many of them are labelled ``good`` and ``toxic``."""
    docs = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
                       F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    row = ["doc_id", "part", "hash"]
    failed = (docs.select(*row, text_failures(F.col("text")).alias("bits"), F.lit(1).alias("rows"))
              .unionByName(copies(docs).select(*row, F.lit(COPY).alias("bits"), F.lit(0).alias("rows")))
              .groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows")))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (failed.join(marked, "doc_id", "left").groupBy("part", "bits")
            .agg(F.sum("rows").alias("n"),
                 *(F.sum(F.col("rows") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic"))))


def audit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          part: str = "lang") -> DataFrame:
    """What every filter removes at every place of every order, per part of the corpus.

    A document fails A with under 200 words, B if under half of its words are distinct, C if
    over 3 % of its characters are capitals A to Z, D with any of ``#$%&*|``, and E if a
    smaller id has the same text.  Words are parted by white space.

    Returns one row per ``part``, ``filter_order`` (all 120 orders) and ``step`` (1 to 5):
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, removed
    earlier), ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley``: what the step's filter removes, summed
    over all orders.

    A null text counts as empty, a null part as an empty string.  A row without an id, or
    with the same id as its copy, is no later copy.  Equal rows count one by one.  Labels:
    columns ``doc_id``, ``quality`` and ``toxic``; rows of one id count together, and ids
    without labels as neither.  Other columns are not read.  Without documents there are
    no rows.
    """
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append(f"{''.join(order)} {step} {own} {earlier}")
            earlier |= own
    fields = F.split("at", " ")
    bits, own, earlier = F.col("bits"), F.col("own"), F.col("earlier")
    fails, gone = bits.bitwiseAND(own) != 0, bits.bitwiseAND(earlier) != 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    found = (failure_counts(docs, labels, text, key, part)
             .withColumn("at", F.explode(F.split(F.lit(",".join(steps)), ",")))
             .select("part", "bits", "n", "good", "toxic", fields[0].alias("filter_order"),
                     fields[1].cast("int").alias("step"), fields[2].cast("int").alias("own"),
                     fields[3].cast("int").alias("earlier"))
             .groupBy("part", "filter_order", "step", "own")
             .agg(total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
                  total("n", fails & gone).alias("redundant"), total("n", bits == own).alias("unique_fails"),
                  total("good", fails & ~gone).alias("good_lost"),
                  total("toxic", fails & ~gone).alias("toxic_lost")))
    return (found.withColumn("shapley", F.expr("sum(removed) over (partition by part, own)")).drop("own"))
