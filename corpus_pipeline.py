"""Prepares a table of documents for language-model training, in five stages.

Every stage is a function of (spark, docs, tables_dir) that returns what it keeps of
``docs``.  ``run`` applies them in turn to the table ``documents``; each stage's result is
written before the next one reads it, so lost executors repeat one stage at most.

A document is a ``doc_id`` with a text: rows that agree in both count as one, and different
texts that share a ``doc_id`` are all judged.  Null texts count as empty.  An empty table
gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import bpe, decontamination, language, repeats, similarity
from centrum.session import scratch_path
from centrum.sources.tables import read_table


def _named(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that names each document, and tell the column's name."""
    name = "document"
    while name in docs.columns:
        name += "_"
    text = F.coalesce("text", F.lit(""))
    # Of equal ids a short hash tells texts apart; without an id the text's digest is the name.
    numbered = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text)))
    return docs.withColumn(name, F.when(F.col("doc_id").isNull(), F.sha2(text, 256)).otherwise(numbered)), name


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; set ``lang`` where it is missing.

    The classifier learns from the rows that have a language, and rejects texts without
    letters and those too short or too mixed to tell.  Without rows that have a language
    nothing can be told apart, and all documents with letters stay.
    """
    model = language.train(docs, F.col("text"), F.col("lang"))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The operator adds columns; numbered names keep the documents' own from clashing.
    own = {c: f"own{i}" for i, c in enumerate(docs.columns)}
    told = language.identify(docs.toDF(*own.values()), model, text=own["text"])
    return (told.filter((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("lang_ambiguous"))
            .withColumn(own["lang"], F.coalesce(own["lang"], "lang_pred"))
            .select(*(F.col(o).alias(c) for c, o in own.items())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs, name = _named(docs)
    groups = similarity.similar(docs, key=name)
    kept = groups.filter(F.col(name) == F.col("group_id")).select(name).distinct()
    return docs.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs)
    # A cut may split a character, whose remaining bytes go too.
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    changed = F.col("n_removed") > 0
    return (cut.filter(~changed | (F.col("n_removed") < F.col("n_bytes")))
            .withColumn("text", F.when(changed, left).otherwise(F.col("text")))
            .withColumn("n_chars", _length_if(changed)).select(*docs.columns))


def _length_if(changed: Column) -> Column:
    return F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    docs, name = _named(docs)
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"), doc_key=name)
    return docs.join(found.select(name).distinct(), name, "left_anti").drop(name)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the tokenizer in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, path).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark_texts),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
