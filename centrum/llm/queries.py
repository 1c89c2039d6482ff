"""The operators applied to the project's tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import (
    bpe,
    decontamination,
    filter_audit,
    hmm,
    language,
    neighbours,
    pieces,
    quality,
    repeats,
    resampling,
    similarity,
    toxicity,
    warc,
)
from centrum.session import scratch_path
from centrum.sources.tables import read_table


def remainder(key: Column, modulus: int) -> Column:
    """The fold of a row: crc32 of its key as text; a null key counts as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % modulus


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; report its token count and digests of the
    packed ids and of the decoded text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of
    training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.train(docs.filter(~held_out), F.col("text"), F.col("lang"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out of training."""
    docs = quality.with_statistics(read_table(spark, tables_dir, "documents")).checkpoint()
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = (read_table(spark, tables_dir, "labels").filter(~held_out)
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    model = quality.fit(docs.join(labels, "doc_id"), F.col("label"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontamination.find_passages(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from every document what documents of smaller ids already have; report how
    much went and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, and how many documents it is linked to."""
    return similarity.similar(read_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model; a tenth of the documents is held out
    of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 10) == 0
    scored = hmm.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    labels = (read_table(spark, tables_dir, "labels").filter(~held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    model = toxicity.train(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   least_bytes: int = 0) -> DataFrame:
    """Archive every page and read the archives back, comparing every stored payload with
    its digest and length.

    Pages with equal payloads of at least ``least_bytes`` are stored once, as a response of
    the largest page id; the others revisit it.  ``folder`` must be new; by default it is
    made in the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "archives")
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = (read_table(spark, tables_dir, "pages")
             .select("page_id", "url", html.alias("payload"))
             .withColumn("sha1", F.sha1("payload")).withColumn("size", F.octet_length("payload")))
    stored = (pages.filter(F.col("size") >= least_bytes).groupBy("sha1", "size")
              .agg(F.max("page_id").alias("stored")))
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    warc.write_archives(
        pages.join(stored, ["sha1", "size"], "left").select(
            F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            F.col("url").alias("target_uri"),
            F.when(revisit, F.concat(F.lit("urn:page:"), "stored")).alias("refers_to"),
            F.col("sha1").alias("payload_digest"), F.col("size").cast("long").alias("payload_bytes"),
            F.when(~revisit, F.col("payload")).alias("payload")), folder)

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, 10) as bigint)")

    return warc.read_archives(spark, folder, payloads=False, check=True).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_digests(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document into pieces and decode it; report its token count and digests
    of the packed ids and of the decoded text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(read_table(spark, tables_dir, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble benchmark texts being likeliest."""
    return resampling.resample(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters overlap on every language's documents, in every order."""
    return filter_audit.audit(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "labels"))
