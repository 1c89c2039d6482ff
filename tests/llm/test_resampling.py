"""Importance resampling equals a plain recount."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from centrum.llm import queries, resampling


def recount(docs, target, percent=10, least=20, most_words=1, buckets=10_000):
    """(id, features, weight, score, rank) of every document."""
    def grams(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i:i + n]) for n in range(1, most_words + 1)
                for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in runs]

    def count(texts):
        found = Counter(b for t in texts for b in grams(t)[1])
        return found, sum(found.values())

    (s, s_all), (t, t_all) = count(x for _, x in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets))))
            for b in range(buckets)]
    rows, long_enough = [], 0
    for doc_id, text in docs:
        words, features = grams(text)
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        name = f"2024:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        long_enough += words >= least
        rows.append([doc_id, len(features), weight, score, words >= least])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    places = {id(r): i for i, r in enumerate(drawn[:percent * long_enough // 100], 1)}
    return sorted((tuple(r[:4]) + (places.get(id(r)),) for r in rows), key=repr)


def test_small_and_odd_rows(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "中文", "\0", "a_b", "GAMMA", "delta-epsilon"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "--- !!!"), (None, "alpha " * 30), (5, docs[5][1]),
             (403, "beta " * 50_000)]
    target = ["alpha alpha gamma", None, "", "x1 beta été"]
    # The clashing names are extra columns that the operator must not mistake for its own.
    table = spark.createDataFrame([(i, t, "w", 7) for i, t in docs],
                                  "doc_id long, text string, weight string, rank int")
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for most_words, buckets in ((1, 10_000), (3, 50)):
        got = resampling.resample(table, texts, percent=30, most_words=most_words, buckets=buckets)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == recount(
            docs, target, 30, most_words=most_words, buckets=buckets)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert resampling.resample(some, none, least_words=1, percent=100).filter("rank = 1").count() == 1


def test_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"one", b"two", b"one", b"six", b"three", b"two", b"a", b""]
    slots, owners = resampling.intern(grams)
    assert len(set(slots.tolist())) == len(set(grams))
    assert all(grams[owners[s]] == g for s, g in zip(slots, grams, strict=True))


def test_interning_many_strings():
    rng = np.random.default_rng(1)
    grams = [b"%d" % n for n in rng.integers(0, 3000, 20_000)]
    slots, owners = resampling.intern(grams)
    assert all(grams[owners[s]] == g for s, g in zip(slots, grams, strict=True))
    assert len(resampling.intern([])[0]) == 0


def test_ranks_over_many_tasks(spark):
    scored = (spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") * 7 % 40).alias("score"))
              .repartition(13).checkpoint())
    got = resampling.rank_highest(scored, F.col("doc_id") % 3 != 0, 1000, "doc_id").collect()
    order = sorted((-r.score, r.doc_id) for r in got if r.doc_id % 3)
    expected = {doc_id: i for i, (_, doc_id) in enumerate(order[:1000], 1)}
    assert len(got) == 5000
    assert all(r["rank"] == expected.get(r.doc_id) for r in got)


def test_documents_table(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{small}/benchmark.parquet").select("text").collect()]
    got = queries.benchmark_like_documents(spark, small).collect()
    assert sorted(map(tuple, got), key=repr) == recount(docs, target)
