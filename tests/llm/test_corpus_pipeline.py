"""Each stage acts on what it should and keeps clean documents."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

VOCABULARY = [a + b + c for a in "klmnprst" for b in ("a", "e", "io") for c in ("", "n", "rt")]


def say(rng, n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def test_stages(spark, scratch):
    rng = random.Random(1)
    clean = {i: say(rng, 60) for i in range(20)}
    passage, item = say(rng, 60), say(rng, 30)
    shared = [f"{say(rng, 40)} {passage} {say(rng, 40)}" for _ in range(3)]
    rows = [(i, t) for i, t in clean.items()]
    rows += [(100, "12 34"), (101, None), (102, ""), (110, clean[3]), (111, clean[4] + " kan"),
             (120, shared[0]), (121, shared[1]), (130, f"{say(rng, 9)} {item} {say(rng, 9)}"),
             (5, clean[5]), (None, say(rng, 50)), (None, say(rng, 50)), (140, "é" * 5)]
    docs = spark.createDataFrame([(i, t, "xx" if i and i < 9 else None, None, 7, "extra") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "document string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    states = [docs]
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, states[-1], scratch).write.parquet(path)
        states.append(spark.read.parquet(path))
        if name != "tokens":
            assert states[-1].columns == docs.columns
        assert stage(spark, states[-2].limit(0), scratch).count() == 0
    told, single, cut, rest, tokens = [s.collect() for s in states[1:]]
    every = {i for i, _ in rows}
    assert {r.doc_id for r in told} == every - {100, 101, 102}
    assert {r.doc_id for r in single if r.doc_id is not None} in (
        (every - {100, 101, 102, None}) - {a, b} for a in (3, 110) for b in (4, 111))
    assert len(single) == len({r.doc_id for r in single}) + 1  # both documents without an id
    texts = {r.doc_id: r.text for r in cut}
    assert passage in texts[120] and passage not in texts[121] and len(texts[121]) > 100
    assert {r.doc_id for r in rest} == {r.doc_id for r in single} - {130}
    final = {r.doc_id: r.text for r in rest}
    assert all(final[i] == t for i, t in clean.items() if i in final and i not in (3, 4))
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in tokens:
        if row.doc_id is not None:
            assert np.frombuffer(row.token_ids, "<u4").tolist() == encoder.encode(final[row.doc_id]).ids
    assert corpus_pipeline.run(spark, scratch).count() == len(tokens)


def test_texts_that_share_an_id_are_judged_one_by_one(spark, scratch):
    rng = random.Random(2)
    first, second, item = say(rng, 60), say(rng, 60), say(rng, 30)
    rows = [(1, first), (1, second), (1, first), (2, f"{say(rng, 20)} {item} {say(rng, 20)}"), (2, say(rng, 60))]
    docs = spark.createDataFrame([(i, t, "xx", "mine") for i, t in rows],
                                 "doc_id long, text string, lang string, lang_pred string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    told = corpus_pipeline.identify_language(spark, docs, scratch)
    assert told.columns == docs.columns
    assert {r.lang_pred for r in told.collect()} == {"mine"}
    single = corpus_pipeline.drop_near_copies(spark, told, scratch)
    assert sorted((r.doc_id, r.text) for r in single.collect()) == sorted(set(rows))
    rest = corpus_pipeline.drop_benchmark_texts(spark, single, scratch)
    assert sorted((r.doc_id, r.text) for r in rest.collect()) == sorted({rows[0], rows[1], rows[4]})


def test_texts_in_no_certain_language_go(spark, scratch):
    rng = random.Random(4)
    other = ["".join(rng.choices("uvwxyz", k=5)) for _ in range(40)]
    rows = [(i, say(rng, 60), "one") for i in range(20)]
    rows += [(i, " ".join(rng.choices(other, k=60)), "two") for i in range(20, 40)]
    rows += [(40, "q", None), (41, say(rng, 60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, scratch).collect()}
    assert kept == {i: lang for i, _, lang in rows if i < 40} | {41: "one"}
