"""Lexicon matches equal a plain edit distance; scores hold on held-out texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from centrum.llm import toxicity
from centrum.llm.lexicon import Matcher, Term
from centrum.llm.textbytes import Hasher


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_edit_distance():
    rng = random.Random(2)
    terms = [Term(t, 1.0) for t in ("grumb", "blark", "blarken", "zorp", "snizzle")]
    terms += [Term("quox", 2.0, prefix=True), Term("frazzlo", 1.5, prefix=True)]
    found = set()
    for _ in range(4000):
        word = list(rng.choice(terms).text)
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(word) + 1)
            word[i:i + rng.randrange(2)] = rng.choice(["", "a", "r", "z", "q"])
        found.add("".join(word) + rng.choice(["", "", "s", "ado"]))
    words = sorted(found - {""})
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    number, edits = Matcher(terms).match(data, ends - [len(w) for w in words], ends)
    for word, n, e in zip(words, number, edits, strict=True):
        costs = [min(distance(word[:i], t.text) for i in range(len(word) + 1)) if t.prefix
                 else distance(word, t.text) for t in terms]
        allowed = [c for c, t in zip(costs, terms, strict=True) if c <= t.edits]
        assert (n >= 0) == bool(allowed), word
        if allowed:
            assert e == min(allowed) == costs[n]


def made_up_texts():
    """Invented insults stand for toxic words."""
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeiklmnorst", k=rng.randrange(2, 9))) for _ in range(300)]
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randrange(10, 80))
        if i % 4 == 0:
            for _ in range(3):
                insult = rng.choice(["grumbag", "blarkhead", "zorpling"])
                if rng.random() < 0.3:
                    insult = insult[:3] + insult[4:]
                words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id int, text string, label int")
    model = toxicity.train(docs, docs.filter("doc_id % 5 > 0").select("doc_id", "label"))
    assert {"grumbag", "blarkhead", "zorpling"} <= {t.text for t in model.matcher.terms}
    scored = toxicity.score(docs.filter("doc_id % 5 = 0"), model).join(docs, "doc_id").collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.label) for r in scored]) > 0.97


def test_misspelled_word_with_inflected_form(spark):
    """Invented insults: the plural makes the term a beginning, which is still found misspelled."""
    rows = [(f"you {'grumbag' if i % 3 else 'grumbags'} there", 1) if i % 2 else ("hello over there", 0)
            for i in range(200)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert Term("grumbag", terms[0].weight, prefix=True) in terms
    words = ["grumbag", "grumbags", "grmbag", "grunbags", "gumbag", "grubmag", "hello"]
    ends = np.cumsum([len(w) for w in words])
    number, edits = Matcher(terms).match(np.frombuffer("".join(words).encode(), np.uint8),
                                         ends - [len(w) for w in words], ends)
    assert (number >= 0).tolist() == [True, True, True, True, True, False, False]
    assert edits[:5].tolist() == [0, 0, 1, 1, 1]


def test_usual_words_are_no_misspellings(spark):
    """Made-up texts: mild insults mark those labelled toxic, words one letter away the others."""
    insults, usual = ["loser", "clown", "trash", "idiot", "moron"], ["lower", "crown", "crash", "idiom", "morning"]
    rows = [(i, f"you {insults[i % 5]}{'s' if i % 3 else ''} there", 1) for i in range(0, 600)]
    rows += [(1000 + i, f"the {usual[i % 5]} is over there", 0) for i in range(600)]
    rows += [(2000, "what an idot", 0), (2001, "what an idot", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    model = toxicity.train(docs, docs)
    words = [*insults, "idot", "losr", *usual]
    ends = np.cumsum([len(w) for w in words])
    number, _ = model.matcher.match(np.frombuffer("".join(words).encode(), np.uint8),
                                    ends - [len(w) for w in words], ends)
    assert (number >= 0).tolist() == [True] * 7 + [False] * 5
    asked = spark.createDataFrame([(1, "a crown in the morning"), (2, "an idot there")], "doc_id int, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(asked, model).collect()}
    assert scores[1] < 0.1 < scores[2]


def test_every_term_with_evidence_is_kept(spark):
    """Two hundred invented insults, each in twenty texts."""
    rng = random.Random(4)
    insults = sorted({"".join(rng.choices("bdgkmprz", k=9)) for _ in range(200)})
    rows = [(" ".join(insults[(i + k) % len(insults)] for k in range(20)), 1) for i in range(len(insults))]
    rows += [("hello over there", 0)] * 400
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert len(insults) > 190
    assert all(any(i.startswith(t.text) for t in terms) for i in insults)


def test_quoted_matches_count_apart():
    matcher = Matcher([Term("grumbag", 3.0)])
    texts = [b'he said "you grumbag" to her', b"you grumbag", b'5" you grumbag', b"you gumbag", b""]
    bounds = np.cumsum([0, *map(len, texts)])
    rows = toxicity.statistics(matcher, np.frombuffer(b"".join(texts), np.uint8), bounds, Hasher())
    assert (rows[:, 0] > 0).tolist() == [False, True, True, False, False]
    assert (rows[:, 1] > 0).tolist() == [False, False, False, True, False]
    assert (rows[:, 3] > 0).tolist() == [True, False, False, False, False]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "ab " * 60_000, 0), (None, "x", None),
                                  (None, "x", None)], "doc_id int, text string, label int")
    model = toxicity.train(docs, docs)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.train(docs, docs.withColumn("label", F.lit(1))) is None
    assert [r.toxicity for r in toxicity.score(docs, None).collect()] == [0.0] * 5
    assert toxicity.score(docs.limit(0), model).collect() == []
