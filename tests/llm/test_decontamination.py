"""Found passages equal a brute-force comparison of all windows."""

import itertools
import random
import re

from centrum.llm import decontamination as dec

VOCABULARY = [a + b for a in "klmnprst" for b in ("a", "é", "o1")]


def brute(docs, items):
    found = set()
    for (doc, text), (item, passage) in itertools.product(docs, items):
        d = re.findall(r"\w+", (text or "").lower())
        p = re.findall(r"\w+", (passage or "").lower())
        width = min(len(p), dec.WINDOW)
        if len(p) < dec.LEAST_WORDS:
            continue
        allowed = width * dec.SUBSTITUTIONS // dec.WINDOW
        for i, j in itertools.product(range(len(d) - width + 1), range(len(p) - width + 1)):
            if sum(a != b for a, b in zip(d[i:i + width], p[j:j + width], strict=True)) <= allowed:
                found.add((doc, item))
    return found


def test_masks_always_hit():
    for gone in itertools.combinations(range(dec.WINDOW), 3):
        assert any(not set(gone) & {i + k for k in mask}
                   for mask in dec.MASKS for i in range(dec.WINDOW - mask[-1]))


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    say = lambda n: rng.choices(VOCABULARY, k=n)
    items = [(i, " ".join(say(n))) for i, n in enumerate([9, 12, 13, 20, 40, 5, 30, 30])]
    items += [(8, None), (9, ""), (10, items[3][1])]
    docs = []
    for i in range(120):
        passage = rng.choice(items[:8])[1].split()
        for _ in range(i % 5):
            passage[rng.randrange(len(passage))] = rng.choice(VOCABULARY)
        cut = rng.randrange(0, 4)
        docs.append((i, ", ".join(say(rng.randrange(0, 30)) + passage[cut:] + say(9)).upper()))
    docs += [(120, None), (121, ""), (122, "one"), (5, docs[7][1]), (123, "ka " * 30_000)]
    left = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id int, text string, item string, at int")
    right = spark.createDataFrame(items, "item_id int, text string")
    expected = brute(docs, items)
    assert 40 < len(expected) < 200
    for block in (dec.BLOCK_WORDS, 90):  # one block, and several
        monkeypatch.setattr(dec, "BLOCK_WORDS", block)
        rows = dec.find_passages(left, right).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected
        assert len(rows) == len(expected)


def test_long_text_full_of_passages(spark):
    """Every word of the text is near a seed; its hits must not each hold the whole text."""
    rng = random.Random(4)
    passage = " ".join(rng.choices(VOCABULARY, k=40))
    docs = spark.createDataFrame([(1, "so " + f"{passage} " * 1_500)], "doc_id int, text string")
    items = spark.createDataFrame([(7, passage), (8, "ka " * 300)], "item_id int, text string")
    assert [tuple(r) for r in dec.find_passages(docs, items).collect()] == [(1, 7, 1, dec.WINDOW)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 50)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a " * 50)], "item_id int, text string")
    assert dec.find_passages(docs.limit(0), items).collect() == []
    assert dec.find_passages(docs, items.limit(0)).collect() == []
    assert dec.find_passages(docs, items).count() == 1
