"""Cut texts equal those of a plain search for shared runs of bytes."""

import random
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from centrum.llm import blocks, repeats

LENGTH = 50


def brute(docs):
    texts = [(key if key is not None else float("inf"), (t or "").encode()) for key, t in docs]
    first = {}
    for key, text in texts:
        for i in range(len(text) - LENGTH + 1):
            run = text[i:i + LENGTH]
            first[run] = min(key, first.get(run, key))
    result = []
    for (key, text), (given, _) in zip(texts, docs, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if first[text[i:i + LENGTH]] < key:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        result.append((given, len(text), sum(gone), spans, kept))
    return sorted(result, key=repr)


def made_up_docs():
    rng = random.Random(6)
    vocabulary = ["ka", "lo", "mié", "tur", "esse", "ñandú", "of", "the"]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [say(40) for _ in range(8)]
    docs = []
    for i in range(150):
        parts = [say(rng.randrange(0, 40))]
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(shared)
            a = rng.randrange(0, 60)
            parts += [passage[a:a + rng.randrange(30, 160)], say(rng.randrange(0, 20))]
        docs.append(("".join(parts)))
    docs += [docs[3], docs[3], docs[10] + "x", None, "", "short", "la " * 40_000, "la " * 30, "\0" * 70,
             "\0" * 60]
    rng.shuffle(docs)
    return [(i, t) for i, t in enumerate(docs)] + [(5, docs[8]), (None, docs[9]), (None, docs[9])]


@pytest.mark.parametrize("block, index", [(blocks.BLOCK_BYTES, repeats.INDEX_BYTES), (9_000, 700)])
def test_equals_plain_search(spark, monkeypatch, block, index):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "INDEX_BYTES", index)
    docs = made_up_docs()
    table = spark.createDataFrame([(k, t, "x", 7) for k, t in docs],
                                  "doc_id long, text string, block string, kept int")
    cut = repeats.remove_repeats(table)
    assert cut.columns == ["doc_id", "text", "block", "n_bytes", "n_removed", "n_spans", "kept"]
    rows = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text", "block").collect()
    found = sorted(((*r[:4], bytes(r.kept)) for r in rows), key=repr)
    assert found == brute(docs)
    assert {r.block for r in rows} == {"x"}
    assert sum(r.n_removed for r in rows) > 10_000


def test_common_phrase_in_many_surroundings_is_spread(spark, monkeypatch, scratch):
    """No task gets all places of a phrase that every document has in its own surroundings."""
    monkeypatch.setattr(repeats, "INDEX_BYTES", 4_000)
    owners = repeats._owners

    def noting(length):
        run = owners(length)

        def noted(batches):
            batches = list(batches)
            groups = Counter(a for b in batches for a in b.column("anchor").to_pylist())
            with tempfile.NamedTemporaryFile("w", dir=scratch, delete=False) as file:
                file.write(str(max(groups.values(), default=0)))
            yield from run(iter(batches))

        return noted

    monkeypatch.setattr(repeats, "_owners", noting)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    texts = [noise(60) + "as everybody in town knows" + noise(60) for _ in range(400)]
    texts += [noise(9) + texts[i][30:110] + noise(9) for i in range(0, 400, 8)]
    docs = list(enumerate(texts))
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows), key=repr)
    assert found == brute(docs)
    assert sum(r.n_removed > 0 for r in rows) == 50
    sizes = [int(file.read_text()) for file in Path(scratch).iterdir()]
    assert 0 < max(sizes) <= 40


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(table).collect() == []
