"""Matches found with the run-length index equal a search of all texts."""

import numpy as np
import pytest

from centrum.llm.runindex import RunIndex


def packed(texts):
    return (np.frombuffer(b"".join(texts), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


@pytest.mark.parametrize("length", [6, 7, 12, 50])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_equals_search(length, letters):
    rng = np.random.default_rng(length)
    draw = lambda n: bytes(rng.choice(np.frombuffer(letters.encode(), np.uint8), n))
    base = [draw(90) for _ in range(4)]
    cut = lambda: (lambda b, i: b[i:i + rng.integers(0, 85)])(base[rng.integers(4)], rng.integers(0, 40))
    texts = [draw(rng.integers(0, 9)) + cut() for _ in range(60)] + [b"", b"a"]
    others = [cut() + draw(rng.integers(0, 9)) for _ in range(60)] + texts[:5] + [b"xyz" + texts[0], b""]
    owners = rng.permutation(len(texts))
    index = RunIndex(*packed(texts), owners, length)
    data, bounds = packed(others)
    found = index.owners_below(data, bounds, 10_000)
    hits = 0
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        for i in range(start, end):
            part = bytes(data[i:i + length])
            expected = min([o for t, o in zip(texts, owners, strict=True) if part in t], default=10_000) \
                if i + length <= end else 10_000
            assert found[i] == expected
            hits += expected < 10_000
    assert hits > 50
