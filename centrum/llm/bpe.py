"""Byte-pair encoding and decoding of whole texts.

A partition's distinct words are encoded together.  An index maps every pair of
neighbouring symbols to all its positions in the partition; pairs are applied in
ascending rank, each at all its positions at once, and the pairs that a merge
creates join the index.  A merge only creates pairs of a higher rank than its own
(the joined symbol did not exist before it), so one ascending pass is exact.

The vocabulary is a ``tokenizer.json`` of the byte-level kind, whose path is a
parameter.  The Spark driver reads it once and sends it with the tasks; its size is
that of the vocabulary, whatever the data.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from centrum.llm.textbytes import slices

# How byte-level vocabularies split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Text encoded together; bounds the words and ids held in a task's memory.
GROUP_BYTES = 6 << 20


def byte_symbols() -> dict[str, int]:
    """The printable characters by which vocabulary files write the 256 bytes:
    printable Latin-1 stands for itself, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary, able to encode many words at once."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, chars = spec["model"]["vocab"], byte_symbols()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in chars.items():
            self.byte_ids[byte] = vocab[char]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges],
                         np.int64).reshape(-1, 3)
        self.joined = pairs[:, 2]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self._rank_of = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank_of]
        pieces = {i: bytes(chars[c] for c in token) for token, i in vocab.items()}
        pieces |= {i: token.encode() for token, i in self.special.items()}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.piece_sizes = np.array([len(p) for p in table], np.int64)
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1 where the vocabulary has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank_of[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start (one entry
        more than words)."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n, ends = len(symbols), np.cumsum(sizes)
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        full = sizes > 0
        after[ends[full] - 1] = -1
        before[(ends - sizes)[full]] = -1

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(left: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            ranks = self.ranks(symbols[left], symbols[after[left]])
            left, ranks = left[ranks >= 0], ranks[ranks >= 0]
            if not len(left):
                return
            order = np.argsort(ranks, kind="stable")
            left, ranks = left[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist(),
                                  np.split(left, cuts), strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(part)

        if len(self._keys) and n:
            note(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(places.pop(rank)))
            # Earlier merges may have taken either symbol of a listed pair.
            at = at[(symbols[at] >= 0) & (after[at] >= 0)]
            at = at[self.ranks(symbols[at], symbols[after[at]]) == rank]
            if not len(at):
                continue
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            if chained.any():  # the same symbol three times or more: join from the left
                index = np.arange(len(at))
                first = np.maximum.accumulate(np.where(chained, 0, index))
                at = at[(index - first) % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            symbols[at], symbols[gone] = self.joined[rank], -1
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            note(np.unique(np.concatenate([left[left >= 0], at[beyond >= 0]])))
        kept = symbols >= 0
        counts = np.concatenate([[0], np.cumsum(kept)])
        return symbols[kept], np.concatenate([[0], counts[ends]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, in a row."""
        return spread(self.piece_bytes, self.piece_starts[ids], self.piece_sizes[ids]).tobytes()


def spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every range, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class _Words:
    """The distinct words met so far and their ids."""

    def __init__(self, pairs: BytePairs) -> None:
        self.pairs = pairs
        self.number: dict[str, int] = {}
        self.new: list[str] = []
        self.ids = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        for token, i in pairs.special.items():  # a special token is a word with one id
            self.number[token + "\0special"] = len(self.number)
            self.ids = np.append(self.ids, i)
            self.starts = np.append(self.starts, len(self.ids))

    def numbers(self, words: Iterable[str]) -> list[int]:
        number, new, out = self.number, self.new, []
        for word in words:
            i = number.get(word)
            if i is None:
                i = number[word] = len(number)
                new.append(word)
            out.append(i)
        return out

    def encode_new(self) -> None:
        ids, starts = self.pairs.encode_words([w.encode("utf-8", "replace") for w in self.new])
        self.starts = np.concatenate([self.starts, starts[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.new = []


OUTPUT = T.StructType([T.StructField("n_tokens", T.LongType()),
                       T.StructField("token_ids", T.BinaryType()),
                       T.StructField("decoded", T.StringType())])


def encode(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Returns one row per input row: ``key``, ``n_tokens``, ``token_ids`` (the ids as
    little-endian unsigned 32-bit integers in a row, as training jobs read them) and
    ``decoded``.  A null text counts as empty: no ids and an empty decoded text.
    Repeated rows, null keys and other columns of any name are harmless: only the two
    named columns are read.  An empty table gives an empty result.
    """
    pairs = BytePairs(tokenizer)
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType([source.schema["key"], *OUTPUT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(WORDS).findall
        split = regex.compile("(" + "|".join(map(regex.escape, pairs.special)) + ")").split \
            if pairs.special else (lambda t: [t])
        known, held, size = _Words(pairs), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            known.encode_new()
            for keys, words, counts in held:
                starts, sizes = known.starts[words], np.diff(known.starts)[words]
                ids = spread(known.ids, starts, sizes)
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                packed = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(ends - begins, pa.int64()),
                    pa.array([packed[a:b].tobytes() for a, b in zip(begins, ends, strict=True)],
                             pa.binary()),
                    pa.array([pairs.decode(ids[a:b]).decode("utf-8", "replace")
                              for a, b in zip(begins, ends, strict=True)], pa.string())],
                    names=["key", "n_tokens", "token_ids", "decoded"])

        for batch in slices(batches, "text"):
            words: list[np.ndarray] = []
            counts = []
            for value in batch.column("text").to_pylist():
                found: list[int] = []
                for k, part in enumerate(split(value or "")):
                    found += known.numbers([part + "\0special"] if k % 2 else find(part))
                words.append(np.array(found, np.int32))
                counts.append(len(found))
            held.append((batch.column("key"), np.concatenate(words), counts))
            size += batch.column("text").nbytes
            if size >= GROUP_BYTES:
                yield from flush()
                known, held, size = _Words(pairs), [], 0
        if held:
            yield from flush()

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
