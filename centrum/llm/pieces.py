"""SentencePiece encoding and decoding of whole texts, for models of the merge type.

Such a model joins the best-scored pair of neighbours again and again.  The result can
be found without replaying all merges of a text: a row of pieces is the encoding exactly
when every two neighbours stay apart as they are if merged alone.  So pieces are chosen
from left to right, the longest first; a piece that doesn't fit its neighbour gives way
to the next shorter one, and a position that no piece can continue is marked as failed
and never tried again.  Every position is left by each piece once at most.

The Spark driver reads the model file, whose path is a parameter, and sends its pieces
with the tasks; their size is that of the vocabulary, whatever the data.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_file

from centrum.llm.bpe import OUTPUT, spread
from centrum.llm.textbytes import slices

SPACE = "▁"
NONE = float("-inf")  # the score of what is no piece

# Remembered words and pairs of pieces in a task. Beyond that they are forgotten and
# worked out anew, so that memory stays bounded; the result is the same.
REMEMBERED = 300_000


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    """Every byte that is no part of a character becomes a replacement character."""
    return "�", error.start + 1


codecs.register_error("centrum.one_by_one", _one_by_one)


def _packed(*ids: int) -> bytes:
    """Ids as little-endian unsigned 32-bit integers in a row."""
    return np.array(ids, "<u4").tobytes()


@dataclass(frozen=True)
class Vocabulary:
    """What a model file says, as plain values."""

    scores: dict[str, float]   # of the pieces that merging can make
    ids: dict[str, int]
    byte_ids: list[int]        # of the 256 byte pieces
    begin: int
    end: int
    texts: list[bytes]         # what each id stands for
    control: list[bool]
    spaced: list[bool]         # pieces that start with a space

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a model file of the merge type with byte pieces, which leaves texts as
        they are but for a space before them.  Others raise ``ValueError``."""
        model = model_file.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kind, rules, trained = model_file.ModelProto.SentencePiece, model.normalizer_spec, model.trainer_spec
        kinds = [p.type for p in model.pieces]
        if (trained.model_type != trained.BPE or kinds.count(kind.BYTE) != 256
                or rules.precompiled_charsmap or not rules.add_dummy_prefix
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or trained.treat_whitespace_as_suffix
                or {kind.USER_DEFINED, kind.UNUSED} & set(kinds)):
            raise ValueError(f"{path} is not a plain merge model with byte pieces")
        pieces = [p.piece for p in model.pieces]
        ids = {p: i for i, p in enumerate(pieces)}
        normal = [p for p in model.pieces if p.type == kind.NORMAL]
        byte_ids = [ids[f"<0x{b:02X}>"] for b in range(256)]
        texts = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in enumerate(byte_ids):
            texts[i] = bytes([byte])
        for i, k in enumerate(kinds):
            if k == kind.UNKNOWN:
                texts[i] = trained.unk_surface.encode()
            elif k == kind.CONTROL:
                texts[i] = b""
        return cls({p.piece: p.score for p in normal}, {p.piece: ids[p.piece] for p in normal},
                   byte_ids, ids[trained.bos_piece], ids[trained.eos_piece], texts,
                   [k == kind.CONTROL for k in kinds],
                   [k == kind.NORMAL and p.startswith(SPACE) for k, p in zip(kinds, pieces, strict=True)])


def word_finder(pieces: Iterable[str]) -> Callable[[str], list[str]]:
    """How to cut texts into words, which are encoded once however often they occur.

    The finest way that cuts no piece is exact: what would merge across a cut is no piece.
    It parts spaces from what precedes them and, where the pieces allow it, letters and
    digits from other characters.
    """
    pieces = list(pieces)
    mixed = (set(p) for p in pieces if re.search(rf"[^\w{SPACE}]", p))
    others = re.escape("".join(sorted({c for p in mixed for c in p if re.match(r"\w", c)} | {"_"})))
    ways = (rf"{SPACE}*[^\W{others}]+|{SPACE}*(?:[^\w{SPACE}]|[{others}])+|{SPACE}+",
            rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")
    return next(find for find in (re.compile(w).findall for w in ways)
                if all(len(find(p)) == 1 for p in pieces))


class Encoder:
    """Finds the pieces of texts; one per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        scores = self._scores = vocabulary.scores
        # Any character may stand alone, whether it has a piece or not.
        self._pieces = ahocorasick.Automaton()
        for piece in scores:
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        # Of each piece: the longest other one that it starts with.
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in scores), p[:1])
                         for p in scores if len(p) > 1}
        self._words = word_finder(scores)
        self._fits: dict[tuple[str, str], bool] = {}
        self._packed: dict[str, bytes] = {}
        self._ids = {p: _packed(i) for p, i in vocabulary.ids.items()}
        self._begin, self._end = _packed(vocabulary.begin), _packed(vocabulary.end)

    def merge(self, text: str) -> list[str]:
        """Merge a short text: the best-scored pair first, the leftmost of equals."""
        parts, score = list(text), self._scores.get
        joined = [score(a + b, NONE) for a, b in pairwise(parts)]
        while joined and (best := max(joined)) != NONE:
            at = joined.index(best)
            parts[at] += parts.pop(at + 1)
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NONE)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when merged alone. An empty ``left``
        asks whether merging makes ``right`` at all."""
        if len(self._fits) >= REMEMBERED:
            self._fits.clear()
        known = self._fits[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of one word, in which spaces are written as ``SPACE``."""
        size, longest = len(word), self._pieces.iter_long
        fits, shorter = self._fits.get, self._shorter.get
        failed = bytearray(size // 8 + 1)
        chosen = [""]
        at, searched, ahead = 0, 0, longest(word)
        while at < size:
            # The longest piece here. The search goes on by itself while pieces fit.
            if at != searched:
                ahead = longest(word, at)
            last, piece = next(ahead, (size, ""))
            searched = last + 1
            if searched - len(piece) != at:  # a character without a piece
                piece = word[at]
            while True:
                while piece:
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        pair = chosen[-1], piece
                        if fits(pair) or (fits(pair) is None and self.fits(*pair)):
                            break
                    piece = shorter(piece)
                if piece:
                    break
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at -= len(piece)
                piece = shorter(piece)
            chosen.append(piece)
            at = end
        return chosen[1:]

    def _pack(self, word: str) -> bytes:
        """A word's ids as little-endian 32-bit integers. A character without a piece
        becomes its bytes."""
        if len(self._packed) >= REMEMBERED:
            self._packed.clear()
        ids, byte_ids = self._ids, self.vocabulary.byte_ids
        pieces = self.split(word)
        for piece in pieces:
            if piece not in ids:
                ids[piece] = _packed(*(byte_ids[b] for b in piece.encode("utf-8", "replace")))
        packed = b"".join([ids[p] for p in pieces])
        if len(word) <= 64:
            self._packed[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """A text's ids with those of its begin and end, packed."""
        known = self._packed
        words = self._words(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self._begin, *(known.get(w) or self._pack(w) for w in words), self._end])


class Decoder:
    """Turns packed ids into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._bytes = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
        self._sizes = np.array([len(t) for t in vocabulary.texts], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._control = np.array(vocabulary.control)
        self._spaced = np.array(vocabulary.spaced)

    def decode(self, packed: bytes) -> str:
        """The text that ids stand for, without the space that encoding put before it."""
        ids = np.frombuffer(packed, "<u4")
        control = np.flatnonzero(self._control[ids])
        # No character goes on across a control id.
        parts = [spread(self._bytes, self._starts[part], self._sizes[part]).tobytes()
                 for part in np.split(ids, control)]
        text = "".join([p.decode("utf-8", "centrum.one_by_one") for p in parts])
        if len(control) == len(ids):
            return text
        first = np.argmin(self._control[ids])
        return text[int(self._spaced[ids[first]]):]


def encode(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Returns one row per input row: ``key``, ``n_tokens`` (all ids), ``token_ids`` (the ids
    as little-endian unsigned 32-bit integers in a row) and ``decoded``.  A null text
    counts as empty: a begin, an end and an empty decoded text.  Repeated rows, null keys
    and other columns of any name are harmless: only the two named columns are read.  An
    empty table gives an empty result.
    """
    vocabulary = Vocabulary.read(model)
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = T.StructType([source.schema["key"], *OUTPUT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in slices(batches, "text"):
            packed = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(p) // 4 for p in packed], pa.int64()),
                 pa.array(packed, pa.binary()),
                 pa.array([decoder.decode(p) for p in packed], pa.string())],
                names=["key", "n_tokens", "token_ids", "decoded"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
