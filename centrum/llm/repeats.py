"""Removal of passages that an earlier document already has.

A byte goes when a run of ``length`` bytes covers it that also starts in a document with
a smaller key.  To find such runs without comparing all documents:

0. Whole copies of earlier texts go at once; nobody else needs their passages.
1. In every run of ``length`` bytes the smallest hash of ``ANCHOR`` bytes is its anchor.
   Equal runs have equal anchors, and neighbouring runs mostly share one, so about one
   anchor per 16 bytes stands for all runs.
2. Blocks of documents report their distinct anchors.  Anchors of a single document
   are dropped; this leaves the repetitive part of the corpus.
3. The stretches of text that belong to the remaining anchors are shuffled by anchor.
   Each task builds a run-length index of those that differ (``runindex``) and streams the
   stretches past it: matching statistics of at least ``length`` give the first document
   that has each run.  An anchor with more stretches than an index holds, such as a common
   phrase in many surroundings, is not enough to deal them by: each of its runs is then
   shuffled by the hash of the whole run, so that only equal runs meet.
4. The answers return to the blocks, which cut the texts.

Keys are compared as whole numbers; a null key counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrum.llm import runindex
from centrum.llm.blocks import with_blocks
from centrum.llm.bpe import spread
from centrum.llm.textbytes import Hasher, slices, view

LENGTH = 50
ANCHOR = 20
NOBODY = np.iinfo(np.int64).max
# Bytes of text in one index; the tasks' working memory is about 150 times as much.
# A stretch has less than twice ``length`` bytes, which bounds an anchor's stretches.
INDEX_BYTES = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, length: int
              ) -> tuple[np.ndarray, ...]:
    """Cut the texts into stretches whose runs of ``length`` bytes share an anchor.

    Returns each stretch's text number, start, end, anchor hash and content hash.
    Stretches overlap by ``length - 1`` bytes, so every run lies in exactly one.
    """
    size = min(ANCHOR, length // 2)
    sums = hasher.prefix(data)
    grams = hasher.grams(sums, size)
    span = length - size + 1
    runs = len(data) - length + 1
    if runs <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    # The upper half of a hash decides, then the leftmost position: the same choice for
    # equal runs wherever they stand.
    bits = np.uint64(32)
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    wide = 1
    while wide < span:  # smallest over windows of 1, 2, 4, ... hashes
        step = min(wide, span - wide)
        low = np.minimum(low[:-step], low[step:])
        wide += step
    anchor = (low[:runs] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:runs] == text[length - 1:]
    change = np.ones(runs + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | ~inside[1:] | ~inside[:-1]
    starts = np.flatnonzero(change[:-1] & inside)
    ends = np.flatnonzero(change[1:] & inside) + length
    return (text[starts], starts, ends, grams[anchor[starts]],
            hasher.ranges(sums, starts, ends))


def _copies(table: pa.Table, notes: pa.Table) -> np.ndarray:
    """Which documents of a block are whole copies of earlier ones."""
    tags = notes.filter(notes.column("copy")).column(1).to_numpy()
    return np.isin(table.column("tag").to_numpy(), tags)


def _pieces(table: pa.Table, length: int) -> Iterator[tuple]:
    hasher = Hasher()
    for batch in slices(table.to_batches(), "text"):
        data, offsets = view(batch.column("text"))
        yield batch, data, offsets, stretches(data, offsets, hasher, length)


def _first_last(order: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct hash occurs first, and its smallest and largest order."""
    by = np.lexsort((order, hashes))
    starts = np.flatnonzero(np.concatenate([[True], hashes[by][1:] != hashes[by][:-1]]))
    ends = np.append(starts[1:], len(by)) - 1
    return by[starts], order[by[starts]], order[by[ends]]


def _anchors(length: int):
    """A block's distinct anchors.  The code's lowest bit tells if two of its documents have
    the anchor, the next 31 the block, and the upper half how many stretches beyond one."""

    def run(table: pa.Table, notes: pa.Table) -> pa.Table:
        table = table.filter(pa.array(~_copies(table, notes)))
        anchors, contents, orders = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch, _, _, (text, _, _, anchor, content) in _pieces(table, length):
            anchors.append(anchor)
            contents.append(content)
            orders.append(batch.column("order").to_numpy()[text])
        anchors, contents, orders = (np.concatenate(x) for x in (anchors, contents, orders))
        if not len(anchors):
            return pa.table({"anchor": pa.array([], pa.int64()), "code": pa.array([], pa.int64())})
        at, low, high = _first_last(orders, anchors)
        distinct = np.unique(contents, return_index=True)[1]
        more = np.unique(anchors[distinct], return_counts=True)[1] - 1
        block = table.column("block")[0].as_py()
        return pa.table({"anchor": anchors[at].view(np.int64),
                         "code": more << 32 | 2 * block + (low != high)})

    return run


def _repeated(length: int):
    """Of a partition with all reports of its anchors, those of repeated anchors; ``many``
    if an anchor has more stretches than one index holds."""
    most = INDEX_BYTES // (2 * length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        anchor = np.concatenate([b.column("anchor").to_numpy() for b in batches])
        code = np.concatenate([b.column("code").to_numpy() for b in batches])
        order = np.argsort(anchor)
        anchor, code = anchor[order], code[order]
        twin = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        kept = twin[1:] | twin[:-1] | (code % 2 == 1)
        new = np.flatnonzero(~twin[:-1])
        many = np.repeat(np.add.reduceat((code >> 32) + 1, new) > most, np.diff(np.append(new, len(code))))
        block = ((code & 0xFFFFFFFF) >> 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[kept]), pa.array(anchor[kept]), pa.array(np.zeros(kept.sum(), bool)),
             pa.array(many[kept])], names=["block", "anchor", "copy", "many"])

    return run


def _run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes, by its start."""
    hasher = Hasher()
    return hasher.grams(hasher.prefix(data), length)


def _candidates(length: int):
    """A block's distinct stretches that belong to repeated anchors.  Those of an anchor
    with too many are given as single runs: the run's hash as anchor, and no bytes."""

    def run(table: pa.Table, notes: pa.Table) -> pa.Table:
        table = table.filter(pa.array(~_copies(table, notes)))
        repeated = notes.filter(pc.invert(notes.column("copy")))
        wanted = repeated.column("anchor").to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, many = wanted[order], repeated.column("many").to_numpy()[order]
        parts: list[tuple] = []
        runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch, data, _, (text, start, end, anchor, content) in _pieces(table, length):
            at = np.minimum(np.searchsorted(wanted, anchor), max(len(wanted) - 1, 0))
            kept = np.flatnonzero(wanted[at] == anchor) if len(wanted) else np.zeros(0, np.int64)
            orders = batch.column("order").to_numpy()[text]
            if len(kept) and many[at[kept]].any():
                split, kept = kept[many[at[kept]]], kept[~many[at[kept]]]
                counts = end[split] - start[split] - length + 1
                hashes = spread(_run_hashes(data, length), start[split], counts)
                first, low, high = _first_last(np.repeat(orders[split], counts), hashes)
                runs.append((hashes[first], low, high))
            if len(kept):
                first, low, high = _first_last(orders[kept], content[kept])
                own = kept[first]
                sizes = end[own] - start[own]
                parts.append((anchor[own], content[own], low, high, sizes,
                              spread(data, start[own], sizes)))
        empty = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint8),)
        anchor, content, low, high, sizes, data = (
            np.concatenate(column) for column in zip(empty, *parts, strict=True))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        if len(parts) > 1:  # the same stretch may be in several pieces of the block
            first, low, _ = _first_last(low, content)
            by = np.argsort(content, kind="stable")
            new = np.flatnonzero(np.concatenate([[True], content[by][1:] != content[by][:-1]]))
            high = np.maximum.reduceat(high[by], new)
            anchor, content, data = anchor[first], content[first], spread(data, bounds[first], sizes[first])
            bounds = np.concatenate([[0], np.cumsum(sizes[first])])
        block = table.column("block")[0].as_py() if table.num_rows else 0
        texts = pa.Array.from_buffers(pa.binary(), len(anchor), [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
        run, first, last = (np.concatenate(column) for column in zip(*runs, strict=True))
        return pa.concat_tables([
            pa.table({"anchor": hashes.view(np.int64), "block": np.full(len(hashes), block, np.int32),
                      "low": low, "more": high - low, "bytes": held})
            for hashes, low, high, held in ((anchor, low, high, texts),
                                            (run, first, last, pa.nulls(len(run), pa.binary())))])

    return run


def _owners(length: int):
    """Of a partition with all stretches of its anchors: for each block's stretch, the
    first document that has each of its runs.  Stretches that no document of the block
    has to give up are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        if rows.column("bytes").null_count:
            yield _run_owners(rows.filter(pc.is_null(rows.column("bytes"))))
            rows = rows.filter(pc.is_valid(rows.column("bytes")))
        if not rows.num_rows:
            return
        rows = rows.combine_chunks()
        anchor, block, low, more = (rows.column(c).to_numpy() for c in ("anchor", "block", "low", "more"))
        texts = rows.column("bytes").chunk(0)
        content = np.concatenate([_contents(texts.slice(i, 20_000)) for i in range(0, len(texts), 20_000)])
        order = np.lexsort((low, content, anchor))
        anchor, block, low, high, content = (x[order] for x in (anchor, block, low, low + more, content))
        new = np.concatenate([[True], (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])])
        number, new = np.cumsum(new) - 1, np.flatnonzero(new)
        first, anchors = low[new], anchor[new]
        # An anchor whose stretches are all equal has one first document for all runs.
        twin = anchors[1:] == anchors[:-1]
        differ = np.concatenate([[False], twin]) | np.concatenate([twin, [False]])
        own = np.flatnonzero(~differ[number] & (first[number] < high))
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)[order]
        ones = np.arange(len(own) + 1, dtype=np.int64)
        yield _answers(block[own], content[own], ones, sizes[own] - length + 1, first[number[own]])

        several = np.flatnonzero(differ)
        data, bounds = view(texts.take(pa.array(order[new[several]])))
        place = np.cumsum(differ) - 1
        for a, b in _cuts(anchors[several], bounds):
            part, edges = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
            index = runindex.RunIndex(part, edges, first[several[a:b]], length)
            least = index.owners_below(part, edges, NOBODY)
            runs = np.diff(bounds[a:b + 1]) - length + 1
            owners = spread(least, bounds[a:b] - bounds[a], runs)
            begins = np.cumsum(runs) - runs
            # Runs of one stretch that follow each other mostly have the same owner.
            change = np.ones(len(owners), bool)
            change[1:] = owners[1:] != owners[:-1]
            change[begins] = True
            steps = np.flatnonzero(change)
            lengths = np.diff(np.append(steps, len(owners)))
            firsts = np.searchsorted(steps, np.append(begins, len(owners)))
            own = np.arange(np.searchsorted(number, several[a]), np.searchsorted(number, several[b - 1], "right"))
            own = own[differ[number[own]]]
            own = own[np.minimum.reduceat(owners, begins)[place[number[own]] - a] < high[own]]
            asked = place[number[own]] - a
            counts = np.diff(firsts)[asked]
            picked = spread(np.arange(len(steps)), firsts[asked], counts)
            yield _answers(block[own], content[own], np.concatenate([[0], np.cumsum(counts)]),
                           lengths[picked], owners[steps[picked]])

    return run


def _run_owners(rows: pa.Table) -> pa.RecordBatch:
    """The first document of each single run, for the blocks that have to give it up.
    These answers have no ``runs``: they hold wherever the run stands."""
    run, block, low, more = (rows.column(c).to_numpy() for c in ("anchor", "block", "low", "more"))
    order = np.lexsort((low, run))
    run, block, low, high = (x[order] for x in (run, block, low, low + more))
    new = np.concatenate([[True], run[1:] != run[:-1]])
    first = low[new][np.cumsum(new) - 1]
    own = np.flatnonzero(first < high)
    return _answers(block[own], run[own], np.arange(len(own) + 1), None, first[own])


def _contents(texts: pa.Array) -> np.ndarray:
    """Each text's hash, as ``stretches`` makes it."""
    data, bounds = view(texts)
    hasher = Hasher()
    return hasher.ranges(hasher.prefix(data), bounds[:-1], bounds[1:]).view(np.int64)


def _answers(block, content, bounds, runs, owners) -> pa.RecordBatch:
    """For each stretch, how many of its runs follow each other with which owner."""
    bounds = pa.array(bounds.astype(np.int32))
    runs = (pa.nulls(len(block), pa.list_(pa.int64())) if runs is None
            else pa.ListArray.from_arrays(bounds, pa.array(runs)))
    return pa.RecordBatch.from_arrays(
        [pa.array(block), pa.array(content), pa.array(np.zeros(len(block), bool)),
         runs, pa.ListArray.from_arrays(bounds, pa.array(owners))],
        names=["block", "content", "copy", "runs", "owners"])


def _cuts(anchor: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of stretches with about ``INDEX_BYTES``; an anchor's stretches stay together."""
    edges = np.append(np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])), len(anchor))
    start = 0
    while start < len(edges) - 1:
        stop = int(np.searchsorted(bounds[edges], bounds[edges[start]] + INDEX_BYTES, side="right")) - 1
        stop = max(stop, start + 1)
        yield int(edges[start]), int(edges[stop])
        start = stop


def _cut(length: int, names: list[str]):
    """Cut the texts of a block by the answers for its stretches."""

    def run(table: pa.Table, notes: pa.Table) -> pa.Table:
        table = table.append_column("whole", pa.array(_copies(table, notes)))
        answers = notes.filter(pc.invert(notes.column("copy")))
        single = answers.filter(pc.is_null(answers.column("runs"))).sort_by("content")
        answers = answers.filter(pc.is_valid(answers.column("runs")))
        answers = answers.combine_chunks().take(pc.sort_indices(answers, [("content", "ascending")])) \
            if answers.num_rows else answers
        known = answers.column("content").to_numpy()
        lists = {c: answers.column(c).combine_chunks() for c in ("runs", "owners")} if len(known) else {}
        firsts = lists["runs"].offsets.to_numpy() if lists else np.zeros(1, np.int64)
        lengths, owners = ((lists[c].values.to_numpy() for c in ("runs", "owners")) if lists
                           else (np.zeros(0, np.int64),) * 2)
        out = []
        for batch, data, offsets, (text, start, _, _, content) in _pieces(table, length):
            gone = np.zeros(len(data) + 1, np.int64)
            content = content.view(np.int64)
            at = np.minimum(np.searchsorted(known, content), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[at] == content) if len(known) else np.zeros(0, np.int64)
            if len(hit):
                counts = np.diff(firsts)[at[hit]]
                step = spread(np.arange(len(lengths)), firsts[at[hit]], counts)
                size = lengths[step]
                into = np.cumsum(size) - size
                into -= np.repeat(into[np.cumsum(counts) - counts], counts)
                begin = np.repeat(start[hit], counts) + into
                older = owners[step] < np.repeat(batch.column("order").to_numpy()[text[hit]], counts)
                gone += np.bincount(begin[older], minlength=len(gone))
                gone -= np.bincount((begin + size + length - 1)[older], minlength=len(gone))
            if single.num_rows:
                begin, owner = _find_runs(data, single, length)
                own = np.searchsorted(offsets, begin, side="right") - 1
                older = (begin + length <= offsets[own + 1]) & (owner < batch.column("order").to_numpy()[own])
                gone += np.bincount(begin[older], minlength=len(gone))
                gone -= np.bincount(begin[older] + length, minlength=len(gone))
            sizes = np.diff(offsets)
            whole = batch.column("whole").to_numpy(zero_copy_only=False) & (sizes >= length)
            removed = (np.cumsum(gone)[:-1] > 0) | np.repeat(whole, sizes)
            out.append(_cut_batch(batch, data, offsets, removed, names))
        return pa.Table.from_batches(out)

    return run


def _find_runs(data: np.ndarray, single: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of these answers, sorted by content, start, and their owners."""
    known = single.column("content").to_numpy()
    owners = pc.list_flatten(single.column("owners")).to_numpy()
    hashes, bits = _run_hashes(data, length), np.uint64(44)
    # Most runs are ruled out by the upper bits of their hash.
    likely = np.zeros(1 << 20, bool)
    likely[known.view(np.uint64) >> bits] = True
    begin = np.flatnonzero(likely[hashes >> bits])
    wanted = hashes[begin].view(np.int64)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    hit = known[at] == wanted
    return begin[hit], owners[at[hit]]


def _cut_batch(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, removed: np.ndarray,
               names: list[str]) -> pa.RecordBatch:
    total = np.concatenate([[0], np.cumsum(removed)])
    n_removed = np.diff(total[offsets])
    first = removed.copy()
    first[1:] &= ~removed[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    first[borders] = removed[borders]
    n_spans = np.diff(np.concatenate([[0], np.cumsum(first)])[offsets])
    ends = offsets - total[offsets]
    kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~removed])])
    columns = [batch.column(c) for c in names]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(np.diff(offsets)), pa.array(n_removed), pa.array(n_spans), kept],
        names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])


RESULT = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
          T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Cut from every text what runs of ``length`` bytes share with documents of smaller
    keys.

    Returns every input row and column, and ``n_bytes``, ``n_removed``, ``n_spans`` (how
    many separate pieces were cut) and ``kept`` (the remaining UTF-8 bytes; a cut may
    split a character).  Input columns of these names are replaced.  Runs are judged on
    the texts as given, not on what is left of them; repeats within one document stay,
    and so do those between rows that share a key.  Null texts count as empty.
    """
    names = [c for c in docs.columns if c not in {f.name for f in RESULT}]
    inner = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(names) if c != text],
                        F.coalesce(docs[key].cast("long"), F.lit(NOBODY - 1)).alias("order"),
                        docs[text].alias("text"))
    dealt, _ = with_blocks(inner.withColumn("tag", F.xxhash64("order", "text")), "text")
    blocks = dealt.groupBy("block")
    same = [F.xxhash64("text").alias("a"), F.crc32("text").alias("b"), F.octet_length("text").alias("c")]
    texts = dealt.filter("text is not null").select("block", "tag", "order", *same)
    firsts = texts.groupBy("a", "b", "c").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    copies = (texts.join(firsts.filter("n > 1"), ["a", "b", "c"]).filter("order > first")
              .select(F.col("block").alias("block"), F.col("tag").alias("anchor"), F.lit(True).alias("copy"),
                      F.lit(False).alias("many")))

    repeated = (blocks.cogroup(copies.groupBy("block")).applyInArrow(_anchors(length), "anchor long, code long")
                .repartition("anchor")
                .mapInArrow(_repeated(length), "block int, anchor long, copy boolean, many boolean"))
    answers = (blocks.cogroup(repeated.unionAll(copies).groupBy("block"))
               .applyInArrow(_candidates(length), "anchor long, block int, low long, more long, bytes binary")
               .repartition("anchor")
               .mapInArrow(_owners(length), "block int, content long, copy boolean, runs array<long>, "
                                            "owners array<long>"))
    nothing = F.array().cast("array<long>")
    notes = answers.unionAll(copies.select("block", "anchor", "copy", nothing, nothing))
    own = [c for c in inner.columns if c not in ("order", "text")]
    schema = T.StructType([dealt.schema[c] for c in [*own, "text"]] + RESULT)
    cut = blocks.cogroup(notes.groupBy("block")).applyInArrow(_cut(length, [*own, "text"]), schema)
    places = {c: f"c{i}" for i, c in enumerate(names)} | {text: "text"}
    return cut.select(*[F.col(places[c]).alias(c) for c in names], *[f.name for f in RESULT])
