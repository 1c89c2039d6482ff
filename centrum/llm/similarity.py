"""Documents joined on the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets form a class, represented once from here on.
2. Every class gets a MinHash signature, cut into bands.  The numbers of bands and of
   rows in each follow from the similarity and the wanted recall.
3. Classes are shuffled on their band hashes.  Buckets with the same members are
   verified once.
4. Large buckets are cut into tiles of bounded size, so no task holds a whole bucket.
   A tile compares full n-gram sets by counting common n-grams; a pair that meets in
   several buckets counts in one of them.  A tile returns the number of links of each
   member and enough links to keep the members connected, never all pairs.
5. Connected classes become groups, numbered by their smallest document key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.components import connected_components
from centrum.llm.textbytes import Hasher, mix, slices, view, words

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
# Members of a bucket that a task compares with as many others.
TILE = 512
# N-grams compared at once; bounds a tile's working memory to TILE * CHUNK * 8 bytes.
CHUNK = 4096

_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """The chance that two sets of this similarity share a band."""
        return 1 - (1 - similarity ** self.rows) ** self.bands


def banding(similarity: float, recall: float, most_bands: int = 20) -> Banding:
    """The bands with the most rows, hence fewest chance meetings, that still reach
    ``recall`` at ``similarity`` within ``most_bands``."""
    best = Banding(most_bands, 1)
    for rows in range(1, 33):
        for bands in range(1, most_bands + 1):
            if Banding(bands, rows).recall(similarity) >= recall:
                best = Banding(bands, rows)
                break
        else:
            break
    return best


def ngram_sets(data: np.ndarray, offsets: np.ndarray, hasher: Hasher, n: int = NGRAM
               ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of every text as sorted hashes in a row, and where
    each text's start (one entry more than texts).  A text of fewer words is one
    n-gram; a text without words has none."""
    starts, ends, first = words(data, offsets, _IN_WORD)
    hashes = hasher.ranges(hasher.prefix(data), starts, ends)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words up to the text's end
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[:len(hashes) - k] = hashes[k:]
        grams = mix(grams + np.where(left > k, shifted, np.uint64(0)))
    whole = (left >= n) | (np.arange(len(hashes)) == np.repeat(first[:-1], counts))
    owner, grams = owner[whole], grams[whole]
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _signatures(grams: np.ndarray, bounds: np.ndarray, plan: Banding) -> np.ndarray:
    """One hash per band for every set; sets must not be empty."""
    rng = np.random.default_rng(7)
    out = np.zeros((len(bounds) - 1, plan.bands), np.uint64)
    for band in range(plan.bands):
        value = np.full(len(bounds) - 1, band, np.uint64)
        for factor, add in rng.integers(1, 1 << 63, (plan.rows, 2), dtype=np.uint64):
            permuted = (grams ^ add) * (factor | np.uint64(1))
            permuted ^= permuted >> np.uint64(29)
            value = mix(value + np.minimum.reduceat(permuted, bounds[:-1]))
        out[:, band] = value
    return out


def _as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def _signed(docs: DataFrame, plan: Banding) -> DataFrame:
    """``row``, ``key``, ``node`` (a hash of the n-gram set) and ``bands``; the last two
    are null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            grams, bounds = ngram_sets(*view(batch.column("text")), hasher)
            full = np.flatnonzero(np.diff(bounds))
            node, bands = np.zeros(batch.num_rows, np.uint64), np.zeros((0, plan.bands), np.uint64)
            if len(full):
                own = np.append(bounds[full], bounds[-1])
                node[full] = mix(np.add.reduceat(mix(grams), own[:-1]))
                bands = _signatures(grams, own, plan)
            some = np.zeros(batch.num_rows, bool)
            some[full] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(node.view(np.int64), mask=~some),
                 _as_lists(bands.ravel(), np.concatenate([[0], np.cumsum(some)]) * plan.bands)],
                names=["key", "node", "bands"])

    schema = f"key {docs.schema['key'].dataType.simpleString()}, node long, bands array<long>"
    return docs.mapInArrow(run, schema)


def _sets(docs: DataFrame) -> DataFrame:
    """``node`` and ``grams`` of every text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in slices(batches, "text"):
            grams, bounds = ngram_sets(*view(batch.column("text")), hasher)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                own = np.append(bounds[full], bounds[-1])
                node = mix(np.add.reduceat(mix(grams), own[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), _as_lists(grams, own)],
                    names=["node", "grams"])

    return docs.mapInArrow(run, "node long, grams array<long>")


def _compare(similarity: float):
    """The work of one tile: columns of the input as in ``_tiles``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table.column("node").to_numpy()
        part = table.column("part").to_numpy()
        copies = table.column("copies").to_numpy()
        bucket, low, high = (table.column(c)[0].as_py() for c in ("bucket", "low", "high"))
        lists = table.column("grams").chunk(0)
        bounds = lists.offsets.to_numpy()
        values = lists.values.to_numpy()[bounds[0]:bounds[-1]]
        sizes, m = np.diff(bounds).astype(np.float32), len(node)
        owner = np.repeat(np.arange(m), np.diff(bounds))
        _, column = np.unique(values, return_inverse=True)
        # N-grams of a single member add to no intersection.
        shared = np.bincount(column)[column] > 1
        owner, (_, column) = owner[shared], np.unique(column[shared], return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((m, m), np.float32)
        total = int(column[-1]) + 1 if len(column) else 0
        for start in range(0, total, CHUNK):
            a, b = np.searchsorted(column, [start, start + CHUNK])
            block = np.zeros((m, min(CHUNK, total - start)), np.float32)
            block[owner[a:b], column[a:b] - start] = 1
            common += block @ block.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if low != high:  # pairs within a part belong to that part's own tile
            linked &= part[:, None] != part[None, :]
        # Pairs that also meet in a bucket with a smaller hash count there.
        buckets = table.column("buckets").to_pylist()
        earlier = sorted({b for own in buckets for b in own if b < bucket})
        if earlier:
            number = {b: i for i, b in enumerate(earlier)}
            member = np.zeros((m, len(earlier)), np.float32)
            for i, own in enumerate(buckets):
                member[i, [number[b] for b in own if b < bucket]] = 1
            linked &= member @ member.T == 0
        label = np.arange(m)
        while True:  # the smallest member that each one is connected with
            lower = np.minimum(label, np.where(linked, label[None, :], m).min(1, initial=m))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        some = linked.any(1)
        return pa.table({"a": node[some], "b": node[label][some],
                         "links": (linked @ copies.astype(np.float64))[some].astype(np.int64)})

    return run


def similar(docs: DataFrame, key: str = "doc_id", text: str = "text",
            similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Find all documents whose word n-gram sets have at least ``similarity``.

    Returns one row per input row: ``key``, ``group_id`` (the smallest key among the
    documents that links connect, itself for a document without links) and ``n_links``
    (how many other documents have at least that similarity to it).  Case and
    punctuation don't count.  Texts without words, null ones too, have no links.
    Repeated rows link to each other.  A null key is kept, and never numbers a group
    that has another key.  Other columns are not read.
    """
    plan = banding(similarity, recall)
    source = docs.select(docs[key].alias("key"), F.lower(docs[text]).alias("text"))
    signed = _signed(source, plan).checkpoint()
    classes = (signed.filter("node is not null").groupBy("node")
               .agg(F.min("key").alias("first"), F.count("*").alias("copies"),
                    F.any_value("bands").alias("bands")))
    members = classes.select("node", "copies", "first", F.explode("bands").alias("bucket"))
    size = F.count("*").alias("size")
    whole = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("whole")
    kept = (members.groupBy("bucket").agg(size, whole).filter("size > 1")
            .groupBy("size", "whole").agg(F.min("bucket").alias("bucket")))
    found = (members.join(kept.select("bucket", "size"), "bucket")
             .groupBy("node", "copies", "first")
             .agg(F.sort_array(F.collect_list(F.struct("bucket", "size"))).alias("met"))
             .checkpoint())
    wanted = found.select("first").distinct()
    sets = (_sets(source.join(wanted, F.col("key").eqNullSafe(F.col("first")), "left_semi"))
            .groupBy("node").agg(F.any_value("grams").alias("grams")))
    links = (_tiles(found.join(sets, "node")).groupBy("bucket", "low", "high")
             .applyInArrow(_compare(similarity), "a long, b long, links long").checkpoint())
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    parts = connected_components(links)
    grouped = (classes.select("node", "first", "copies")
               .join(counts, "node", "left").join(parts, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    names = grouped.groupBy("component").agg(F.min("first").alias("group_id"))
    result = (grouped.join(names, "component")
              .select("node", "group_id",
                      (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("key", "node").join(result, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("group_id", "key").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _tiles(members: DataFrame) -> DataFrame:
    """Send every member to the tiles of its buckets in which it is compared: a bucket
    of ``parts`` parts has one tile for each pair of parts."""
    parts = F.ceil(F.col("met.size") / TILE)
    return (members.select("node", "copies", "grams", F.col("met.bucket").alias("buckets"),
                           F.explode("met").alias("met"))
            .withColumn("part", F.pmod(F.xxhash64("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .select("node", "copies", "grams", "buckets", F.col("met.bucket").alias("bucket"),
                    "part", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high")))
