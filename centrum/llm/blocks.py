"""Blocks of documents that ask a distributed table about many small keys.

An operator may need, for every word or passage of every text, a fact about the whole
corpus.  Sending one row per occurrence would shuffle far more than the corpus.  Here
documents are dealt into blocks of bounded size; a block asks about each distinct key
once, however often it occurs, so a key that is everywhere costs one row per block; and
the answers return to the blocks that asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def with_blocks(docs: DataFrame, text: str) -> tuple[DataFrame, int]:
    """Add ``block``: rows are dealt by the hash of their text and key columns, into as
    many blocks as the texts' total size asks for.  Also returns the number of blocks."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-total // BLOCK_BYTES))
    dealt = [c for c, kind in docs.dtypes if c == text or kind in ("bigint", "int", "string")]
    return docs.withColumn("block", F.pmod(F.xxhash64(*dealt), F.lit(count)).cast("int")), count
