"""The training-data jobs on small made-up tables, against plain recounts."""

import base64
import hashlib
import zlib

from pyspark.sql import functions as F

from centrum.llm import queries


def test_archived_pages(spark, scratch):
    pages = [(1, "http://a", "<p>one"), (2, "http://b", "<p>two"), (3, None, "<p>one"), (4, "http://é", None),
             (5, "http://e", ""), (6, "http://f", "<p>één" * 90_000), (7, "http://a", "<p>one")]
    (spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
     .repartition(3).write.parquet(f"{scratch}/pages.parquet"))
    for least in (0, 1, 7):
        stored = {}
        for number, _, html in pages:
            stored[html or ""] = number
        wanted = []
        for number, _, html in pages:
            data = (html or "").encode()
            other = stored[html or ""] if len(data) >= least else number
            wanted.append((number, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                           "response" if other == number else "revisit", other if other != number else None))
        found = queries.archived_pages(spark, scratch, f"{scratch}/archives{least}", least)
        assert sorted(map(tuple, found.collect())) == wanted


def test_held_out_rows(spark):
    """A row's fold is the checksum of its key as text."""
    keys = [0, 1, 17, 123_456_789_012, None]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select(queries.remainder(F.col("k"), 7))
    assert [r[0] for r in found.collect()] == [zlib.crc32(b"" if k is None else str(k).encode()) % 7 for k in keys]
