"""Archives keep records exactly, and conditions on headers spare payloads."""

import gzip
import io
import os
import time
import zlib

import pytest

from centrum.llm import warc


def table(spark):
    rows = [(f"urn:page:{i}", f"http://x/{i}", b"<p>" + b"word %d " % i * i * 40) for i in range(40)]
    rows += [("urn:page:a b\r\nX: 1", "http://x/\r\nY: 2", b"\r\n\r\n"), ("urn:page:e", None, None),
             ("urn:page:e", None, b""), ("urn:page:long", "é", bytes(range(256)) * 20_000)]
    return rows, spark.createDataFrame(rows, "record_id string, target_uri string, payload binary")


def test_round_trip(spark, scratch):
    rows, frame = table(spark)
    warc.write_archives(frame.repartition(3), f"{scratch}/a")
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows)
    wanted = sorted((bytes(p or b""), warc.digest(p or b"")) for _, _, p in rows)
    assert sorted((bytes(r.payload), r.payload_digest) for r in found) == wanted
    assert all(r.payload_bytes == len(r.payload) and r.record_type == "response" for r in found)
    plain = {i: u for i, u, _ in rows[:40]}
    assert {r.record_id: r.target_uri for r in found if r.record_id in plain} == plain
    warc.write_archives(frame.limit(0), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").collect() == []


def test_conditions_on_headers(spark, scratch):
    _, frame = table(spark)
    folder = f"{scratch}/a"
    warc.write_archives(frame, folder)
    one = warc.read_archives(spark, folder, {"record_id": ["urn:page:7"], "record_type": ["response", "x"]})
    assert [r.record_id for r in one.collect()] == ["urn:page:7"]
    assert warc.read_archives(spark, folder, {"target_uri": [None]}).count() == 2
    assert warc.read_archives(spark, folder, starts={"target_uri": "http://x/3"}).count() == 11
    assert warc.read_archives(spark, folder, payloads=False).filter("payload is null").count() == 44
    rows = warc.read_archives(spark, folder)
    assert [rows.filter(f"payload_bytes = {n}").count() for n in (4, 5_120_000)] == [1, 1]
    with pytest.raises(Exception, match="not header columns"):
        warc.read_archives(spark, folder, {"payload": ["x"]}).count()


def test_members_are_standard_gzip_and_skippable():
    rows = [{"record_id": f"urn:{i}", "payload": b"x" * i * 9000} for i in range(9)]
    data = b"".join(map(warc.record, rows))
    assert gzip.decompress(data).count(b"WARC/1.1") == 9
    # The same records without the extra field that tells their length.
    other = b"".join(gzip.compress(gzip.decompress(warc.record(r))) for r in rows)
    for archive in (data, other):
        kept = list(warc.records(io.BytesIO(archive), lambda r: r["record_id"] in ("urn:3", "urn:8")))
        assert [(r["record_id"], len(r["payload"])) for r in kept] == [("urn:3", 27_000), ("urn:8", 72_000)]


def test_unwanted_payloads_are_not_unpacked():
    good, bad = warc.record({"record_id": "urn:1"}), bytearray(warc.record({"payload": b"ab" * 40_000}))
    bad[-8:-4] = b"\xff" * 4  # a wrong checksum, made up: unpacking to the end fails
    archive = bytes(bad) + good
    wanted = lambda r: r["record_id"] == "urn:1"
    assert len(list(warc.records(io.BytesIO(archive), wanted))) == 1
    try:
        list(warc.records(io.BytesIO(archive), lambda r: True))
    except zlib.error:
        return
    raise AssertionError("the damaged payload was not read")


def test_payloads_are_compared_with_their_digests():
    """Two made-up faults: a payload under another one's digest, and one shorter than stated."""
    fine = warc.record({"record_id": "urn:1", "payload": b"ab" * 90_000})
    other = warc.record({"record_id": "urn:2", "payload": b"x", "payload_digest": warc.digest(b"y")})
    short = gzip.compress(gzip.decompress(fine).replace(b"Length: 180000", b"Length: 180001"))
    every = lambda r: True
    for payloads in (True, False):
        assert len(list(warc.records(io.BytesIO(fine * 2), every, payloads, check=True))) == 2
        for bad in (other, short):
            with pytest.raises(ValueError, match="differs from its digest or length"):
                list(warc.records(io.BytesIO(fine + bad), every, payloads, check=True))
            assert len(list(warc.records(io.BytesIO(fine + bad), every, payloads))) == 2


def test_payloads_left_out_are_not_unpacked():
    bad = bytearray(warc.record({"payload": os.urandom(300_000)}))
    bad[-8:-4] = b"\xff" * 4  # a wrong checksum, made up
    archive = bytes(bad) + warc.record({"payload": b"abc"})
    found = list(warc.records(io.BytesIO(archive), lambda r: True, payloads=False))
    assert [(r["payload_bytes"], r["payload"]) for r in found] == [(300_000, None), (3, None)]


def test_cut_archives_fail():
    whole = warc.record({"payload": os.urandom(200_000)})
    for payloads in (True, False):
        with pytest.raises(EOFError):
            list(warc.records(io.BytesIO(whole + whole[:-90_000]), lambda r: True, payloads))


def test_time_grows_with_the_record():
    def seconds(size: int) -> float:
        archive = warc.record({"payload": os.urandom(size)})
        start = time.process_time()
        assert len(next(warc.records(io.BytesIO(archive), lambda r: True))["payload"]) == size
        return time.process_time() - start

    assert seconds(48 << 20) < 20 * max(min(seconds(8 << 20) for _ in range(3)), 0.02)
