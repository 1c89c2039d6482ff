"""A Spark data source for WARC archives (ISO 28500), in gzip members of one record.

    spark.dataSource.register(WarcSource)
    pages.write.format("warc").mode("append").save(folder)
    read_archives(spark, folder, {"record_type": ["response"]})

Reading plans one partition per archive.  Conditions on the headers are handed to the
reader: a record's headers are unpacked first, and the payload of an unwanted record is
neither unpacked nor decoded.  They are options of the source and not Spark filters,
because Spark 4.1 keeps filters that it pushed to a Python source for all later queries on
the same DataFrame, which then lack rows.  Members written here tell their length in a gzip extra field
(``sl``), by which the reader skips to the next one; it also reads members without it.

Folders are URIs that ``pyarrow.fs`` opens, on storage that all executors share.  Each
writing task leaves one archive under a temporary name, which the commit makes visible,
so repeated or failed tasks leave no record twice.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds

SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "payload_digest string, payload_bytes long, refers_to string, payload binary")
_TYPES = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
_HEADERS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type",
            "WARC-Target-URI": "target_uri", "WARC-Date": "date",
            "WARC-Payload-Digest": "payload_digest", "WARC-Refers-To": "refers_to"}
# Profile that marks a record as a repeat of another one's payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENDING = ".warc.gz"
_BATCH_BYTES = 4 << 20
_CHUNK = 1 << 16


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _base32(given: str | None, payload: bytes) -> str:
    """The payload's digest; one given in hexadecimal, as Spark's ``sha1`` makes it, is
    rewritten."""
    if not given:
        return digest(payload)
    return base64.b32encode(bytes.fromhex(given)).decode() if len(given) == 40 else given


def _line(value: str) -> str:
    """A header value, with control characters escaped."""
    return quote(value, safe="".join(map(chr, range(32, 127)))) if not value.isprintable() else value


def record(row: dict) -> bytes:
    """One record as a gzip member.  A revisit holds the HTTP headers only."""
    payload = row.get("payload") or b""
    revisit = row.get("record_type") == "revisit"
    size = row["payload_bytes"] if revisit and row.get("payload_bytes") is not None else len(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row.get("record_type") or "response",
        "WARC-Record-ID": f"<{_line(row.get('record_id') or uuid.uuid4().urn)}>",
        "WARC-Date": row.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{_base32(row.get('payload_digest'), payload)}",
        "Content-Type": "application/http; msgtype=response"}
    if row.get("target_uri") is not None:
        headers["WARC-Target-URI"] = _line(row["target_uri"])
    if revisit:
        headers |= {"WARC-Refers-To": f"<{_line(row.get('refers_to') or '')}>",
                    "WARC-Profile": _SAME_PAYLOAD}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    plain = head.encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    extra = 12  # the length of the extra field: its name, size and two numbers
    total = 10 + 2 + extra + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", extra, b"sl", 8, total, len(plain))
            + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def _headers(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])}


def _member_size(head: bytes) -> int | None:
    """The member's length, if its extra field tells it."""
    if len(head) >= 24 and head[3] & 4 and head[12:14] == b"sl":
        return struct.unpack("<I", head[16:20])[0]
    return None


class _Member:
    """One record's gzip member, unpacked piece by piece so that no byte is moved twice."""

    def __init__(self, file, data: bytes) -> None:
        self.file, self.data = file, data  # what was read and not unpacked yet
        self.seen = len(data)              # bytes read since the member's start
        while len(self.data) < 24 and self._read():
            pass
        self.size = _member_size(self.data)
        self.unpacker = zlib.decompressobj(31)

    def _read(self) -> int:
        new = self.file.read(_CHUNK)
        self.data += new
        self.seen += len(new)
        return len(new)

    def unpack(self, most: int = 1 << 20) -> bytes:
        """The next bytes of the record; none at its end."""
        part = b""
        while not part and not self.unpacker.eof:
            if not self.data and not self._read():
                raise EOFError("the archive ends within a record")
            part = self.unpacker.decompress(self.data, most)
            self.data = self.unpacker.unconsumed_tail or self.unpacker.unused_data
        return part

    def head(self, start: bytes = b"") -> tuple[bytes, bytes]:
        """What comes before the next blank line, and the bytes unpacked beyond it."""
        while b"\r\n\r\n" not in start and (part := self.unpack(1 << 12)):
            start += part
        text, _, rest = start.partition(b"\r\n\r\n")
        return text, rest

    def body(self, start: bytes, length: int) -> bytes:
        """``length`` bytes from ``start`` on.  Unpacks to the end, where zlib compares checksums."""
        parts = [start]
        while part := self.unpack():
            parts.append(part)
        return b"".join(parts)[:length]

    def skip(self) -> bytes:
        """Pass over the rest; return what was read of the next member."""
        if self.size is None:  # only unpacking finds the end
            while self.unpack():
                pass
        if self.unpacker.eof:
            return self.data
        left = self.size - self.seen
        while left > 0:
            new = self.file.read(min(left, _CHUNK))
            if not new:
                raise EOFError("the archive ends within a record")
            left -= len(new)
        return self.data[len(self.data) + left:] if left < 0 else b""


def records(file, wanted, payloads: bool = True, check: bool = False) -> Iterator[dict]:
    """The records of one archive whose header columns satisfy ``wanted``.

    With ``check``, stored payloads are unpacked and compared with their SHA-1 digest and
    stated length, even if they are left out of the rows.
    """
    data = file.read(_CHUNK)
    while data:
        member = _Member(file, data)
        text, start = member.head()
        found = _headers(text)
        row = dict.fromkeys(_NAMES)
        for name, column in _HEADERS.items():
            row[column] = found.get(name.lower())
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>") or None
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            length, told = int(found.get("content-length", 0)), None
            if found.get("content-type", "").startswith("application/http"):
                http, start = member.head(start)
                length = max(length - len(http) - 4, 0)
                told = _headers(http).get("content-length")
            row["payload_bytes"] = int(told) if told and told.isdigit() else length
            if (payloads or check) and row["record_type"] != "revisit":
                payload = member.body(start, length)
                if check and (digest(payload), len(payload)) != (row["payload_digest"], row["payload_bytes"]):
                    raise ValueError(f"the payload of {row['record_id']} differs from its digest or length")
                row["payload"] = payload if payloads else None
            yield row
        data = member.skip() or file.read(_CHUNK)


@dataclass
class _Archive(ds.InputPartition):
    path: str


@dataclass
class _Written(ds.WriterCommitMessage):
    name: str


class _Reader(ds.DataSourceReader):
    """Reads all archives of a folder, or one archive."""

    def __init__(self, options: dict) -> None:
        self.uri = options["path"]
        self.payloads = str(options.get("payloads", "true")).lower() == "true"
        self.check = str(options.get("check", "false")).lower() == "true"
        self.headers = {k: set(v) for k, v in json.loads(options.get("headers", "{}")).items()}
        self.starts = json.loads(options.get("starts", "{}"))
        if unknown := (self.headers.keys() | self.starts.keys()) - set(_HEADERS.values()):
            raise ValueError(f"not header columns: {sorted(unknown)}")

    def partitions(self) -> list[_Archive]:
        system, path = fs.FileSystem.from_uri(self.uri)
        if system.get_file_info(path).is_file:
            return [_Archive(path)]
        files = system.get_file_info(fs.FileSelector(path))
        return [_Archive(f.path) for f in files
                if f.base_name.endswith(_ENDING) and not f.base_name.startswith(("_", "."))]

    def _wanted(self, row: dict) -> bool:
        return (all(row[k] in values for k, values in self.headers.items())
                and all((row[k] or "").startswith(start) for k, start in self.starts.items()))

    def read(self, partition: _Archive) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(_NAMES, _TYPES, strict=True)))
        system, _ = fs.FileSystem.from_uri(self.uri)
        with system.open_input_stream(partition.path, compression=None) as file:
            rows, size = [], 0
            for row in records(file, self._wanted, self.payloads, self.check):
                rows.append(row)
                size += len(row["payload"] or b"") + 200
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class _Writer(ds.DataSourceArrowWriter):
    def __init__(self, options: dict) -> None:
        self.uri = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, path = fs.FileSystem.from_uri(self.uri)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}{_ENDING}"
        with system.open_output_stream(f"{path}/_{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(record(row))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.uri)
        for message in filter(None, messages):
            system.move(f"{path}/_{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[_Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.uri)
        for message in filter(None, messages):
            system.delete_file(f"{path}/_{message.name}")


class WarcSource(ds.DataSource):
    """Format ``warc``.  Options for reading: ``payloads=false`` leaves payloads out;
    ``check=true`` compares stored payloads with their digests; ``headers`` and ``starts`` are the conditions of ``read_archives`` in JSON."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options)

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return _Writer(self.options)


def read_archives(spark: SparkSession, folder: str, headers: dict[str, list[str | None]] | None = None,
                  starts: dict[str, str] | None = None, payloads: bool = True,
                  check: bool = False) -> DataFrame:
    """The records of a folder's archives.

    ``headers`` names allowed values of header columns (``record_type``, ``record_id``,
    ``target_uri``, ``date``, ``payload_digest``, ``refers_to``), ``starts`` how a column has
    to start.  Without ``payloads`` that column is null, and payloads aren't unpacked.  With
    ``check`` they are, and one that differs from its SHA-1 digest or length fails the read.
    """
    spark.dataSource.register(WarcSource)
    return (spark.read.format("warc").option("headers", json.dumps(headers or {}))
            .option("starts", json.dumps(starts or {})).option("payloads", str(payloads).lower())
            .option("check", str(check).lower()).load(folder))


def write_archives(records: DataFrame, folder: str) -> None:
    """Add records, with any of the source's columns, to a folder.  Missing ids, dates,
    types and digests are made up as WARC asks for; null payloads count as empty."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
