"""Web archives (WARC 1.1) as a Spark data source, ``spark.read.format("warc")``.

Every record is a gzip member of its own that states its compressed length in the ``sl``
field of the gzip header, so a reader inflates the record's headers first and jumps over
payloads that nobody asked for. Filters on the record type and on other header columns
are applied before a payload is decoded.

Archives of other writers are read too, ``.warc.gz`` and plain ``.warc``. They are read from start to end, since their records
don't tell their compressed length. ``payload`` is the body of an HTTP message, or the whole block of any other record
(``conversion``, ``metadata``, ``warcinfo`` and the like).
"""

from __future__ import annotations

import base64
import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from eventide.llm.common import salted_join

SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload_bytes long, payload binary"
_HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "date", "payload_digest", "refers_to", "payload_bytes")
_NAMES = {
    "WARC-Record-ID": "record_id",
    "WARC-Type": "record_type",
    "WARC-Target-URI": "target_uri",
    "WARC-Date": "date",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to",
}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SUFFIXES = (".warc.gz", ".warc")
# Files of this writer begin with this, lists of the complete ones with the other.
_OWN, _LIST = "records-", "_complete-"


def _clean(value: str) -> str:
    """A header value on one line: control characters and spaces percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in value)


def record(row: dict) -> bytes:
    """One record; ``payload_digest`` is the payload's SHA-1 in hexadecimal. A revisit keeps the HTTP headers, which state the payload's length, but not the payload."""
    revisit = row["record_type"] == "revisit"
    payload = row["payload"] or b""
    length = row["payload_bytes"] if revisit else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = [(name, digest if column == "payload_digest" else row.get(column)) for name, column in _NAMES.items()]
    fields += [("WARC-Profile", _PROFILE)] * revisit
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + (0 if revisit else len(payload))))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v if k == 'Content-Type' else _clean(v)}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode("utf-8", "replace") + http + (b"" if revisit else payload) + b"\r\n\r\n"


def member(data: bytes, level: int = 3) -> bytes:
    """A gzip member with its compressed and plain lengths in the header's ``sl`` field."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(body), len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path there; ``file:/x`` counts as local, ``s3a:`` and ``s3n:`` as ``s3:``.

    For ``hdfs:`` every node needs Hadoop's native client library.
    """
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = "/" + rest.lstrip("/")
    elif colon and scheme in ("s3a", "s3n"):
        path = "s3:" + rest
    return fs.FileSystem.from_uri(path)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceArrowWriter):
    """Writes each task's records to files of its own; no file grows far beyond ``file_bytes``."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        out, files = None, []
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"{folder}/{_OWN}{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(files[-1], compression=None)  # the members are packed already
                out.write(member(record(row)))
                if out.tell() >= self.file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        """Lists the complete files. Readers skip files of this writer that no list names, so retried tasks leave no records twice."""
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        names = [name.rpartition("/")[2] for m in messages if m for name in m.files]
        with store.open_output_stream(f"{folder}/{_LIST}{uuid.uuid4().hex}") as out:
            out.write("\n".join(names).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = _store(self.path)
        for m in messages:
            for name in m.files if m else []:
                store.delete_file(name)


class _Part(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


def _records(file: pa.NativeFile, wanted) -> Iterator[tuple[dict, bytes]]:
    """Headers and block of each wanted record; others' payloads are jumped over."""
    start = file.read(14)
    file.seek(0)
    if start[:2] != b"\x1f\x8b":
        return _plain_records(io.BufferedReader(file, 1 << 20), wanted)
    if start[3] == 4 and start[12:] == b"sl":
        return _members(file, file.size(), wanted)
    return _plain_records(gzip.GzipFile(fileobj=file), wanted)


def _members(file: pa.NativeFile, size: int, wanted) -> Iterator[tuple[dict, bytes]]:
    """The records of a file whose members state their lengths."""
    at = 0
    while at < size:
        file.seek(at)
        length = struct.unpack_from("<I", file.read(24), 16)[0]
        body, packer = file.read(min(length, 2048)), zlib.decompressobj(-zlib.MAX_WBITS)
        data, read = packer.decompress(body), len(body)
        while b"\r\n\r\n" not in data and (more := file.read(min(1 << 16, length - read))):
            read += len(more)
            data += packer.decompress(more)
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        if wanted(fields):
            pieces = [rest]
            while more := file.read(min(1 << 20, length - read)):
                read += len(more)
                pieces.append(packer.decompress(more))
            yield fields, b"".join(pieces)[: int(fields["content-length"])]
        at += 24 + length + 8


def _plain_records(stream: io.BufferedIOBase, wanted) -> Iterator[tuple[dict, bytes]]:
    """The records of a plain or unpacked file. One that states no length, or none that is a number, counts as empty."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records, or what follows a record without a length
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = _fields(b"".join(head))
        length = _number(fields.get("content-length")) or 0
        if wanted(fields):
            yield fields, stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\n")[1:])
    return {name.strip().lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


def _row(fields: dict[str, str], block: bytes) -> dict:
    """A revisit has no payload of its own; its HTTP headers may state how long the payload was."""
    row, payload, stated = {column: fields.get(header.lower()) for header, column in _NAMES.items()}, block, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _number(_fields(http).get("content-length"))
    revisit = row["record_type"] == "revisit"
    return row | {"payload_bytes": stated if revisit else len(payload), "payload": None if revisit else payload}


class _Reader(DataSourceReader):
    def __init__(self, path: str, part_bytes: int):
        self.path, self.part_bytes, self.wanted = path, part_bytes, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality and membership on text headers."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if name not in _NAMES.values() or isinstance(f, IsNotNull):
                yield f
            else:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together up to ``part_bytes``."""
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True)) if store.get_file_info(path).type == fs.FileType.Directory else [store.get_file_info(path)]
        name = lambda info: info.path.rpartition("/")[2]
        complete, lists = set(), [i for i in found if name(i).startswith(_LIST)]
        for info in lists:
            with store.open_input_file(info.path) as file:
                complete.update(file.read().decode().split("\n"))
        found = [i for i in found if i.path.endswith(_SUFFIXES) and (not lists or not name(i).startswith(_OWN) or name(i) in complete)]
        parts, room = [], 0
        for info in sorted(found, key=lambda i: i.path):
            if not parts or info.size > room:
                parts.append(_Part([]))
                room = self.part_bytes
            parts[-1].files.append(info.path)
            room -= info.size
        return parts or [_Part([])]

    def read(self, partition: _Part) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        names = {column: header.lower() for header, column in _NAMES.items()}
        wanted = lambda fields: all(fields.get(names[c]) in values for c, values in self.wanted.items())
        rows, held = [], 0
        for name in partition.files:
            with store.open_input_file(name) as file:
                for fields, block in _records(file, wanted):
                    row = _row(fields, block)
                    rows.append(row)
                    held += len(block)
                    if len(rows) >= 5_000 or held >= 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
        yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in _HEADER_COLUMNS] + [("payload", pa.binary())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


class WarcDataSource(DataSource):
    """Options: ``path``; ``file_bytes`` of an archive file; ``part_bytes`` that one task reads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"], int(self.options.get("part_bytes", 64 << 20)))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return _Writer(self.options["path"], int(self.options.get("file_bytes", 256 << 20)))


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(responses: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Turns repeats of a payload into revisits of one response.

    ``responses`` has ``id`` (a whole number), ``target_uri`` and ``payload`` (binary; null counts as
    empty). Of equal payloads of at least ``least_bytes`` the one with the largest id stays a
    response; the others refer to it. Returns rows to write with ``write_archive``.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    rows = responses.select("id", "target_uri", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = F.octet_length("payload") >= least_bytes
    kept = rows.where(large).groupBy("payload_digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = salted_join(rows, kept, "payload_digest", "id")
    revisit = F.coalesce(F.col("kept") != F.col("id"), F.lit(False)) & large
    uri = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return joined.select(
        uri(F.col("id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "payload_digest",
        F.when(revisit, uri(F.col("kept"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archive(records: DataFrame, path: str) -> None:
    records.write.format("warc").mode("append").save(path)
