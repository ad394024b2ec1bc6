"""Archives that other programs wrote. The records are made up for the test."""

import gzip

import pytest

from eventide.llm import warc

RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 12\r\n\r\nsoftware: x\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-TARGET-URI:http://a.example/\r\ncontent-type: application/http; msgtype=response\r\n"
    b"content-length: 50\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\n<p>a</p>\r\n",
    b"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: 19\r\n\r\nWARC/ one\r\n\r\ntwo \xc3\xa9",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: many\r\n\r\nlost",
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x:1>\r\nContent-Type: application/http\r\nContent-Length: 40\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n",
]
EXPECTED = [
    ("conversion", None, 19, b"WARC/ one\r\n\r\ntwo \xc3\xa9"), ("metadata", None, 0, b""), ("metadata", None, 0, b""),
    ("response", "http://a.example/", 10, b"<p>a</p>\r\n"), ("revisit", None, 999, None), ("warcinfo", None, 12, b"software: x\n"),
]
PACKINGS = {
    "plain.warc": b"\r\n\r\n".join(RECORDS),
    "members.warc.gz": b"".join(gzip.compress(r + b"\r\n\r\n") for r in RECORDS),
    "one_member.warc.gz": gzip.compress(b"\r\n\r\n".join(RECORDS)),
}


@pytest.mark.parametrize("name", PACKINGS)
def test_records_of_other_writers(spark, tmp_path, name):
    warc.register(spark)
    (tmp_path / name).write_bytes(PACKINGS[name])
    read = spark.read.format("warc").load(str(tmp_path))
    got = [(r.record_type, r.target_uri, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in read.collect()]
    assert sorted(got, key=str) == EXPECTED
    assert [r.payload_bytes for r in read.where("record_type = 'conversion'").collect()] == [19]


def test_files_that_no_list_names_are_skipped(spark, tmp_path):
    """What a task wrote before it was lost doesn't count; a file from elsewhere does."""
    warc.register(spark)
    pages = spark.createDataFrame([(1, "http://a.example/", bytearray(b"x"))], "id long, target_uri string, payload binary")
    warc.write_archive(warc.with_revisits(pages), str(tmp_path))
    (own,) = tmp_path.glob("records-*")
    (tmp_path / "records-lost.warc.gz").write_bytes(own.read_bytes()[:50])
    (tmp_path / "other.warc").write_bytes(RECORDS[0])
    types = [r.record_type for r in spark.read.format("warc").load(str(tmp_path)).collect()]
    assert sorted(types) == ["response", "warcinfo"]


def test_paths():
    assert warc._store("file:///tmp/a")[1] == warc._store("/tmp/a")[1] == "/tmp/a"
