"""Tests for WARC files: lossless round trips, third-party records and corruption handling."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from namesift.llm import warc_format
from namesift.llm.tables import PAGES_SCHEMA
from namesift.llm.warc import find_archives, index_captures, read_warc, write_warc
from namesift.llm.warc_format import compress_record, read_records
from namesift.sources.tables import create_small_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import assert_same_rows

LARGE, SMALL = "é" * 50, "x" * 99

# Synthetic pages. The last field is the page id that the expected revisit record refers to, if any.
EDGE_CASE_PAGES = [
    (5, "http://a.example/5", LARGE, 3),
    (3, "http://a.example/3\r\nWARC-Type: revisit", LARGE, None),
    (3, "http://a.example/3\r\nWARC-Type: revisit", LARGE, None),
    (None, None, LARGE, 3),
    (6, "", SMALL, None),
    (7, "http://ü.example/a b", SMALL, None),
    (8, "http://a.example/8", None, None),
    (9, "http://a.example/9", "", None),
    (
        10,
        "http://a.example/10",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
        None,
    ),
    (11, "http://a.example/11", random_text(0, 400_000), None),
]

VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"intact")


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    pages_df = with_conflicting_columns(
        create_small_df(spark, [page[:3] for page in EDGE_CASE_PAGES], PAGES_SCHEMA)
    )
    output_dir = tmp_path / "crawl 100%"
    archives_df = write_warc(
        pages_df.coalesce(2), f"file://{output_dir}", archive_bytes=1000
    )
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in EDGE_CASE_PAGES
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(index_captures(read_warc(archives_df)).drop("url"), expected)

    files = list(output_dir.glob("*.warc.gz"))
    assert len(files) == archives_df.count() > 2
    records = read_warc(find_archives(spark, str(output_dir))).collect()
    assert len(records) == len(EDGE_CASE_PAGES)
    for record in records:
        bytes_from_offset = (
            output_dir / record.archive.rpartition("/")[2]
        ).read_bytes()[record.offset :]
        assert gzip.decompress(bytes_from_offset).startswith(b"WARC/1.1\r\n")
        assert record.record_type == "response" or record.payload == b""


@pytest.mark.parametrize("read_bytes", [16, 61, 2**16])
def test_records_are_parsed_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    blocks = [b"", b"a" * 200_000, random.Random(0).randbytes(70_000), VALID_RECORD]
    members = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(4)
    ]


def test_reads_record_with_base32_digest_and_folded_header():
    block = b"HTTP/1.0 200 OK\nServer: made up\n\nbody"
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(block), block)
    (parsed,) = read_records(io.BytesIO(gzip.compress(record)))
    assert (parsed.payload, parsed.error) == (b"body", None)
    assert parsed.headers["content-type"] == "application/http; msgtype=response"


def corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


# Deliberately corrupted gzip members, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block digest does not match": corrupt_record(b"intact", b"edited"),
    "payload digest does not match": compress_record(
        {"WARC-Payload-Digest": "sha256:00"}, b"x"
    ),
    "unknown algorithm": corrupt_record(b"sha256", b"crc"),
    "does not end where": corrupt_record(b"Length: 6", b"Length: 5"),
    "shorter than": corrupt_record(b"Length: 6", b"Length: 999999999999999"),
    "not a number": corrupt_record(b"Length: 6", b"Length: -6"),
    "header does not end": gzip.compress(b"WARC/1.1\r\nContent-Le"),
    "WARC version": gzip.compress(b"plain text" * 50_000),
    "incorrect data check": VALID_RECORD[:-8] + b"\0\0\0\0" + VALID_RECORD[-4:],
    "incorrect header check": b"not gzip at all",
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(complaint):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD)
    )
    assert complaint in corrupt.error and corrupt.payload is None
    assert before.payload == after.payload == b"intact"
    assert after.offset == len(VALID_RECORD) + len(CORRUPT_RECORDS[complaint])


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-20])
    (tmp_path / "empty.warc.gz").touch()
    paths = [(str(path),) for path in tmp_path.iterdir()]
    archives_df = create_small_df(spark, [*paths, *paths, (None,)], "path string")
    errors = [
        row.error
        for row in read_warc(archives_df, strict=False).orderBy("offset").collect()
    ]
    assert errors == [None, "the archive ends inside a gzip member"]
    with pytest.raises(PythonException, match="ends inside a gzip member"):
        read_warc(archives_df).collect()
