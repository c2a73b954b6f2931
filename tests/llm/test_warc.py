"""Web archives: exact round trips, shared payloads, and damage that is noticed."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from geoenrich.llm.warc import DamagedArchive, read_archives, read_records, record, write_archives

# Made-up pages, with record marks inside payloads, copies, and texts of around 100 bytes.
PAGES = [
    (1, "http://a.example/", "x" * 99),
    (2, "http://a.example/\r\nb", "x" * 99),
    (9, None, "é" * 50),
    (4, "", "é" * 50),
    (7, "u", "é" * 50),
    (5, "u", None),
    (6, "u", ""),
    (8, "u", "WARC/1.1\r\n\r\n\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" * 9),
    (10, "u", "long \U0001f600" * 200_000),
]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, payload string")
    rows = {r.page_id: r for r in read_archives(write_archives(pages.repartition(3))).collect()}
    assert set(rows) == {p[0] for p in PAGES}
    for page, url, html in PAGES:
        payload, row = (html or "").encode(), rows[page]
        first = 4 if page in (9, 7) else None
        assert (row.record_type, row.refers_to) == ("revisit" if first else "response", first)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (None if first else payload)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages)).collect() == []


def made(payload, digest=None):
    return record(1, "u", payload, digest or hashlib.sha256(payload).hexdigest(), None)


def test_damage_is_noticed():
    """Deliberately damaged archives, made up for the test."""
    good = made(b"a" * 1000)
    assert len(list(read_records(io.BytesIO(good + good)))) == 2
    for bad in (good[:-9], good + good[:40], made(b"abc", "0" * 64), good[:60] + b"\0\0\0" + good[63:], b"not an archive"):
        with pytest.raises(DamagedArchive):
            list(read_records(io.BytesIO(bad)))


def test_other_records_and_header_forms():
    """A made-up archive with a request, a repeated field, and fields without a space after the colon."""
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nContent-Length:3\r\n\r\n"
    digest = hashlib.sha256(b"abc").hexdigest()
    head = f"WARC/1.1\r\nWARC-Type:response\r\nWARC-Record-ID: <urn:x-page:7>\r\nWARC-Payload-Digest: sha256:{digest}\r\nContent-Length: {len(http) + 3}\r\n\r\n"
    request = b"WARC/1.1\r\nWARC-Type: request\r\nContent-Length: 5\r\n\r\nGET /\r\n\r\n"
    archive = gzip.compress(request) + gzip.compress(head.encode() + http + b"abc\r\n\r\n")
    assert [(x["page_id"], x["payload"]) for x in read_records(io.BytesIO(archive))] == [(7, b"abc")]
