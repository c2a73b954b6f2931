"""Web archives: written with one gzip member per record, and read back sequentially.

The reader inflates as it goes and frames records by their content length, so it holds one
payload at a time, and checks each payload against its digest.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.blocks import small_or_shuffled, stored
from geoenrich.session import run_dir

# Smaller payloads are always stored whole.
REVISIT_BYTES = 100
CHUNK = 1 << 16
PAGE = "<urn:x-page:{}>"
RECORDS = "page_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class DamagedArchive(ValueError):
    """An archive that ends early, or a record that isn't what its headers say."""


def record(page: int, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One record as a gzip member; a revisit of page ``first`` holds no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {PAGE.format(page)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: {PAGE.format(first)}")
    pack = zlib.compressobj(4, wbits=31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Inflated:
    """The bytes of one gzip member after another, without reading past a member's end."""

    def __init__(self, file: BinaryIO):
        self.file, self.raw, self.held, self.member = file, b"", bytearray(), None

    def begin(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        self.raw = self.raw or self.file.read(CHUNK)
        self.member = zlib.decompressobj(wbits=31)
        return bool(self.raw)

    def _more(self) -> None:
        if self.member.eof:
            raise DamagedArchive("a record is longer than its member")
        self.raw = self.raw or self.file.read(CHUNK)
        if not self.raw:
            raise DamagedArchive("the archive ends inside a record")
        try:
            self.held += self.member.decompress(self.raw, CHUNK)
        except zlib.error as error:
            raise DamagedArchive(str(error)) from error
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            self._more()
        out = bytes(self.held[:size])
        del self.held[:size]
        return out

    def headers(self) -> tuple[str, dict[str, str], int]:
        """First line, fields by lower-case name, and how many bytes they took."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            self._more()
        first, *lines = self.take(end + 4)[:-4].decode().split("\r\n")
        return first, {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}, end + 4

    def end(self) -> None:
        if self.take(4) != b"\r\n\r\n":
            raise DamagedArchive("a record doesn't end where its length says")
        while not self.member.eof:
            self._more()
        if self.held:
            raise DamagedArchive("a member holds more than its record")


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Responses and revisits of an archive, in order; raises DamagedArchive where one can't be trusted.

    Records of other types, such as requests, are passed over.
    """
    inflated = _Inflated(file)
    while inflated.begin():
        version, headers, _ = inflated.headers()
        if not version.startswith("WARC/"):
            raise DamagedArchive("no record begins here")
        kind, left = headers["warc-type"], int(headers["content-length"])
        if kind not in ("response", "revisit"):
            inflated.take(left)
            inflated.end()
            continue
        _, fields, http = inflated.headers()
        payload = inflated.take(left - http) if kind == "response" else None
        inflated.end()
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise DamagedArchive(f"{headers['warc-record-id']} doesn't match its digest")
        yield {
            "page_id": _page(headers["warc-record-id"]),
            "record_type": kind,
            "url": headers.get("warc-target-uri"),
            "refers_to": _page(headers["warc-refers-to"]) if kind == "revisit" else None,
            "payload_bytes": int(fields["content-length"]),
            "payload_digest": digest,
            "payload": payload,
        }


def _page(name: str) -> int:
    return int(name.removeprefix("<urn:x-page:").removesuffix(">"))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes a file of its own; only committed names are read.
        path, file = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if file is None and len(batch):
                store, inner = fs.FileSystem.from_uri(path)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                file = store.open_output_stream(inner, compression=None)
            for row in batch.to_pylist():
                file.write(record(row["page_id"], row["url"], row["payload"], row["digest"], row["first"]))
        if file is not None:
            file.close()
            yield pa.record_batch({"path": [path]})

    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row to WARC files in the shared checkpoint folder; returns their paths.

    Payloads are the texts in UTF-8; null counts as empty.  Of equal payloads of 100 bytes or
    more, the one with the smallest id is stored and the others refer to it.  Other columns
    are ignored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = stored(rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest"), "warc")
    stored_as = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = stored(large.join(stored_as, "digest").where("page_id != first").select("page_id", "first").distinct(), "warc")
    folder = run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    return stored(rows.join(small_or_shuffled(again, 24), "page_id", "left").mapInArrow(_write(folder), "path string"), "warc")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema([*kinds, ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, inner = fs.FileSystem.from_uri(path)
            held, size = [], 0
            with store.open_input_stream(inner, compression=None) as file:
                for row in read_records(file):
                    held.append(row)
                    size += len(row["payload"] or b"")
                    if size > 4 << 20 or len(held) >= 4096:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the WARC files named in ``path``: one row each, revisits without payload."""
    files = max(1, paths.count())
    return paths.repartition(min(files, 10_000)).mapInArrow(_read, RECORDS)
