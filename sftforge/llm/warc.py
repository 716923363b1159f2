"""WARC archives: one gzip member per record, read back record by record.

Pages with equal payloads are stored once. The page with the smallest key keeps
the payload in a response record; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import stored
from sftforge.llm.files import new_file, open_stream
from sftforge.session import shared_dir, unique_name

READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]
    return "\r\n".join(lines).encode()


def _uri(value: str | None) -> str:
    """A header-safe target: white space and control characters are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value or "")


def record_id(key: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(key))}>"


def warc_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object = None) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers and leaves the payload out."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(key),
        "WARC-Date": DATE,
        "WARC-Target-URI": _uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "X-Page-Key": key,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Key": refers_to}
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(_headers("WARC/1.1", fields) + body + b"\r\n\r\n") + packer.flush()


class _Members:
    """The inflated bytes of one gzip member at a time, in pieces of bounded size."""

    def __init__(self, file: BinaryIO):
        self.file, self.rest = file, b""

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the file."""
        self.rest = self.rest or self.file.read(READ_BYTES)
        self.inflate, self.buffer = zlib.decompressobj(wbits=31), b""
        return bool(self.rest)

    def more(self) -> bytes:
        """The next piece of this member; empty at its end."""
        while not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.rest or self.file.read(READ_BYTES)
            if not data:
                raise ValueError("the archive ends inside a record")
            if not self.inflate.unconsumed_tail:
                self.rest = b""
            piece = self.inflate.decompress(data, READ_BYTES)
            if self.inflate.eof:
                self.rest = self.inflate.unused_data
            if piece:
                return piece
        return b""

    def until(self, mark: bytes) -> bytes:
        while (at := self.buffer.find(mark)) < 0:
            piece = self.more()
            if not piece:
                raise ValueError("a record has no end of headers")
            self.buffer += piece
        found, self.buffer = self.buffer[:at], self.buffer[at + len(mark) :]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in pieces."""
        while size:
            piece = self.buffer or self.more()
            if not piece:
                raise ValueError("a record is shorter than its Content-Length")
            self.buffer = piece[size:]
            piece = piece[:size]
            size -= len(piece)
            yield piece


def _fields(block: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO, keep_payload: bool = False) -> Iterator[dict]:
    """Read the records of an archive in sequence, with memory that does not grow with them.

    Yields the headers (lower-case names), ``http`` headers, and the payload's size
    and SHA-256. Both digests are verified; a mismatch, a wrong length or a cut file raises ValueError.
    With ``keep_payload``, each record also carries its payload.
    """
    members = _Members(file)
    while members.next_member():
        version, fields = _fields(members.until(b"\r\n\r\n"))
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        left, block = int(fields["content-length"]), hashlib.sha1()
        head = b""
        pieces = members.take(left)
        while b"\r\n\r\n" not in head and (piece := next(pieces, None)) is not None:
            block.update(piece)
            head += piece
        head, _, body = head.partition(b"\r\n\r\n")
        digest, size, kept = hashlib.sha256(body), len(body), [body]
        for piece in pieces:
            block.update(piece)
            digest.update(piece)
            size += len(piece)
            if keep_payload:
                kept.append(piece)
        if b"".join(members.take(4)) != b"\r\n\r\n" or members.buffer or members.more():
            raise ValueError("a record does not end where its Content-Length says")
        record = {"headers": fields, "http": _fields(head)[1], "size": size, "sha256": digest.hexdigest()}
        if fields.get("warc-block-digest", "").removeprefix("sha1:") not in ("", base64.b32encode(block.digest()).decode()):
            raise ValueError("a record's block does not match its digest")
        if fields["warc-type"] == "response" and fields.get("warc-payload-digest", "").removeprefix("sha256:") not in ("", record["sha256"]):
            raise ValueError("a record's payload does not match its digest")
        yield record | ({"payload": b"".join(kept)} if keep_payload else {})


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100, file_bytes: int = 256 << 20) -> DataFrame:
    """Write a record for every page below ``folder``; returns the archives' ``path`` and number of ``records``.

    Payloads of at least ``least_bytes`` are stored once, with the smallest key. Keys must be unique. A null page has an empty payload. A new
    archive begins after ``file_bytes`` of compressed records.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    digests = stored(rows.filter(F.octet_length("html") >= least_bytes).select("key", "digest"), "page-digests")
    first = digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(first, "digest").filter("key <> refers_to").select("key", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (row for batch in batches for at in range(0, len(batch), 64) for row in batch.slice(at, 64).to_pylist())
        row = next(waiting, None)
        while row is not None:
            records = size = 0
            with new_file(folder, ".warc.gz") as (path, out):
                while row is not None and size < file_bytes:
                    data = warc_record(row["key"], row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                    out.write(data)
                    size, records, row = size + len(data), records + 1, next(waiting, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return stored(rows.join(revisits, "key", "left").select("key", "url", "html", "digest", "refers_to").mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``path``, with verified digests.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload (a revisit
    states them in its headers), ``record_type``, ``refers_to`` and ``url``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[dict] = []
                with open_stream(path) as file:
                    for r in read_records(file):
                        h, refers = r["headers"], r["headers"].get("x-refers-to-key")
                        rows.append({"page_id": int(h["x-page-key"]), "payload_bytes": int(r["http"]["content-length"]), "payload_digest": h["warc-payload-digest"].removeprefix("sha256:"), "record_type": h["warc-type"], "refers_to": refers and int(refers), "url": h["warc-target-uri"]})
                        if len(rows) == 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives below the shared folder and return what reading them gives."""
    folder = f"{shared_dir(pages.sparkSession)}/{unique_name('warc')}"
    return read_archives(write_archives(pages, folder))
