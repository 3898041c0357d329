"""Web archives (WARC 1.1) written and read by Spark, without ever holding a whole payload of any size.

A payload longer than ``chunk_bytes`` is written as a segmented record, as the format
provides: the record itself and continuation records that name it and count up.  Each
segment is one row, so Spark's text writer and reader move the archives to and from any
file system.  Archives are gzip files: one task reads each from its start, and a digest
carried from segment to segment ends as that of the whole payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartoflux.llm.common import send_if_small, stage
from cartoflux.session import ship_package

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20  # bytes of segments handed to Spark together
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = b"http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT = pa.schema([
    ("record_id", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_()), ("record_type", pa.string()), ("url", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
SEGMENT_DDL = (
    "record_id string, chunk bigint, last boolean, record_type string, url string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def record_uri(page_id: Column) -> Column:
    """The record identifier of a page; :func:`page_of` is the way back."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(uri: Column) -> Column:
    return F.nullif(F.regexp_extract(uri, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("bigint")


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, first)`` of every page whose payload a page with a smaller id holds too.

    Payloads shorter than ``min_bytes`` are always stored.  Pages without an id are neither
    revisits nor referred to.
    """
    sizes = F.coalesce(F.octet_length("html"), F.lit(0))
    rows = stage(pages.where(sizes >= min_bytes).where("page_id IS NOT NULL").select("page_id", _digest().alias("digest")), "digests")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("top")).where("first < top").drop("top")
    first = send_if_small(stage(first, "first_pages"), F.lit(80))
    return rows.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()


def _digest() -> Column:
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def _head(fields: list[tuple[bytes, bytes]]) -> bytes:
    return b"WARC/1.1\r\n" + b"".join(b"%s: %s\r\n" % f for f in fields) + b"\r\n"


def _segments(record: str, url: str | None, html: memoryview, digest: str, refers_to: str | None, date: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page, each without its last line feed, which the text writer adds."""
    name = record.encode()
    sha = b"sha1:" + base64.b32encode(bytes.fromhex(digest))
    fields = [(b"WARC-Type", b"revisit" if refers_to else b"response"), (b"WARC-Record-ID", name), (b"WARC-Date", date), (b"WARC-Payload-Digest", sha)]
    if url is not None:
        fields.append((b"WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A").encode()))
    if refers_to:
        fields += [(b"WARC-Refers-To", refers_to.encode()), (b"WARC-Profile", PROFILE), (b"Content-Length", b"0")]
        yield _head(fields) + b"\r\n\r"
        return
    fields.append((b"Content-Type", b"application/http; msgtype=response"))
    many = len(html) > chunk_bytes
    for number, at in enumerate(range(0, max(1, len(html)), chunk_bytes), 1):
        part = html[at : at + chunk_bytes]
        if number > 1:
            fields = [(b"WARC-Type", b"continuation"), (b"WARC-Record-ID", b"%s#%d>" % (name[:-1], number)), (b"WARC-Date", date), (b"WARC-Segment-Origin-ID", name)]
        own = fields + ([(b"WARC-Segment-Number", b"%d" % number)] if many else [])
        if number > 1 and at + chunk_bytes >= len(html):
            own.append((b"WARC-Segment-Total-Length", b"%d" % (len(HTTP_HEAD) + len(html))))
        front = HTTP_HEAD if number == 1 else b""
        yield b"".join((_head([*own, (b"Content-Length", b"%d" % (len(front) + len(part)))]), front, part, b"\r\n\r"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzip archives below ``path``.

    The payload is the HTML in UTF-8, empty for null.  Of equal payloads of at least
    ``min_bytes``, the page with the smallest id is stored as a response and others refer to
    it as revisits.  Pages stay in the tasks that read them while the table of revisits is
    small.  ``date`` is the capture time given to all records.
    """
    ship_package(pages.sparkSession)
    seen = send_if_small(stage(revisits(pages, min_bytes), "revisits"), F.lit(80))
    rows = pages.select("page_id", "url", "html", _digest().alias("digest")).join(seen, ["page_id", "digest"], "left").select(
        record_uri(F.col("page_id")).alias("record"), "url", F.when(F.col("first").isNull(), F.col("html")).alias("html"),
        "digest", F.when(F.col("first").isNotNull(), record_uri(F.col("first"))).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            records, urls, _, digests, refers = (c.to_pylist() if i != 2 else None for i, c in enumerate(batch.columns))
            htmls = batch.column(2)
            for i, record in enumerate(records):
                buffer = htmls[i].as_buffer()  # a view, not a copy
                for text in _segments(record, urls[i], memoryview(buffer or b""), digests[i], refers[i], date.encode(), chunk_bytes):
                    held.append(text)
                    size += len(text)
                    if size >= BATCH_BYTES:
                        yield pa.record_batch([pa.array(held, pa.binary()).view(pa.string())], ["value"])
                        held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(held, pa.binary()).view(pa.string())], ["value"])

    rows.mapInArrow(run, "value string").write.text(path, compression="gzip", lineSep="\n")


class _Reader:
    """Follows the lines of archives and gives a row for each segment."""

    def __init__(self, with_payload: bool):
        self.with_payload, self.fields, self.left, self.http = with_payload, None, 0, False
        self.record, self.sha, self.size, self.parts = {}, hashlib.sha1(), 0, []

    def _take(self, data: bytes) -> None:
        self.sha.update(data)
        self.size += len(data)
        if self.with_payload:
            self.parts.append(data)

    def _end_of_head(self) -> None:
        own = self.fields
        self.left, self.parts = int(own["content-length"]), []
        if own["warc-type"] != "continuation":
            self.record, self.sha, self.size = own, hashlib.sha1(), 0
            self.http = own.get("content-type", "").startswith("application/http") and self.left > 0

    def _row(self) -> tuple:
        own, record, self.fields = self.fields, self.record, None
        number = int(own.get("warc-segment-number", 1))
        last = "warc-segment-number" not in own or "warc-segment-total-length" in own
        revisit = record["warc-type"] == "revisit"
        digest = record["warc-payload-digest"][5:] if revisit else base64.b32encode(self.sha.digest()).decode()
        return (
            record["warc-record-id"], number, last, record["warc-type"], record.get("warc-target-uri"), record.get("warc-refers-to"),
            None if revisit else self.size, digest, b"".join(self.parts) if self.with_payload and not revisit else None,
        )

    def rows(self, lines: pa.Array) -> Iterator[tuple]:
        ends = np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1)  # with their line feeds
        at, count = 0, len(lines)
        while at < count:
            if self.fields is None or self.left == 0 or self.http:
                line = lines[at].as_py()
                at += 1
                if self.http:  # the block starts with the server's answer, which is no payload
                    self.left -= len(line) + 1
                    self.http = line != b"\r"
                    if self.http or self.left:
                        continue
                elif self.fields is None:
                    if line.startswith(b"WARC/"):
                        self.fields = {}
                    continue
                elif line != b"\r":
                    name, _, value = line.decode().partition(":")
                    self.fields[name.lower()] = value.strip()
                    continue
                else:
                    self._end_of_head()
                    if self.left:
                        continue
                yield self._row()
                continue
            start = int(ends[at - 1]) if at else 0
            stop = int(np.searchsorted(ends, start + self.left))  # the line in which the payload ends
            whole = b"".join(x + b"\n" for x in lines[at : min(stop, count)].to_pylist())
            self._take(whole)
            self.left -= len(whole)
            at = stop
            if stop < count:
                self._take((lines[stop].as_py() + b"\n")[: self.left])
                self.left, at = 0, stop + 1
                yield self._row()


def read_segments(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The archives below ``path`` as a table with a row for each record identifier and chunk number.

    ``payload`` holds the chunk; ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32)
    cover the payload up to its end, so the row with ``last`` describes the whole.  Revisits
    have the digest of the payload they refer to, but no bytes of their own.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held, size = _Reader(with_payload), [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), SEGMENT)], schema=SEGMENT)
        for batch in batches:
            for row in reader.rows(batch.column(0)):
                held.append(row)
                size += 200 + len(row[-1] or b"")
                if size >= BATCH_BYTES:
                    yield pack()
                    held, size = [], 0
        if held:
            yield pack()

    return spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary")).mapInArrow(run, SEGMENT_DDL)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archives: its payload's size and digest, and how it is stored.

    ``refers_to`` is the page that holds a revisit's payload; the size is looked up there.
    """
    records = stage(read_segments(spark, path, with_payload=False).where("last").select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of(F.col("refers_to")).alias("refers_to")
    ), "records")
    wanted = records.where("refers_to IS NOT NULL").select("refers_to").distinct()
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("size"))
    stored = send_if_small(stage(stored.join(wanted, "refers_to", "left_semi").distinct(), "stored"), F.lit(80))
    return records.join(stored, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
