"""Writing and reading WARC archives, one gzip member per record.

Writing stores a payload once: of pages with equal payloads of at least 100 bytes, the
one with the smallest id is a response record and the others are revisit records that
name it. Files come from Spark's own text sink, so a lost task leaves no partial archive.

Reading splits archives of any size. A task scans its byte range for the gzip magic
number, takes a place for a record if it decodes to a WARC header, and reads every record
that starts in its range to the end, also beyond the range.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 100
RANGE_BYTES = 32 << 20
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, "
    "payload_bytes long, payload_digest string"
)


def _member(data: bytes) -> bytes:
    """``data`` as one gzip member."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def _record(page, url, payload: bytes, digest: str, response) -> bytes:
    """A record of a page; ``response`` is None or the page that has the same payload."""
    block = _HTTP + (payload if response is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{response}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return _member("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            members = []
            for row in batch.slice(first, 64).to_pylist():
                payload = (row["html"] or "").encode()
                member = _record(row["page"], row["url"], payload, row["digest"], row["response"])
                # The sink ends each row with a zero byte, which is a member's last one up to
                # 16 MB of content; an empty member brings it behind a larger record.
                member += b"" if member.endswith(b"\0") else _member(b"")
                members.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    NULL html is an empty payload. Rows that share the smallest id are all responses.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page"),
        "url",
        "html",
        F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
        (F.coalesce(F.octet_length("html"), F.lit(0)) >= LEAST_SHARED).alias("shared"),
    )
    first = (
        rows.filter("shared")
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    response = F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("response")
    rows.join(first, "digest", "left").select("page", "url", "html", "digest", response).mapInArrow(
        _records, "value binary"
    ).select(F.col("value").cast("string")).write.text(path, lineSep="\0")


class _Bytes:
    """Sequential access to a file from a position on, with a look ahead."""

    def __init__(self, file, start: int):
        file.seek(start)
        self.file, self.start, self.held = file, start, b""

    def more(self) -> bool:
        block = self.file.read(_BLOCK)
        self.held += block
        return bool(block)

    def drop(self, count: int) -> None:
        self.held = self.held[count:]
        self.start += count


def _inflate(source: _Bytes, enough: int | None = None) -> tuple[bytes, int] | None:
    """What the gzip member at the source's place decodes to, and its length; None if it is none."""
    inflate, content, used = zlib.decompressobj(31), [], 0
    total = 0
    while True:
        if used == len(source.held) and not source.more():
            return None
        part = source.held[used : used + _BLOCK]
        try:
            content.append(inflate.decompress(part, enough or 0))
        except zlib.error:
            return None
        used += len(part) - len(inflate.unused_data)
        total += len(content[-1])
        if inflate.eof or (enough and total >= enough):
            return b"".join(content), used


def _read_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip members start in a byte range."""
    source = _Bytes(file, start)
    while source.start < end:
        at = source.held.find(_MAGIC)
        if at < 0:
            source.drop(max(0, len(source.held) - len(_MAGIC) + 1))
            if not source.more():
                return
            continue
        source.drop(at)
        if source.start >= end:
            return
        head = _inflate(source, 5)
        whole = _inflate(source) if head and head[0].startswith(b"WARC/") else None
        if whole:
            yield whole[0]
        source.drop(whole[1] if whole else 1)


def _page(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _parse(record: bytes) -> dict:
    """The columns of ``RECORDS``; length and digest come from the payload where there is one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    row = {
        "page_id": _page(fields.get("WARC-Record-ID", "")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields.get("WARC-Type"),
        "refers_to": _page(fields.get("WARC-Refers-To", "")),
    }
    if row["record_type"] == "revisit":
        length = fields.get("X-Payload-Length")
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
        return row | {"payload": None, "payload_bytes": int(length) if length else None, "payload_digest": digest}
    payload = rest[: int(fields["Content-Length"])]
    if fields.get("Content-Type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def _reader(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(part["path"])
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for record in _read_range(file, part["start"], part["end"]):
                        rows.append(_parse(record))
                        size += len(record)
                        if size > _BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in a folder, with the columns of ``RECORDS``."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter("length > 0")
    start = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    ranges = files.select("path", start).withColumn("end", F.col("start") + range_bytes)
    schema = pa.schema([
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ])
    # Each row stands for much work, so the number of tasks is given, not derived from bytes.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(_reader(schema), RECORDS)
