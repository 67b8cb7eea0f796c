"""Write crawled pages as WARC archives and read archives back.

Spark's text writer produces the archives: a WARC record ends with two line breaks, which is
the line separator here. Any store that Spark can write to will do. A page whose content
another page has too is written as a ``revisit`` that refers to the page kept as
``response``. Bodies are framed in chunks as HTTP sends them, and long records are cut into
segments.

The reader parses whole files on the executors; the writer bounds their size. Records cut
into segments are put together again by the identifier of their first record, in order of
their segment numbers, and checked against the total length that the last one states. An
identifier names the page, its content and, for rows that repeat both, a number.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = b"\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 1 << 14
RECORDS_PER_FILE = 2000
_NAME = "urn:page:"
_NO_ID = "none"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = (
    "record_id string, page_id long, url string, record_type string, refers_to long, refers_to_record string, stated_digest string, "
    "segment int, total_length long, block binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The body inside chunked transfer framing; None when the framing is broken."""
    out, at = [], 0
    while True:
        line = framed.find(END, at)
        if line < 0:
            return None
        try:
            size = int(framed[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        start = line + 2
        if size < 0 or framed[start + size : start + size + 2] != END:
            return None
        out.append(framed[start : start + size])
        at = start + size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _record_id(page_id: int | None, digest: str, number: int = 1) -> str:
    return f"{_NAME}{_NO_ID if page_id is None else page_id}:{digest}" + (f":{number}" if number > 1 else "")


def page_records(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str,
    segment_bytes: int = SEGMENT_BYTES, number: int = 1,
) -> Iterator[bytes]:
    """The records of one page, without the line breaks that end them. ``number`` counts the
    pages that share both id and content."""
    digest = payload_digest(payload)
    name = _record_id(page_id, digest, number)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{_record_id(refers_to, digest)}>", "WARC-Profile": _SAME_PAYLOAD}
        yield _record(headers, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    cuts = range(0, len(block), segment_bytes)
    for segment, start in enumerate(cuts, 1):
        if segment > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{name}:segment-{segment}>",
                "WARC-Segment-Origin-ID": f"<{name}>",
                "WARC-Date": date,
                "WARC-Segment-Total-Length": len(block) if segment == len(cuts) else None,
            }
        yield _record(headers | {"WARC-Segment-Number": segment}, block[start : start + segment_bytes])


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of pages with equal content, the one with the largest ``page_id`` is the response; rows
    that repeat its id as well are responses too. A page may have no id. Null
    content counts as empty; a null or blank address is left out. ``date`` is the time of the
    crawl (default: now). Other columns are ignored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    rows = rows.withColumn("digest", digest)
    pages_by_content = rows.groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = pages_by_content.groupBy("digest").agg(F.max("page_id").alias("kept"))
    number = F.lit(1)
    if not pages_by_content.where("rows > 1").isEmpty():
        number = F.row_number().over(Window.partitionBy("digest", "page_id").orderBy("url"))
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).alias("refers_to")
    planned = rows.withColumn("number", number).join(kept, "digest").select("page_id", "url", "html", refers_to, "number")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[column for column in batch.columns], strict=True):
                page_id, url, text, other, number = (value.as_py() for value in row)
                found = list(page_records(page_id, url, text.encode(), other, date, number=number))
                yield pa.record_batch([pa.array(found, pa.binary())], names=["record"])

    (
        planned.mapInArrow(records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of one archive file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.find(b"\r\n\r\n", at)
        if head < 0:
            return
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = head + 4
        at = start + int(headers.get("content-length", 0))
        yield headers, data[start:at]


def _page(name: str | None) -> int | None:
    """The page that a record name of this module stands for; None for names of other kinds."""
    found = re.fullmatch(rf"<?{_NAME}(-?[0-9]+)(:.*)?", name or "")
    return int(found[1]) if found else None


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _READ.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            rows = []
            for headers, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                if headers.get("warc-type") not in ("response", "revisit", "continuation"):
                    continue
                number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
                record_id = (headers.get("warc-segment-origin-id") or headers.get("warc-record-id", "")).strip("<>")
                rows.append((
                    record_id,
                    _page(record_id),
                    headers.get("warc-target-uri"),
                    headers["warc-type"],
                    _page(headers.get("warc-refers-to")),
                    (headers.get("warc-refers-to") or "").strip("<>") or None,
                    headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    int(number) if number else None,
                    int(total) if total else None,
                    block,
                ))
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


_CARRIED = ["page_id", "url", "record_type", "refers_to", "record_id", "refers_to_record"]


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the HTTP message apart: body, its length and digest, and whether all is there."""
    for batch in batches:
        payloads, lengths, digests, complete = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("record_type", "stated_digest", "whole", "block"))
        for kind, stated, whole, block in zip(*columns, strict=True):
            head, _, body = block.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(END)[1:])}
            if kind == "revisit":
                payloads.append(None)
                lengths.append(int(fields.get(b"content-length", 0)))
                digests.append(stated)
                complete.append(True)
                continue
            payload = unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
            digest = None if payload is None else payload_digest(payload)
            payloads.append(payload)
            lengths.append(None if payload is None else len(payload))
            digests.append(digest)
            complete.append(whole and payload is not None and stated in (None, digest))
        yield pa.record_batch(
            [
                *[batch.column(c) for c in _CARRIED],
                pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64()),
                pa.array(digests, pa.string()), pa.array(complete, pa.bool_()),
            ],
            names=[*_CARRIED, "payload", "payload_bytes", "payload_digest", "complete"],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of all archives below ``path``: ``page_id``, ``url``, ``record_type``
    (response or revisit), ``refers_to``, ``record_id``, ``refers_to_record``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``complete``.

    A revisit has no payload of its own; length and digest are those of the page it refers
    to. A page with missing segments, broken framing or another digest than stated is
    returned with ``complete`` false. Records of other types are skipped. Archives written by
    others name their records in other ways; ``page_id`` and ``refers_to`` are null for these, and
    the names stand in ``record_id`` and ``refers_to_record``. An empty archive has no pages.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed, _READ)
    single = records.where("segment is null").withColumn("whole", F.lit(True)).drop("segment", "total_length")
    pieces = F.sort_array(F.collect_list(F.struct("segment", "block")))
    cut = (
        records.where("segment is not null")
        .groupBy("record_id")
        .agg(
            F.max("page_id").alias("page_id"), F.max("url").alias("url"), F.lit("response").alias("record_type"), F.max("refers_to").alias("refers_to"),
            F.max("refers_to_record").alias("refers_to_record"),
            F.max("stated_digest").alias("stated_digest"), F.max("total_length").alias("total_length"),
            pieces.alias("pieces"),
        )
        .withColumn("block", F.aggregate("pieces", F.lit(b""), lambda joined, piece: F.concat(joined, piece["block"])))
        .withColumn("whole", F.coalesce(F.length("block") == F.col("total_length"), F.lit(False)))
    )
    return single.unionByName(cut.select(*single.columns)).mapInArrow(
        _payloads,
        "page_id long, url string, record_type string, refers_to long, record_id string, refers_to_record string, payload binary, payload_bytes long, "
        "payload_digest string, complete boolean",
    )
