"""WARC archives: one gzip member per record, written and read back by Spark.

Each page becomes a ``response`` record, or a ``revisit`` record that points to
the stored copy when another page has the same payload. Records are built in
tasks and written through Spark's text writer, so archives land on any file
system Spark can write, and a retried task replaces its own file. The writer
ends each row with one byte; that byte is set to zero, which is also the last
byte of a gzip member of less than 16 MiB, so the member is handed over without
it. A larger member is followed by one zero byte of padding, which gzip readers
skip.

``read_records`` is a sequential reader for one archive: it inflates
incrementally, frames each block by its content length and verifies digests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.llm.batches import text_slices

CHUNK = 1 << 16
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_member(page_id, url: str | None, payload: bytes, refers_to=None, date: str = ARCHIVE_DATE) -> bytes:
    """One WARC record as a gzip member; a revisit when ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    # a header value holds no line breaks or other control characters
    target = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE_URN}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", _sha1(payload)),
        ("WARC-Block-Digest", _sha1(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated bytes of each gzip member, read and inflated in small chunks."""
    rest = b""
    while True:
        while not (rest := rest.lstrip(b"\0")):
            if not (rest := stream.read(CHUNK)):
                return
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            rest = rest or stream.read(CHUNK)
            if not rest:
                raise ValueError("archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, mark, body = block.partition(b"\r\n\r\n")
    if not mark:
        raise ValueError("headers do not end")
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, body


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Every record of an archive: ``headers``, ``http`` headers and ``payload``.

    Raises ``ValueError`` for a cut archive, a wrong content length or a digest
    that does not match.
    """
    for member in _members(stream):
        if not member.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers, rest = _headers(member)
        size = int(headers["content-length"])
        block, end = rest[:size], rest[size:]
        if len(block) != size or end != b"\r\n\r\n":
            raise ValueError("content length does not match the record")
        if _sha1(block) != headers["warc-block-digest"]:
            raise ValueError("block digest does not match")
        http, payload = _headers(block)
        if headers["warc-type"] == "response" and _sha1(payload) != headers["warc-payload-digest"]:
            raise ValueError("payload digest does not match")
        yield {"headers": headers, "http": http, "payload": payload}


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000, records_per_file: int = 4000) -> None:
    """Write one record per row of ``pages`` below ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is stored and the others revisit it. A null payload is
    stored as an empty one and a null url as ``about:blank``. Rows without an
    id, and repeated rows of the stored page, are stored as responses.
    """
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    stored = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .select("page", digest.alias("digest")).groupBy("digest")
        .agg(F.max("page").alias("stored"), F.count("*").alias("pages"))
        .filter("pages > 1").select("digest", "stored")
    )
    placed = rows.withColumn("digest", digest).join(stored, "digest", "left").select(
        "page", "url", "html", F.when(F.col("page") != F.col("stored"), F.col("stored")).alias("refers_to"))

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                packed = [record_member(page, url, html.encode(), refers_to)
                          for page, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns))]
                ends = [m[:-1] if m[-1] == 0 else m for m in packed]
                yield pa.RecordBatch.from_pydict({"member": pa.array(ends, pa.binary())})

    (
        placed.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)
    )


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Every record of the archives below ``path``.

    ``page_id, url, payload_bytes, payload_digest`` (hex SHA-1), ``record_type,
    refers_to, payload``; the payload of a revisit is null, its size and digest
    are those of the page.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = (f"page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              f"refers_to string, payload binary")
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in read_records(io.BytesIO(content.as_buffer())):
                    h, response = record["headers"], record["headers"]["warc-type"] == "response"
                    urn = [h.get(k, "").strip("<>").removeprefix(PAGE_URN) or None
                           for k in ("warc-record-id", "warc-refers-to")]
                    digest = base64.b32decode(h["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((urn[0], h["warc-target-uri"], int(record["http"]["content-length"]), digest,
                                 h["warc-type"], urn[1], record["payload"] if response else None))
                    held += len(record["payload"])
                    if held > 1 << 22:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    return files.mapInArrow(records, schema).withColumns(
        {c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
