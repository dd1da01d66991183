"""Write web pages as WARC archives and read them back, joining records that were cut into segments."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
#: An HTTP response whose body comes in chunks.
HTTP_HEAD = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])

RECORD_DDL = ("record_id string, segment int, total_length long, record_type string, page_id long, "
              "refers_to long, payload_digest string, block binary")


def digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: str, size: int) -> str:
    """A body in chunked transfer framing, at most ``size`` characters to a chunk."""
    parts = [body[n:n + size] for n in range(0, len(body), size)]
    return "".join(f"{len(p.encode()):x}{LINE}{p}{LINE}" for p in parts) + f"0{LINE}{LINE}"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response, without its headers and framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def page_records(record: str, page_id: int | None, url: str | None, html: str, refers_to: int | None,
                 segment: int, chunk: int) -> list[str]:
    """The WARC records of one page, without the blank lines that end a record.

    A page that refers to another with the same payload is a revisit without a
    body. A response longer than ``segment`` characters is cut into that record
    and continuations, the last of which states the total length.
    """
    def written(kind: str, block: str, *more: tuple[str, object]) -> str:
        fields = [("WARC-Type", kind), *more, ("Content-Length", len(block.encode()))]
        return "WARC/1.1" + LINE + "".join(f"{k}: {v}{LINE}" for k, v in fields if v is not None) + LINE + block

    about = [("WARC-Record-ID", f"<urn:uuid:{uuid.UUID(record)}>"), ("WARC-Date", "2025-06-30T12:00:00Z"),
             ("WARC-Target-URI", " ".join((url or "").split()) or None), ("Page-ID", page_id),
             ("WARC-Payload-Digest", "sha1:" + digest(html.encode()))]
    if refers_to is not None:
        return [written("revisit", HTTP_HEAD, *about, ("Refers-To-Page-ID", refers_to), (
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))]
    block = HTTP_HEAD + chunked(html, chunk)
    parts = [block[n:n + segment] for n in range(0, len(block), segment)]
    if len(parts) == 1:
        return [written("response", block, *about)]
    records = [written("response", parts[0], *about, ("WARC-Segment-Number", 1))]
    for n, part in enumerate(parts[1:], 2):
        last = ("WARC-Segment-Total-Length", len(block.encode()) if n == len(parts) else None)
        records.append(written("continuation", part, ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.UUID(record), str(n))}>"),
                               ("WARC-Date", "2025-06-30T12:00:00Z"), ("WARC-Segment-Origin-ID", f"<urn:uuid:{uuid.UUID(record)}>"),
                               ("WARC-Segment-Number", n), last))
    return records


def _records(segment: int, chunk: int, *columns: Column) -> Column:
    def batch(*arrays: pa.Array) -> pa.Array:
        return pa.array([page_records(*(x.as_py() for x in row), segment, chunk) for row in zip(*arrays)],
                        pa.list_(pa.string()))

    return F.arrow_udf(batch, "array<string>")(*columns)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, segment: int = 16_384, chunk: int = 4_096
                   ) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped WARC files in the new folder ``path``.

    The payload is the html in UTF-8, empty if null. Of the pages whose payloads
    are equal and have at least ``revisit_from`` bytes, that with the largest
    page_id is a response, and the others are revisits of it. Smaller payloads
    are all responses. Repeated rows have a record each.
    """
    whole = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "payload", F.sha1("html"))
    kept = whole.groupBy("payload").agg(F.max("page_id").alias("kept"))
    refers = F.when((F.col("kept") != F.coalesce("page_id", F.col("kept") - 1)) & (F.octet_length("html") >= revisit_from),
                    F.col("kept"))
    record = F.md5(F.concat_ws(" ", F.col("page_id"), F.monotonically_increasing_id()))
    whole.join(kept, "payload").withColumn("record", record).select(F.explode(_records(
        segment, chunk, F.col("record"), F.col("page_id"), F.col("url"), F.col("html"), refers)).alias("value")).write.option(
        "lineSep", LINE + LINE).option("compression", "gzip").option("maxRecordsPerFile", 10_000).text(path)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, gzipped or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _parsed(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of the archives in ``path``, either those in one piece or the segments of the others."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_DDL.split(", ")]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, block in read_records(content.as_py()):
                    number = _number(h.get("warc-segment-number"))
                    if (number is not None) == segmented:
                        rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]), number,
                                     _number(h.get("warc-segment-total-length")), h["warc-type"], _number(h.get("page-id")),
                                     _number(h.get("refers-to-page-id")),
                                     h.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                        held += len(block)
                        if held > 8_000_000:
                            yield made(rows)
                            rows, held = [], 0
                if rows:
                    yield made(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_DDL)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_digest, payload) for each page in the archives in ``path``.

    Segments are grouped by their origin, put in order of their numbers and
    joined; a record whose length is then not the total that its last segment
    states raises an error. Revisits have no payload of their own.
    """
    pieces = _parsed(spark, path, True).groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total"),
        *(F.max_by(c, F.when(F.col("segment") == 1, 1)).alias(c) for c in (
            "record_type", "page_id", "refers_to", "payload_digest")))
    joined = pieces.withColumn("block", F.expr("aggregate(parts, X'', (whole, p) -> concat(whole, p.block))")).withColumn(
        "block", F.expr("""if(octet_length(block) <=> total, block, CAST(raise_error(concat(
            'segments of ', record_id, ' have ', octet_length(block), ' bytes of ', total)) AS binary))"""))

    def payloads(blocks: pa.Array) -> pa.Array:
        return pa.array([payload_of(b.as_py()) if b.is_valid else None for b in blocks], pa.binary())

    columns = ["page_id", "record_type", "refers_to", "payload_digest", "block"]
    return _parsed(spark, path, False).select(columns).union(joined.select(columns)).withColumn(
        "payload", F.arrow_udf(payloads, "binary")(F.when(F.col("record_type") == "response", F.col("block")))).drop("block")


def digest_column(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column."""
    def batch(values: pa.Array) -> pa.Array:
        return pa.array([None if not v.is_valid else digest(v.as_py()) for v in values], pa.string())

    return F.arrow_udf(batch, "string")(payload)


def page_summary(archived: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for the pages of :func:`read_archives`.

    Bytes and digest are those of the payload as read; a revisit has those of
    the response that it refers to.
    """
    read = archived.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
                           digest_column(F.col("payload")).alias("digest"))
    first = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("origin")).agg(
        F.struct(F.max("bytes").alias("bytes"), F.max("digest").alias("digest")).alias("of"))
    revisits = read.where("record_type = 'revisit'").join(first, F.col("refers_to") == F.col("origin"), "left").select(
        "page_id", "of.bytes", "of.digest", "record_type", "refers_to")
    return read.where("record_type = 'response'").select("page_id", "bytes", "digest", "record_type", "refers_to").union(
        revisits).toDF("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
