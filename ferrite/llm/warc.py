"""Web archives: pages written as WARC records, and archives read back whole.

Writing: a page becomes an HTTP response whose body is sent in chunks. Of
pages with equal payloads the one with the smallest id is stored as a
``response``, the others as ``revisit`` records that refer to it. A record
longer than a segment is divided: the first segment keeps the record's type,
the rest are ``continuation`` records that name it as their origin.

Reading: records are cut out of the files by Spark's text reader, so large
archives are read by many tasks and from any store that Spark reads. Segments
are grouped by their origin's identifier, put in order of segment number, and
checked against the total length that the last one states; then the chunked
framing is decoded. Records in one piece skip the grouping.

The text reader cuts at the version that starts each record, 1.0 or 1.1. The
writer puts a chunk boundary into any such text of a payload, so it is never cut
there. In archives of other writers a record whose payload holds one ends there
and is marked incomplete.

NULL pages count as empty. Records are named after a page's id and digest, so
pages that share an id stay apart. Those of pages without an id are named after
URL and digest; no other record refers to them, so their payloads are stored
each time unless a page with an id has the same. Rows that repeat an id and its
page come back as often as they were written. An empty table gives an archive
without records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrite.llm.common import first_per_key, text_or_empty

VERSION = "WARC/1.1\r\n"
#: What versions 1.0 and 1.1 have in common.
ANY_VERSION = "WARC/1."
END = "\r\n\r\n"
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
#: Records in one archive file, so that no file grows with the table.
FILE_RECORDS = 20_000
RECORD_ID = "urn:page:"
#: The date that all records carry: an archive of the same pages is the same.
DATE = "1970-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: 40 bits, or eight digits, at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * n, 10), 16, 32), 8, "0") for n in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing, with a boundary inside anything like a version line."""
    out = []
    for part in re.split(rb"(?<=WARC)(?=/)", payload):
        for start in range(0, len(part), CHUNK_BYTES):
            piece = part[start : start + CHUNK_BYTES]
            out.append(b"%x\r\n%b\r\n" % (len(piece), piece))
    return b"".join([*out, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken."""
    out, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        size = body[at:line_end].split(b";")[0].strip()
        if line_end < 0 or not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        start, length = line_end + 2, int(size, 16)
        if not length:
            return b"".join(out)
        if body[start + length : start + length + 2] != b"\r\n":
            return None
        out.append(body[start : start + length])
        at = start + length + 2


def _record(headers: dict[str, str | int | None], block: bytes) -> bytes:
    """A record without the two line breaks that end it."""
    named = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}\r\n" for k, v in headers.items() if v is not None)
    return f"{VERSION}{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def records(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page."""
    key = f"{page_id}:{digest}" if page_id is not None else "unnumbered:" + hashlib.sha1(f"{url!r} {digest}".encode()).hexdigest()
    name = f"<{RECORD_ID}{key}>"
    headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": DATE, "WARC-Target-URI": url}
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        same = {"WARC-Type": "revisit", "WARC-Refers-To": f"<{RECORD_ID}{refers_to}:{digest}>"}
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(headers | http | same | profile, HTTP_HEAD)
        return
    block = HTTP_HEAD + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(headers | http, block)
        return
    for number, start in enumerate(range(0, len(block), segment_bytes), 1):
        end = min(start + segment_bytes, len(block))
        more = {"WARC-Segment-Number": number}
        if number > 1:
            more |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{RECORD_ID}{key}:{number}>", "WARC-Segment-Origin-ID": name}
        if end == len(block):
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record(headers | (http if number == 1 else {}) | more, block[start:end])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", dedup_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a page per record as gzipped WARC files in the new folder ``path``.

    Payloads of at least ``dedup_bytes`` are stored once. Equal ones are found
    by digest, on rows without the payload.
    """
    html = text_or_empty(html_col)
    named = pages.select(
        F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), html.alias("html"), base32_sha1(html).alias("digest")
    )
    repeated = named.where(F.octet_length("html") >= dedup_bytes).select("page_id", "digest")
    first = first_per_key(repeated, "digest", F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for record in records(**row, segment_bytes=segment_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    joined = named.join(first, "digest", "left")
    rows = joined.select("page_id", "url", F.col("html").cast("binary").alias("payload"), "digest", refers_to.alias("refers_to"))
    lines = rows.mapInArrow(written, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``: its main headers and its ``block``.

    ``complete`` is false where the block is shorter than the record states.
    """
    raw = spark.read.option("lineSep", ANY_VERSION).text(path).where(F.col("value").rlike(r"\A[01]\r\n"))
    head = F.substring_index("value", END, 1)

    def header(name: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    length = header("Content-Length").cast("long")
    start = F.octet_length(head) + len(END) + 1
    block = F.substr(F.col("value").cast("binary"), start.cast("int"), length.cast("int"))
    found = raw.where(length.isNotNull()).select(
        header("WARC-Type").alias("type"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("uri"),
        header("WARC-Payload-Digest").alias("payload_digest"),
        header("WARC-Refers-To").alias("refers_to"),
        F.coalesce(header("WARC-Segment-Number").cast("int"), F.lit(0)).alias("segment"),
        header("WARC-Segment-Origin-ID").alias("origin_id"),
        header("WARC-Segment-Total-Length").cast("long").alias("total_length"),
        length.alias("length"),
        block.alias("block"),
    )
    return found.withColumn("complete", F.octet_length("block") == F.col("length")).drop("length")


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per whole record: ``type, record_id, uri, payload_digest, refers_to, payload, complete``.

    ``payload`` is the HTTP body without its framing, NULL for revisits and
    where a segment is missing or a length is wrong; ``complete`` is false
    then.
    """
    kept = ["type", "record_id", "uri", "payload_digest", "refers_to"]
    whole = segments.where("segment = 0").select(*kept, F.array("block").alias("blocks"), "complete")
    origin = F.coalesce("origin_id", "record_id").alias("origin")
    parts = segments.where("segment > 0").groupBy(origin).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept],
        F.array_distinct(F.sort_array(F.collect_list(F.struct("segment", "block")))).alias("parts"),
        F.max("segment").alias("last"), F.count("*").alias("found"), F.countDistinct("segment").alias("distinct"),
        F.max("total_length").alias("total_length"), F.sum(F.octet_length("block")).alias("length"), F.bool_and("complete").alias("complete"),
    )
    # Segments of equal pages under one id are equal; each comes as often as the page was written.
    whole_parts = "complete and type is not null and size(parts) = last and distinct = last"
    right = F.expr(f"{whole_parts} and found % last = 0 and length <=> total_length * (found div last)")
    written = F.when(right, F.expr("cast(found div last as int)")).otherwise(1)
    joined = parts.select(*kept, F.transform("parts", lambda p: p["block"]).alias("blocks"), right.alias("complete"), F.explode(F.sequence(F.lit(1), written)))
    joined = joined.drop("col")

    def payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_payload(b"".join(blocks.as_py())) if blocks.is_valid else None for blocks in batch], pa.binary())

    readable = F.when(F.col("complete") & (F.col("type") != "revisit"), F.col("blocks"))
    read = whole.unionByName(joined).withColumn("payload", F.arrow_udf(payloads, "binary")(readable))
    fine = F.col("complete") & ((F.col("type") != "response") | F.col("payload").isNotNull())
    return read.select(*kept, "payload", fine.alias("complete"))


def _payload(block: bytes) -> bytes | None:
    """The body of an HTTP message, or the block itself if it is none."""
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if re.search(rb"(?im)^transfer-encoding:.*chunked", head) else body


def archived_pages(whole: DataFrame) -> DataFrame:
    """One row per archived page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Sizes and digests are those of the payloads read back; a revisit has those
    of the response it refers to.
    """
    number = lambda name: F.nullif(F.regexp_extract(name, rf"<{RECORD_ID}(-?\d+):", 1), F.lit("")).cast("long")
    read = whole.where("type in ('response', 'revisit')").select(
        "record_id", F.col("type").alias("record_type"), F.col("refers_to").alias("origin"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"),
    ).checkpoint()
    stored = read.where("record_type = 'response'")
    named = stored.where(F.col("record_id").isNotNull()).withColumn("origin", F.col("record_id"))
    responses = first_per_key(named, "origin", F.max(F.struct("payload_bytes", "payload_digest")).alias("payload")).select("origin", "payload.*")
    revisits = read.where("record_type = 'revisit'").select("record_id", "record_type", "origin").join(responses, "origin", "left")
    columns = [number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type"]
    nothing = F.lit(None).cast("long").alias("refers_to")
    return stored.select(*columns, nothing).unionByName(revisits.select(*columns, number("origin").alias("refers_to")))
