"""WARC archives without repeated payloads.

Only headers travel: (page, digest, length) rows are reduced to the first page
of each payload digest, and every other page with that digest becomes a revisit
record that refers to it.  Archives are written through Spark's text writer, so
they can lie on any file system and a lost task leaves no half file.  Reading
joins revisit records back to the responses that they refer to.

A null page body counts as empty.  Repeated ``page_id`` values give one record
per row, and each is judged by its own payload, which is part of its record's
name.  Rows without a ``page_id`` cannot be referred to: they are written as
responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS_PER_FILE = 20_000
#: Payload that a reading task passes on at once.
BATCH_BYTES = 8 << 20


def payload_digest(data: bytes) -> str:
    """Bare base32 SHA-1, as WARC headers carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_headers(pages: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes`` and ``payload_sha1`` of every page."""
    body = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.octet_length(body).cast("long").alias("payload_bytes"), F.sha1(body).alias("payload_sha1"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page with the same payload, or null for
    that page itself and for payloads under ``min_bytes``.

    The first pages are found by a partial aggregate, so a payload that many
    pages share sends one row per task; the join that follows may be split.
    """
    firsts = headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_sha1").agg(
        F.min("page_id").alias("first_page"), F.count("page_id").alias("pages")
    )
    firsts = firsts.where("pages > 1").drop("pages")
    revisits = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    return headers.join(firsts, "payload_sha1", "left").select(*headers.columns, revisits.alias("refers_to"))


def _record_id(page, digest: str) -> str:
    return f"<urn:page:{page}:{digest}>" if page is not None else f"<{uuid.uuid4().urn}>"


def _record(page, url, html, refers_to, written_at: str) -> str:
    """One WARC record without its last line end, which the writer adds."""
    body = (html or "").encode()
    digest = payload_digest(body)
    block = HTTP_HEAD.encode() + (body if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page, digest)}",
        f"WARC-Date: {written_at}",
        f"WARC-Target-URI: {re.sub(r'[\r\n]', '', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block.decode() + "\r\n"


def write_archives(pages: DataFrame, path: str, written_at: str, min_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record for every page as gzip-compressed WARC files under ``path``.

    ``written_at`` is the WARC date of the records, such as 2024-05-01T00:00:00Z.
    """
    links = resolve_revisits(page_headers(pages), min_bytes).where(F.col("refers_to").isNotNull())
    links = links.select(F.col("page_id").alias("__page"), F.col("payload_sha1").alias("__sha1"), "refers_to").distinct()
    same = (F.col("page_id") == F.col("__page")) & (F.sha1(F.coalesce("html", F.lit(""))) == F.col("__sha1"))
    linked = pages.select("page_id", "url", "html").join(links, same, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([_record(*row, written_at) for row in rows], pa.string())], names=["value"])

    records = linked.select("page_id", "url", "html", "refers_to").mapInArrow(run, "value string")
    records.write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time; lengths come from the
    headers, so a payload may hold anything."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where {line[:40]!r} stands")
        headers = {}
        while (line := stream.readline()).strip(b"\r\n"):
            name, _, value = line.decode().rstrip("\r\n").partition(":")
            headers[name] = value.removeprefix(" ")
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Records in lists of bounded length and payload."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row[-1] or b"")
        if len(found) == 1000 or size > BATCH_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest`` and, for responses, ``payload``.
    A payload that does not match its digest is an error."""
    names = {"response": None, "revisit": None}

    def page(record_id: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+):[A-Z2-7]+>", record_id or "")
        return int(found[1]) if found else None

    def rows(data: bytes) -> Iterator[tuple]:
        for headers, block in parse_archive(gzip.open(io.BytesIO(data))):
            kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind not in names:
                continue
            payload = block.split(b"\r\n\r\n", 1)[1] if kind == "response" else None
            if payload is not None and payload_digest(payload) != digest:
                raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
            yield page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind, page(headers.get("WARC-Refers-To")), digest, payload

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                for found in _batches(rows(data.as_py())):
                    columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=[x.split()[0] for x in schema.split(", ")],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, schema)


def page_records(records: DataFrame) -> DataFrame:
    """Per page its record type, full payload length and digest: a revisit
    takes the length from the response that it refers to."""
    own = records.select("page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("n"))
    originals = own.where("record_type = 'response' AND page_id IS NOT NULL").groupBy(F.col("page_id").alias("__original"), F.col("payload_digest").alias("__digest")).agg(F.max("n").alias("full"))
    same = (F.col("refers_to") == F.col("__original")) & (F.col("payload_digest") == F.col("__digest"))
    wanted = own.where("record_type = 'revisit'").join(originals, same, "left")
    columns = lambda size: ["page_id", F.col(size).alias("payload_bytes"), "payload_digest", "record_type", "refers_to"]
    return own.where("record_type = 'response'").select(*columns("n")).unionByName(wanted.select(*columns("full")))
