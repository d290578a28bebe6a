"""Web captures as WARC archives, written and read by Spark, and put together again per capture.

Archives are written with Spark's text writer and read with its text reader, so they can lie in any store
that Spark reaches. Each is one gzip file, read as a stream by one task that holds one record at a time. A
capture is up to three records (request, response or revisit, metadata); request and metadata name their
response in ``WARC-Concurrent-To``, and a join on this identifier assembles them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "block binary, payload binary, payload_bytes long, payload_digest string"
)


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # concat_ws leaves out headers without a value. The writer adds the record's end.
    return F.concat(F.lit(VERSION), F.concat_ws("\r\n", *lines), F.lit(END), block)


def _name(kind: str, capture: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture, F.lit(f":{kind}>"))


def write_archives(captures: DataFrame, path: str) -> None:
    """Write ``capture_id, url, payload, digest, refers_to, about`` as WARC archives below ``path``.

    ``payload`` is text, written as UTF-8; null counts as empty. ``digest`` is its SHA-1 in hex. With a
    ``refers_to`` (the ``capture_id`` of an equal payload) the capture becomes a revisit record without
    payload. ``about`` is the text of the metadata record. Each partition gives one archive.
    """
    response, revisit = _name("response", F.col("capture_id")), F.col("refers_to").isNotNull()
    url = F.regexp_replace("url", r"[\r\n]+", " ")
    date = ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    payload = F.coalesce("payload", F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(END),
    )
    common = [("WARC-Target-URI", url), date]
    records = F.array(
        _record(F.lit("request"), _name("request", F.col("capture_id")), [("WARC-Concurrent-To", response), *common], F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(" HTTP/1.1" + END))),
        _record(
            F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
            response,
            [
                *common,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("WARC-Refers-To", _name("response", F.col("refers_to"))),
            ],
            F.concat(http, F.when(revisit, F.lit("")).otherwise(payload)),
        ),
        _record(F.lit("metadata"), _name("metadata", F.col("capture_id")), [("WARC-Concurrent-To", response), *common], F.col("about")),
    )
    captures.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parse(head: bytes, block: bytes) -> tuple:
    """A record's columns. The payload is checked against nothing but measured and digested as read."""
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    kind = fields.get("warc-type")
    payload = size = digest = None
    if kind == "response":
        payload = block.partition(END.encode())[2]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    elif kind == "revisit":
        # What was captured is described by the headers; the body stands in another record.
        found = re.search(rb"(?i)content-length:\s*([0-9]+)", block)
        size = int(found[1]) if found else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    named = (fields.get(f"warc-{name}") for name in ("record-id", "concurrent-to", "refers-to", "target-uri"))
    return (kind, *named, None if kind == "response" else block, payload, size, digest)


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Records from the pieces between version lines; a payload that holds such a line is put together."""
    source, head, block, length = None, b"", None, 0
    for file, piece in pieces:
        if block is not None and file == source:
            block += VERSION.encode() + piece
        elif block is not None:
            raise ValueError(f"{source} ends within a record")
        else:
            head, found, block = piece.partition(END.encode())
            if not found:
                block = None
                continue
            length = int(re.search(rb"(?i)content-length:\s*([0-9]+)", head)[1])
            source = file
        if len(block) >= length:
            yield _parse(head, block[:length])
            block = None
    if block is not None:
        raise ValueError(f"{source} ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives below ``path``; a table with the columns of ``RECORD_SCHEMA``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
        rows, held = [], 0
        for row in _records((file, bytes(value)) for batch in batches for file, value in zip(batch["file"], batch["value"], strict=True)):
            rows.append(row)
            held += len(row[5] or b"") + len(row[6] or b"")
            if held > 8 << 20 or len(rows) == 5000:
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    pieces = spark.read.option("lineSep", VERSION).text(path)
    return pieces.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("value")).mapInPandas(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record: ``request``, ``response`` and ``metadata``, each a struct.

    ``request`` and ``metadata`` are null where no such record names the response; of several, one is taken.
    Requests and metadata of responses that are not there are left out, as there is no capture to describe.
    """
    fields = [c for c in records.columns if c != "concurrent_to"]

    def named(kind: str) -> DataFrame:
        found = records.where(F.col("record_type") == kind).dropDuplicates(["concurrent_to"])
        return found.select(F.col("concurrent_to").alias("capture"), F.struct("record_id", "block").alias(kind))

    responses = records.where(F.col("record_type").isin("response", "revisit"))
    responses = responses.select(F.col("record_id").alias("capture"), F.struct(*fields).alias("response"))
    return responses.join(named("request"), "capture", "left").join(named("metadata"), "capture", "left").drop("capture")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) below ``path`` and return what the archives say.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Of pages with equal
    payloads of at least 1,000 bytes, the one with the largest ``page_id`` is stored and the others refer to
    it. Null html is an empty payload. Pages without a ``page_id`` refer to an equal page that has one.
    """
    # A page's number names its capture; pages that repeat a number are told apart by url and payload.
    number = F.coalesce(F.col("page_id").cast("long").cast("string"), F.lit("none"))
    digest = F.sha1(F.coalesce("html", F.lit("")))
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").alias("payload"), digest.alias("digest")
    ).withColumn("capture_id", F.concat_ws(":", number, F.substring(F.md5(F.concat_ws(" ", "url", "digest")), 1, 16)))
    kept = (
        captures.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "capture_id")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1 and kept.page_id is not null")
        .drop("n")
    )
    captures = captures.join(kept, "digest", "left").select(
        "capture_id",
        "url",
        "payload",
        "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("kept.page_id")), F.col("kept.capture_id")).alias("refers_to"),
        F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")).alias("about"),
    )
    write_archives(captures, path)
    found = assemble_captures(read_archives(pages.sparkSession, path))
    return found.select(
        F.regexp_extract(F.col("metadata.block").cast("string"), r"page: (-?[0-9]+)", 1).try_cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"capture:(-?[0-9]+)", 1).try_cast("long").alias("refers_to"),
    )
