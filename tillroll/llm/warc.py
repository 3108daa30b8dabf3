"""Write and read WARC archives, and assemble their records into captures.

A capture is up to four records: the request, the response (or a revisit that
refers to an earlier response with the same payload) and metadata, tied by
``WARC-Concurrent-To``. Archives are written by Spark's text writer, whose line
separator is the end of a WARC record, so any file system works and a lost task
leaves nothing behind.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.staging import new_folder, stage

_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = ("record_id string, type string, uri string, concurrent_to array<string>, refers_to string, "
                 "digest string, http string, payload binary")


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, as WARC headers give it."""
    def four_letters(digits: Column) -> Column:
        bits = F.conv(digits, 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                          for shift in (15, 10, 5, 0)])

    # Five hexadecimal digits at a time; the lambda's argument is computed once.
    return F.array_join(F.transform(F.regexp_extract_all(F.sha1(data), F.lit("(.{5})")), four_letters), "")


def _urn(kind: str, *parts: Column) -> Column:
    text = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *[p.alias(f"p{i}") for i, p in enumerate(parts)])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """One record without its end; null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    size = F.octet_length(block).cast("string")
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
                                F.concat(F.lit("WARC-Record-ID: "), record_id),
                                F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"), *headers,
                                F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), size)),
                    F.lit(_END), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 0) -> None:
    """Write request, response and metadata records of every page to ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is the response and the others are revisits of it. A
    null html is an empty payload, a null url an empty one. Pages without an id
    never serve as the response others refer to, unless none has one. The id
    goes into the metadata record as ``capture-id``. Other columns are not read.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    url = F.translate(F.coalesce(url_col, F.lit("")), "\r\n", "")
    pages = pages.select(F.col(id_col).alias("id"), url.alias("url"), html.alias("html"), sha1_base32(html).alias("digest"))
    firsts = pages.groupBy("digest").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias("first"))
    pages = pages.join(firsts, "digest")
    own = _urn("capture", F.col("id"), F.col("url"), F.col("digest"))
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), own)
    again = (F.col("first").isNotNull() & ~F.struct("id", "url").eqNullSafe(F.col("first"))
             & (F.octet_length("html") >= revisit_bytes))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END))
    refers = F.when(again, F.concat(F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "),
                                    _urn("capture", F.col("first.id"), F.col("first.url"), F.col("digest"))))
    response = _record(F.when(again, "revisit").otherwise("response"), own, "application/http;msgtype=response",
                       F.concat(head, F.when(again, "").otherwise(F.col("html"))), target, digest, refers)
    host = F.coalesce(F.parse_url(F.when(F.col("url").rlike(r"^[a-z]+://[\w.:-]+(/[\w./-]*)?$"), F.col("url")), F.lit("HOST")), F.lit(""))
    request = _record("request", _urn("request", own), "application/http;msgtype=request",
                      F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END)),
                      target, concurrent)
    metadata = _record("metadata", _urn("metadata", own), "application/warc-fields",
                       F.concat(F.lit("capture-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n")),
                       target, concurrent)
    (pages.select(F.concat_ws(_END, request, response, metadata).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, plain or gzipped as a whole or per record."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, found {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.lower(), []).append(value.strip())
        block = stream.read(int(headers["content-length"][0]))
        one = lambda name: headers.get(name, [None])[0]
        http, payload = None, block
        if (one("content-type") or "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        yield (one("warc-record-id"), one("warc-type"), one("warc-target-uri"), headers.get("warc-concurrent-to", []),
               one("warc-refers-to"), one("warc-payload-digest"), http, None if one("warc-type") == "revisit" else payload)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for record in _records(content):
                rows.append(record)
                size += len(record[-1] or b"") + 500
                if size > 8 << 20:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in ``path``. A task holds one archive
    in memory, so archives should stay under a few hundred megabytes."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_parse, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``(capture, request, metadata)``.

    ``records`` needs ``record_id``, ``type`` and ``concurrent_to``; the structs
    hold all its columns. Read it from a written table, as it is used several
    times. A request or metadata record belongs to the capture that it names or
    that names it, directly or through one other record; those without a
    capture are left out, a capture without them has null and an empty list. Of
    several requests the one with the smallest record id counts; records that
    repeat an id count once.
    """
    records = records.where("record_id IS NOT NULL").dropDuplicates(["record_id"])
    is_capture = F.col("type").isin(*CAPTURE_TYPES)
    named = records.select("record_id", F.coalesce(is_capture, F.lit(False)).alias("is_capture"),
                           F.explode("concurrent_to").alias("other"))
    ties = named.select(F.when(F.col("is_capture"), F.col("other")).otherwise(F.col("record_id")).alias("member"),
                        F.when(F.col("is_capture"), F.col("record_id")).otherwise(F.col("other")).alias("target"))
    further = ties.select(F.col("member").alias("target"), F.col("target").alias("through"))
    owners = (ties.join(further, "target", "left").groupBy("member")
              .agg(F.min(F.coalesce("through", "target")).alias("owner")))
    others = (records.where(~is_capture).select(F.col("record_id").alias("member"), F.struct("*").alias("record"))
              .join(owners, "member").groupBy("owner")
              .agg(F.min_by(F.when(F.col("record.type") == "request", F.col("record")),
                            F.when(F.col("record.type") == "request", F.col("member"))).alias("request"),
                   F.collect_list(F.when(F.col("record.type") != "request", F.col("record"))).alias("metadata")))
    empty = F.array().cast(others.schema["metadata"].dataType)
    return (records.where(is_capture).select(F.col("record_id").alias("owner"), F.struct("*").alias("capture"))
            .join(others, "owner", "left").select("capture", "request", F.coalesce("metadata", empty).alias("metadata")))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each capture's payload."""
    path = new_folder(spark, "archive")
    write_captures(spark.read.parquet(f"{folder}/pages.parquet"), path)
    # The payloads themselves are not needed beyond their size and digest.
    fields = F.when(F.col("type") == "metadata", F.col("payload").cast("string"))
    records = stage(read_records(spark, path).select(
        "record_id", "type", "uri", "concurrent_to", "refers_to", fields.alias("fields"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest")),
        "records")
    page = F.regexp_extract(F.element_at("metadata.fields", 1), r"capture-id: (-?\d+)", 1)
    captures = stage(assemble(records).select("capture.*", F.when(page != "", page.cast("long")).alias("page_id"),
                                              F.col("request.record_id").alias("request_id")), "captures")
    originals = captures.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"),
        F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("original").alias("refers_to"), "uri")
