"""Web archives (WARC 1.1) that keep a repeated payload once and refer to it elsewhere."""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes aimed at in each archive file, before compression.
FILE_BYTES = 64 << 20
RECORD = "record_id string, type string, uri string, page_id string, digest string, refers_to string, payload binary"


def _record_id(page_id: Column, digest: Column) -> Column:
    hexed = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.regexp_replace(hexed, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _member(head: str, http: str, payload: str | None) -> bytes:
    """One record as a gzip member of its own, short of the last byte.

    That byte is 0 for every record under 16 MiB; a longer one is followed by an
    empty member, which ends in 0. The text writer adds it between records.
    """
    block = http.encode() + (payload or "").encode()
    packed = gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)
    return (packed + gzip.compress(b"", mtime=0) if packed[-1] else packed)[:-1]


def repeated_payloads(heads: DataFrame, least_bytes: int = 100) -> DataFrame:
    """The ``heads`` (page_id, url, digest, bytes) that revisit a page of smaller id,
    with that page's ``first_id`` and ``first_url``. Only heads are shuffled."""
    long = heads.where(F.col("bytes") >= least_bytes)
    first = long.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("n"))
    return long.join(first.where("n > 1").drop("n"), "digest").where("page_id > first_id")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100, date: str | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzip-compressed archives below ``path``.

    Of equal payloads of at least ``least_bytes``, the page with the smallest
    id is a response and the others revisit it. Null html is an empty payload.
    Pages without an id are responses, and so are rows that repeat both id and
    payload. ``date`` (``yyyy-MM-ddTHH:mm:ssZ``) defaults to now.
    """
    spark, body = pages.sparkSession, F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").alias("payload"), F.sha2(body, 256).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    heads = stored(pages.drop("payload"), "payload-heads")
    again = stored(repeated_payloads(heads, least_bytes), "revisits")
    known = again.select(F.col("page_id").alias("known_id"), F.col("digest").alias("known_digest"))
    responses = pages.join(known, (F.col("page_id") == F.col("known_id")) & (F.col("digest") == F.col("known_digest")), "left_anti")
    none = F.lit(None).cast("string")
    records = responses.withColumns({"first_id": F.lit(None).cast(heads.schema["page_id"].dataType), "first_url": none}).unionByName(
        again.withColumn("payload", none))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda url: F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank"))
    revisit = F.col("first_id").isNotNull()
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        line("WARC-Date", F.lit(date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", uri("url")), line("WARC-Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", _record_id(F.col("first_id"), F.col("digest"))),
            line("WARC-Refers-To-Target-URI", uri("first_url")))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))

    @F.pandas_udf("binary")
    def packed(heads: pd.Series, http: pd.Series, payloads: pd.Series) -> pd.Series:
        return pd.Series([_member(*record) for record in zip(heads, http, payloads, strict=True)], dtype=object)

    size = heads.agg(F.avg("bytes")).first()[0] or 0
    writer = records.select(packed(head, http, "payload").cast("string")).write.option("lineSep", "\0")
    writer.option("maxRecordsPerFile", int(FILE_BYTES / (size + 1000)) + 1).text(path)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not."""
    stream = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        stream.read(4)
        yield {
            "record_id": fields["warc-record-id"], "type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
            "page_id": fields.get("warc-page-id") or None, "digest": fields.get("warc-payload-digest"),
            "refers_to": fields.get("warc-refers-to"), "payload": block.partition(b"\r\n\r\n")[2],
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``. Each file is read by one task and must stay under 2 GB."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in parse_archive(content):
                    rows.append(record)
                    held += len(record["payload"])
                    if held > 8 << 20:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def resolved_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of archive records.

    Size and digest are those of the payload found in the archive; a revisit
    gets them, and the page it ``refers_to``, from the response it names.
    """
    told = stored(records.select(
        "record_id", "page_id", F.col("type").alias("record_type"), F.col("refers_to").alias("response"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "records")
    revisits, responses = told.where("response is not null"), told.where("response is null")
    named = revisits.select(F.col("response").alias("record_id")).distinct()
    originals = responses.join(named, "record_id").groupBy(F.col("record_id").alias("response")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("payload_bytes"), F.min("payload_digest").alias("payload_digest"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = revisits.drop("payload_bytes", "payload_digest").join(originals, "response", "left").select(*columns)
    return responses.withColumn("refers_to", F.lit(None).cast("string")).select(*columns).unionByName(found)
