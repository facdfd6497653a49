"""Web archives: captures written as WARC records, and read back as one nested row per capture.

A capture is a response (or a revisit of equal content), the request that led
to it and metadata about it.  Its records name each other in their
WARC-Concurrent-To headers, in either direction and in any order, and are
joined by these identifiers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
# Keeps an archive file small enough to be read by one task; a page makes three records.
RECORDS_PER_FILE = 3_000
# Payloads that a task holds before it passes them on.
BATCH_BYTES = 16 << 20

CRLF = "\r\n"
RECORDS = ("record_type string, record_id string, concurrent_to array<string>, target_uri string, "
           "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def _record(kind: str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """A WARC record as text, without the two line ends that close it; null headers are left out."""
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                      "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        *headers, F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit(""), block,
    )


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for every page into new files under ``path``.

    ``pages`` has columns page_id, url and html; a null html is an empty
    payload.  Of equal payloads of ``REVISIT_BYTES`` or more, the page with the smallest id
    is stored and the others revisit it; repeated rows of that page are all stored.
    Records are text that ends in two line ends, which is what Spark's text
    writer makes, so files appear whole or not at all.  Each file is gzipped as a whole.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    pages = pages.select("page_id", url.alias("url"), html.alias("html"), F.octet_length(html).alias("size"),
                         F.sha2(html.cast("binary"), 256).alias("digest"))
    stored = (
        pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("page_id", "url")).alias("first")).where("n > 1")
        .select("digest", "first")
    )
    original = F.when(F.col("first.page_id") != F.col("page_id"), F.col("first.page_id"))
    pages = pages.join(stored, "digest", "left").select(
        "*", original.alias("same_as"), F.monotonically_increasing_id().alias("n"))

    def record_id(kind: str) -> Column:
        name = F.md5(F.concat_ws("/", F.lit(kind), F.col("page_id"), F.col("n")).cast("binary"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.*)$", "$1-$2-$3-$4-$5"),
                        F.lit(">"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    uri = header("WARC-Target-URI", F.col("url"))
    answer = header("WARC-Concurrent-To", record_id("response"))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size"), F.lit(CRLF * 2))
    host, rest = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.regexp_extract("url", r"^\w+://[^/?#]*([^#]*)", 1)
    get = F.concat(F.lit("GET "), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)),
                   F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2))
    about = F.concat_ws(CRLF, header("page-id", F.col("page_id").cast("string")),
                        header("same-content-as", F.col("same_as").cast("string")), F.lit(""))
    records = F.array(
        _record("request", record_id("request"), "application/http; msgtype=request",
                F.coalesce(get, F.lit("")), uri, answer),
        F.when(F.col("same_as").isNull(),
               _record("response", record_id("response"), "application/http; msgtype=response",
                       F.concat(http, "html"), uri, digest))
        .otherwise(_record("revisit", record_id("response"), "application/http; msgtype=response", http, uri, digest,
                           F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                           header("WARC-Refers-To-Target-URI", F.col("first.url")))),
        _record("metadata", record_id("metadata"), "application/warc-fields", about, uri, answer),
    )
    (pages.select(F.explode(records).alias("value"))
     .write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


def _headers(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Header lines up to the first empty one, names in lower case, and what follows."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split(CRLF)
    return [(k.strip().lower(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon], body


def parse_records(data: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of an archive file, plain or gzipped by record or as a whole, as rows of ``RECORDS``.

    Each record's end comes from its Content-Length, so a payload may hold anything, even records.
    One record is unpacked at a time.
    """
    file = io.BytesIO(data)
    stream = gzip.GzipFile(fileobj=file) if data[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.startswith(b"WARC/"):  # the line ends that close a record
            continue
        head = [line]
        while head[-1] != b"\r\n":
            head.append(stream.readline())
            if not head[-1]:
                raise ValueError("the archive ends within a record's headers")
        pairs, _ = _headers(b"".join(head))
        named = dict(pairs)
        length = int(named["content-length"])
        block, kind = stream.read(length), named["warc-type"]
        if len(block) < length:
            raise ValueError(f"the archive ends within record {named.get('warc-record-id')}")
        fields: dict[str, str] = {}
        payload, digest, size = block, None, None
        if named.get("content-type", "").startswith("application/http"):
            http, payload = _headers(block)
            fields = dict(http)
        elif named.get("content-type") == "application/warc-fields":
            fields, payload = dict(_headers(block + b"\r\n\r\n")[0]), b""
        if kind == "revisit":  # its payload was left out; the headers still describe it
            digest = named.get("warc-payload-digest", "").partition(":")[2] or None
            size = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else None
        else:
            digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        yield (kind, named["warc-record-id"], [v for k, v in pairs if k == "warc-concurrent-to"],
               named.get("warc-target-uri"), digest, size, fields, payload if with_payload else None)


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archive files under ``path``; each file is read by one task."""
    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in files:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_records(content, with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) == 500 or held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource record, with the records made at the same time nested in it.

    Adds request (its target and header fields) and metadata (header fields of all
    metadata records, merged in order of their ids) to the capture's own columns.  A metadata
    record may name the capture, be named by it, or name its request.  Captures
    without either have nulls; requests and metadata without a capture make no row.
    """
    is_capture = F.col("record_type").isin("response", "revisit", "resource")
    captures = records.where(is_capture)
    others = records.where(F.col("record_type").isin("request", "metadata"))
    ids = captures.select(F.col("record_id").alias("capture"))
    pairs = records.select("record_type", "record_id", F.explode("concurrent_to").alias("to"))
    named = pairs.where(~is_capture).join(ids, F.col("to") == F.col("capture")).select("capture", "record_id")
    naming = pairs.where(is_capture).select(F.col("record_id").alias("capture"), F.col("to").alias("record_id"))
    direct = named.unionByName(naming)
    through = pairs.where(~is_capture).select("record_id", F.col("to").alias("_via")).join(
        direct.select("capture", F.col("record_id").alias("_via")), "_via").select("capture", "record_id")
    nested = (
        direct.unionByName(through).distinct().join(others, "record_id")
        .groupBy("capture").agg(F.array_sort(F.collect_list(F.struct(
            "record_type", "record_id", "target_uri", F.map_entries("fields").alias("fields")))).alias("parts"))
    )
    request = F.filter("parts", lambda p: p["record_type"] == "request")[0]
    metadata = F.flatten(F.transform(F.filter("parts", lambda p: p["record_type"] == "metadata"),
                                     lambda p: p["fields"]))
    merged = F.aggregate(metadata, F.expr("cast(map() as map<string,string>)"), lambda m, e: F.map_concat(
        F.map_filter(m, lambda k, v: k != e["key"]), F.map_from_arrays(F.array(e["key"]), F.array(e["value"]))))
    return captures.join(nested, F.col("record_id") == F.col("capture"), "left").select(
        *captures.columns,
        F.when(request.isNotNull(), F.struct(request["target_uri"].alias("target_uri"),
                                             F.map_from_entries(request["fields"]).alias("fields"))).alias("request"),
        merged.alias("metadata"),
    )
