"""Web archives in which a repeated payload is stored once.

Of the pages with the same payload the one with the smallest id is archived as a
``response``; the others become ``revisit`` records that refer to it. Which page is the
original is worked out on headers alone (page id, digest, size), so page bodies don't
follow a digest that many pages share.

Archives are written by Spark's text sink (WARC is a text format whose records end in a
blank line), gzip-compressed, so they can go to any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
CRLF = "\r\n"


def page_records(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", body_column: str = "html"
) -> DataFrame:
    """Columns page_id (long), url, body (empty for null), bytes and digest (bare
    lower-case hex SHA-256 of the body in UTF-8)."""
    body = F.coalesce(F.col(body_column).cast("string"), F.lit(""))
    found = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), body.alias("body"))
    return found.withColumns({"bytes": F.octet_length("body").cast("long"), "digest": F.sha2(F.col("body").cast("binary"), 256)})


def revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Columns page_id, digest and refers_to, for every page whose payload of at least
    ``min_bytes`` is also that of a page with a smaller id. A page id with several
    payloads, such as a page captured again, is judged for each of them."""
    headers = records.where(F.col("bytes") >= min_bytes).select("page_id", "digest")
    first = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where(F.col("refers_to") < F.col("last")).drop("last")
    return headers.join(shared, "digest").where(F.col("page_id") > F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def _field(name: str, value: Column) -> Column:
    """A header line; null, and so left out by ``concat_ws``, if the value is."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def record_text(captured_at: str) -> Column:
    """The WARC record of a row with page_id, url, body, bytes, digest, refers_to,
    without its last line feed."""
    again = F.col("refers_to").isNotNull()
    http = F.concat_ws(
        CRLF,
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _field("Content-Length", F.col("bytes")),
        F.lit(CRLF),
    )
    block = F.when(again, http).otherwise(F.concat(http, F.col("body")))
    fields = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", F.octet_length(block)),
        F.lit(CRLF),
    )
    return F.concat(fields, block, F.lit("\r\n\r"))


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: str,
    min_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    body_column: str = "html",
) -> None:
    """Writes one record per row of ``pages`` to gzip-compressed archives under
    ``path``; ``captured_at`` is the records' date.

    A null body counts as empty, and a null address gives a record without one.
    Payloads under ``min_bytes`` are always stored. Repeated rows are repeated records
    of the same type. Line ends in an address become spaces. An empty table gives
    empty archives. Other columns aren't read.
    """
    records = page_records(pages, id_column, url_column, body_column)
    linked = records.join(revisits(records, min_bytes), ["page_id", "digest"], "left")
    linked.select(record_text(captured_at).alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an archive."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        warc = _headers(file)
        block = io.BytesIO(file.read(int(warc["content-length"])))
        block.readline()
        yield warc, _headers(block), block.read()


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    """The page id in ``<urn:page:ID>``."""
    name = (urn or "").strip("<>").rpartition(":")[2]
    return int(name) if name.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: page_id, payload_bytes,
    payload_digest, record_type, refers_to. Size and digest of a stored payload are
    taken from the payload itself; those of a revisit from its headers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for warc, http, payload in read_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    again = warc["warc-type"] == "revisit"
                    size = int(http["content-length"]) if again else len(payload)
                    digest = warc["warc-payload-digest"].removeprefix("sha256:") if again else hashlib.sha256(payload).hexdigest()
                    rows.append((_page(warc["warc-record-id"]), size, digest, warc["warc-type"], _page(warc.get("warc-refers-to"))))
                names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = [*zip(*rows, strict=True)] or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
