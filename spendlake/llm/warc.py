"""Web archives (WARC) in which a payload is stored once and repeats refer to it.

Only small headers are shuffled by payload digest: pages that repeat an earlier payload become revisit
records that name the original response. The archives are written by Spark's text writer, whose line
separator is the two line ends that close a WARC record, so any storage works and a lost task leaves
nothing behind. Files are compressed as a whole (unpack them for readers that expect one member per record).
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
RECORDS_PER_FILE = 5000
PAGE = "urn:page:"


def resolve_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages (`id`, `digest`) that repeat the payload of a page with a smaller id, and that id: `refers_to`.

    Payloads below `least_bytes` are never resolved: a reference would be as long.
    """
    heads = pages.where(F.col("n_bytes") >= least_bytes).select("id", "digest")
    originals = heads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return heads.join(originals, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def _record(date: str) -> Column:
    """A WARC record without the separator that ends it."""
    fresh = F.col("refers_to").isNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("n_bytes"), F.lit(END * 2))
    safe = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(fresh, "response").otherwise("revisit")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE}"), name, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(safe, F.concat(F.lit(PAGE), name))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(~fresh, F.concat(F.lit(f"WARC-Refers-To: <{PAGE}"), F.col("refers_to"), F.lit(">"))),
        F.when(~fresh, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(fresh, F.col("n_bytes")).otherwise(0)),
    ]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), http, F.when(fresh, F.col("payload")).otherwise(""))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes one record per row into new archives in `folder`, which must not exist yet.

    A null page is an empty payload; a null url is replaced by a name made of the id. Rows that share an
    id never refer to each other. `date` is the WARC-Date of all records, such as 2026-01-31T00:00:00Z.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("n_bytes", F.octet_length("payload"))
    records = rows.join(resolve_revisits(rows, least_bytes), ["id", "digest"], "left")
    writer = records.select(_record(date).alias("value")).write.option("lineSep", END * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").text(folder)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (c for b in batches for c in b.column("content")):
        archive, rows = gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), []
        while line := archive.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _fields(archive)
            left = int(head["content-length"])
            archive.readline()
            http: dict[str, str] = {}
            before = archive.tell()
            http = _fields(archive)
            left -= archive.tell() - before + len(b"HTTP/1.1 200 OK\r\n")
            payload = archive.read(left)
            rows.append((head, int(http["content-length"]), payload))
            if len(rows) == 500:
                yield _rows(rows)
                rows = []
        if rows:
            yield _rows(rows)


def _fields(archive: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line that ends them, by lower-case name."""
    out = {}
    while (line := archive.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        out[name.lower()] = value.strip()
    return out


def _rows(records: list[tuple[dict[str, str], int, bytes]]) -> pa.RecordBatch:
    page = lambda name: int(name[len(PAGE) + 1 : -1]) if name and len(name) > len(PAGE) + 2 else None
    for head, _, payload in records:
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        if head["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"Payload of {head['warc-record-id']} does not match its digest")
    columns = {
        "id": pa.array([page(h["warc-record-id"]) for h, _, _ in records], pa.int64()),
        "url": pa.array([h["warc-target-uri"] for h, _, _ in records]),
        "record_type": pa.array([h["warc-type"] for h, _, _ in records]),
        "refers_to": pa.array([page(h.get("warc-refers-to", "")) for h, _, _ in records], pa.int64()),
        "payload_digest": pa.array([h["warc-payload-digest"].removeprefix("sha256:") for h, _, _ in records]),
        "payload_bytes": pa.array([n for _, n, _ in records], pa.int64()),
        "payload": pa.array([p if h["warc-type"] == "response" else None for h, _, p in records], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in `folder`; a revisit has no payload, but the digest and size of its original's.

    Raises an error if a stored payload does not match its digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(_parse, "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
