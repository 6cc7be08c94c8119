"""Web archives without repeated payloads: write, resolve revisits, read back.

Of the records whose payloads are equal, one is kept as a ``response``; the
others become ``revisit`` records that refer to it and carry headers alone.
Equal payloads are found from their digests, so only headers are shuffled.

An archive record is valid UTF-8, so Spark's text writer writes the archives:
its commit protocol keeps each record exactly once when executors are lost, and
it reaches any storage that Spark does.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
END = LINE + LINE
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def page_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest) of ``pages``; a null html is an empty payload."""
    html = F.coalesce(F.col("html"), F.lit(""))
    return pages.select("page_id", "url", html.alias("payload"), F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha1(html).alias("payload_digest"))


def resolve_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_records`` with ``record_type`` and ``refers_to``.

    Of each digest, the record with the largest page_id is the response and the
    others revisit it. Payloads under ``min_bytes`` and records without a
    page_id are always responses; rows repeated whole stay alike.
    """
    long_enough = (F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull()
    originals = (records.where(long_enough).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
                 .where("first < original").select("payload_digest", "original"))
    revisit = long_enough & (F.col("page_id") < F.col("original"))
    return (records.join(originals, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("original"))).drop("original"))


def _header(name: str, value: str | Column) -> Column:
    """One header line; none for a null value. Control characters would end the line early, so they go."""
    value = F.lit(value) if isinstance(value, str) else F.regexp_replace(value.cast("string"), r"\p{Cntrl}", "")
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(LINE)), F.lit(""))


def _urn(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id), F.lit(">"))


def archive_record(written_at: Column) -> Column:
    """A resolved record as WARC text, up to the two line ends that close it."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE), _header("Content-Type", "text/html; charset=utf-8"),
                    _header("Content-Length", F.col("payload_bytes")), F.lit(LINE))
    return F.concat(
        F.lit(VERSION + LINE), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.coalesce(_urn("page_id"), F.lit("<urn:page:>"))),
        _header("WARC-Date", F.date_format(written_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, _header("WARC-Refers-To", _urn("refers_to"))).otherwise(""),
        F.when(revisit, _header("WARC-Profile", REVISIT_PROFILE)).otherwise(""),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit(LINE), http, F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(resolved: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write resolved records to gzip-compressed archives in the new folder ``path``."""
    (resolved.select(archive_record(F.current_timestamp()).alias("value")).write
     .option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        out[name] = value
    return out


def _number(urn: str) -> int | None:
    digits = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_archive(content: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one archive, in the order of ``ENTRY``; lengths and digests of responses are measured anew."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    while (line := stream.readline()):
        if line.strip().decode() != VERSION:
            raise ValueError(f"an archive record starts with {line[:40]!r}")
        head = _headers(stream)
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != END.encode():
            raise ValueError(f"the archive record {head['WARC-Record-ID']} has a wrong length")
        http, _, payload = block.partition(END.encode())
        if head["WARC-Type"] == "revisit":
            size, digest, payload = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:"), None
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield (_number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
               _number(head.get("WARC-Refers-To", "")), size, digest, payload.decode() if payloads and payload is not None else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, rows_per_batch: int = 500) -> DataFrame:
    """Every record of the archives under ``path``; revisits have no payload of their own."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for content in batch.column("content"):
                for row in parse_archive(content.as_py(), payloads):
                    rows.append(row)
                    if len(rows) == rows_per_batch:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, ENTRY)
