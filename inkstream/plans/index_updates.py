"""Delivers scored news to a live search index, scan by scan, sending only what changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.operators.documents import latest_by_key
from inkstream.plans.documents import SCORED_NEWS, parse_lines, scored_news_documents, unindexable_lines
from inkstream.session import run_folder
from inkstream.sources.messages import stream_files
from inkstream.streaming.runner import run_job

FIELDS = ("source", "title", "content", "sentiment", "sentiment_feedback")
UPDATE = "scan_id bigint, articleID string, source string, title string, content string, sentiment double, sentiment_feedback string, digest string"


def with_digest(docs: DataFrame) -> DataFrame:
    """Index documents with a ``digest`` of all their fields."""
    docs = docs.withColumn("sentiment", F.col("sentiment") + F.lit(0.0))  # -0.0 is the same number as 0.0
    return docs.withColumn("digest", F.sha2(F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"}), 256))


def changed_documents(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Index documents of collection scans that differ from the version before, with that scan's values.

    ``known`` has the articleID and ``digest`` of the index as it is. The latest
    document of an article within a scan counts. Versions are compared by
    digest, so no text of the index is read again.
    """
    docs = with_digest(latest_by_key(scored_news_documents(parse_lines(rows)), ["articleID", "scan_id"], ["scanned_at", "doc"]))
    before = F.lag("digest").over(Window.partitionBy("articleID").orderBy("scan_id"))
    compared = docs.join(known.withColumnRenamed("digest", "known"), "articleID", "left").withColumn("before", F.coalesce(before, "known"))
    return compared.where(~F.col("digest").eqNullSafe(F.col("before"))).select("scan_id", "articleID", *FIELDS, "digest")


def deliver_updates_job(rows: DataFrame, run: str, send: Callable[[DataFrame], None] | None = None, trigger_seconds: int | None = 10):
    """Keep a search index in step with the scans of the scored-news collection.

    ``rows`` is a stream of scans in order; one micro-batch may hold several.
    Each batch's updates are logged under ``run/updates`` and then handed to
    ``send``, one row per articleID. A batch that was cut off runs again with the
    same updates, and as each replaces a whole document, sending it twice does no
    harm. Lines that cannot be indexed go to ``run/quarantine``. With
    ``trigger_seconds`` the job keeps looking for new scans; without it, it stops
    after those recorded so far.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], UPDATE).write.mode("ignore").parquet(f"{run}/updates/batch_id=-1")  # so that the first batch finds a table

    def deliver(batch: DataFrame, batch_id: int) -> None:
        scans = batch.persist()
        try:
            unindexable_lines(scans).write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
            log = spark.read.schema(UPDATE + ", batch_id int").parquet(f"{run}/updates").where(F.col("batch_id") < batch_id)
            known = latest_by_key(log.select("articleID", "digest", "batch_id", "scan_id"), ["articleID"], ["batch_id", "scan_id"]).select("articleID", "digest")
            target = f"{run}/updates/batch_id={batch_id}"
            changed_documents(scans, known).write.mode("overwrite").parquet(target)
            if send:
                send(latest_by_key(spark.read.parquet(target), ["articleID"], ["scan_id"]).select("articleID", *FIELDS))
        finally:
            scans.unpersist()

    return run_job(rows.writeStream.foreachBatch(deliver), f"{run}/checkpoint", trigger_seconds)


def scan_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Exports of the scored-news collection as a stream of files."""
    path = tables.table_path(folder, tables.STORE_DOCS)
    return stream_files(spark, path, spark.read.parquet(path).schema).where(F.col("collection") == SCORED_NEWS)


def deliver_news_index_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the news index that each recorded scan adds or changes."""
    run = run_folder(spark, "deliver_news_index_updates")
    deliver_updates_job(scan_stream(spark, folder), run, trigger_seconds=None)
    return spark.read.parquet(f"{run}/updates").drop("digest", "batch_id")
