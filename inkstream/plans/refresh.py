"""Brings stored scored news up to date with the article topic and the lexicon."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.text import reduce_whitespace
from inkstream.operators.documents import latest_by_key
from inkstream.operators.messages import NO_CONTENT
from inkstream.operators.sentiment import Lexicon, label_by_threshold, score_sentiment
from inkstream.plans.articles import upsert_index
from inkstream.plans.common import lexicon
from inkstream.plans.documents import SCORED_NEWS, index_scored_news, parse_lines, scored_news_documents, store_docs
from inkstream.plans.index_updates import FIELDS
from inkstream.session import run_folder

LINE = "collection string, scan_id bigint, scanned_at timestamp, doc string"


def outdated_documents(stored: DataFrame, articles: DataFrame, lex: Lexicon) -> DataFrame:
    """Documents to write so that every article is stored with the score that ``lex`` gives it.

    - added: an article without a stored document
    - rescored: a stored document with another score or label than its content has now

    Both sides are keyed by articleID already, so they are matched where they are.
    """
    old = stored.select("articleID", F.struct(*FIELDS).alias("old"))
    new = articles.select("articleID", F.struct(
        F.col("sourceDomain").alias("source"), reduce_whitespace("title").alias("title"), reduce_whitespace(F.coalesce("content", F.lit(NO_CONTENT))).alias("content")).alias("new"))
    added = F.col("old").isNull()
    docs = old.join(new, "articleID", "full_outer").select(
        "articleID", F.when(added, "added").otherwise("rescored").alias("change"), F.col("old.sentiment").alias("score"), F.col("old.sentiment_feedback").alias("label"),
        *[F.when(added, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name) for name in ("source", "title", "content")])
    scored = score_sentiment(docs.withColumn("text", F.coalesce("content", F.lit(NO_CONTENT))), lex, "text", "sentiment")
    scored = scored.withColumn("sentiment_feedback", label_by_threshold("sentiment"))
    right = (F.abs(F.col("score") - F.col("sentiment")) <= 1e-6) & (F.col("label") == F.col("sentiment_feedback"))
    return scored.where((F.col("change") == "added") | ~F.coalesce(right, F.lit(False))).select("articleID", "change", *FIELDS)


def refresh_scored_news(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of the topic that the scored collection lacks, and stored documents whose score or label is out of date."""
    return outdated_documents(index_scored_news(spark, folder), upsert_index(spark, folder), lexicon(spark, folder))


def refresh_scored_news_job(spark: SparkSession, folder: str, written: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write what is missing or out of date to the collection and to the search index; returns it.

    ``written`` is a folder of further exports of the collection, in which each
    run adds one. ``send`` gets the documents first: if it fails, nothing is
    added and the next run finds the same documents again.
    """
    spark.createDataFrame([], LINE).write.mode("append").parquet(written)
    lines = store_docs(spark, folder, SCORED_NEWS).select("collection", "scan_id", "scanned_at", "doc").unionByName(spark.read.schema(LINE).parquet(written))
    stored = latest_by_key(scored_news_documents(parse_lines(lines)), ["articleID"], ["scan_id", "scanned_at", "doc"])
    path = run_folder(spark, "refresh_scored_news")
    outdated_documents(stored, upsert_index(spark, folder), lexicon(spark, folder)).write.parquet(path)
    rows = spark.read.parquet(path)
    docs = rows.select("articleID", *FIELDS)
    if send:
        send(docs)
    scan = (lines.select(F.max("scan_id")).scalar() + 1)
    docs.select(F.lit(SCORED_NEWS).alias("collection"), F.coalesce(scan, F.lit(1)).cast("bigint").alias("scan_id"), F.current_timestamp().alias("scanned_at"),
                F.to_json(F.struct("articleID", *FIELDS), {"ignoreNullFields": "false"}).alias("doc")).write.mode("append").parquet(written)
    return rows
