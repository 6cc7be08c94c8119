"""Access to the captured tables of a news-ingestion system.

Every table is a Parquet dataset named ``<folder>/<table>.parquet``. Readers
select and filter right after the scan so Parquet column pruning and filter
pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_MESSAGES = "topic_messages"
FEED_REQUESTS = "feed_requests"
FEED_RESPONSES = "feed_responses"
FETCHED_PAGES = "fetched_pages"
STORE_DOCS = "store_docs"
NEWS_SOURCES = "news_sources"
LEXICON = "lexicon"
WATCH_TOPICS = "watch_topics"

ARTICLE_TOPIC = "news_articles"
HEADLINE_TOPIC = "news_headlines"
SEARCH_TOPIC = "news_search"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def topic_messages(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Message-topic records, optionally of one topic (pushed down to the scan)."""
    df = read_table(spark, folder, TOPIC_MESSAGES)
    return df if topic is None else df.where(F.col("topic") == topic)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores before CPU-heavy per-row work.

    A file with a single row group is read by one task. When the scan keeps
    less than half of the cores busy, rows are redistributed. Otherwise it is left
    as it is: to shuffle whole messages would take as much disk as the table.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
