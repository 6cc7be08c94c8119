"""Articles as collected from every side: one record for each url, and those that the article topic misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.hashing import url_key
from inkstream.functions.time import parse_instant
from inkstream.operators import feeds
from inkstream.operators.html import NOT_FOUND, article_body
from inkstream.operators.messages import decode_messages
from inkstream.plans.common import articles, with_publisher
from inkstream.plans.feeds import FAILED_FETCH, feed_elements, page_content

OBSERVATION = ("url", "title", "content", "published_at", "source", "observed_at")


def observed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting of an article with title and url: in a feed response, or as a message of the article topic."""
    seen = feeds.complete(feed_elements(spark, folder, keep=("response_id", F.col("received_at").alias("observed_at"))))
    keep = ("response_id", "position", "observed_at")
    found = feeds.normalize_search(seen.where("feed = 'search'"), keep).unionByName(feeds.normalize_headline(seen.where("feed = 'headlines'"), keep))
    sent = articles(spark, folder, fields=("title", "content", "publishedDate", "url", "sourceDomain")).where("title is not null and url is not null")
    sent = sent.select("url", "title", "content", parse_instant("publishedDate").alias("published_at"), F.col("sourceDomain").alias("source"), F.col("timestamp").alias("observed_at"))
    return found.select(*OBSERVATION).unionByName(sent)


def consolidate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One record for each url, made of all its sightings and of its latest fetched page.

    Sightings and pages meet in one aggregation by url, in which every field has
    its own rule: the latest title and publisher, the earliest publish time, and
    as content the body of the latest page, else the longest content seen. Pages
    are parsed where they are read, so only their bodies are shuffled, and each
    task sends one row per url on, however often an article was seen.
    """
    seen = with_publisher(observed_articles(spark, folder), tables.read_table(spark, folder, tables.NEWS_SOURCES))
    told = F.when((F.col("content") != NOT_FOUND) & ~F.col("content").startswith(FAILED_FETCH), F.col("content"))
    pages = tables.spread(tables.read_table(spark, folder, tables.FETCHED_PAGES))
    body = F.when((F.col("status") == 200) & F.col("html").isNotNull(), article_body("html"))
    pages = pages.select("url", "fetched_at", "fetch_id", body.alias("b")).select(
        "url", F.struct("fetched_at", "fetch_id", F.when(F.col("b.body_status") == "ok", F.col("b.body")).alias("body")).alias("page"))
    rows = seen.select("url", "title", "publisher", "published_at", "observed_at", F.when(told.isNotNull(), F.struct(F.length(told).alias("n"), told.alias("text"))).alias("told")).unionByName(
        pages, allowMissingColumns=True)

    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("observed_at", name)))[name].alias(name)

    merged = rows.groupBy("url").agg(
        latest("title"), latest("publisher"), F.min("published_at").alias("published_at"),
        F.coalesce(F.max("page")["body"], F.max("told")["text"]).alias("content"),
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"), F.count("observed_at").alias("observations"))
    return merged.where("observations > 0")


def missing_articles(spark: SparkSession, folder: str, messages: DataFrame) -> DataFrame:
    """Collected articles whose url no record of ``messages`` has, each from its latest response.

    Besides what was collected, a row has the publish time as received and the
    description, which messages of the search feed carry. Only pages of missing
    articles are parsed.
    """
    sent = decode_messages(messages, ("url",), key_col=None, keep=()).where("url is not null").distinct()
    found = feeds.complete(feed_elements(spark, folder, keep=("response_id", "received_at"))).withColumn("url", F.col("a.url"))
    last = found.join(sent, "url", "left_anti").groupBy("url").agg(
        F.max_by(F.struct("feed", "response_id", "position", "a"), F.struct("received_at", "response_id", "position")).alias("r")).select("url", "r.*")
    search = F.col("feed") == "search"
    pages = page_content(spark, folder, last.select("url")).select("url", F.col("content").alias("page"))
    return last.join(pages, "url", "left").select(
        "url", "feed", "response_id", "position", F.when(search, F.col("a.articleId")).otherwise(url_key("url")).alias("article_id"),
        F.coalesce(F.when(search, F.col("a.source.domain")).otherwise(F.col("a.source.name")), F.lit(feeds.NOT_AVAILABLE)).alias("source"),
        F.col("a.title").alias("title"), F.when(search, F.col("a.content")).otherwise(F.col("page")).alias("content"),
        F.when(search, F.col("a.description")).alias("description"), F.when(search, F.col("a.pubDate")).alias("published"))


def republish_missing_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that were collected from a feed but are not in the article topic."""
    found = missing_articles(spark, folder, tables.spread(tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC)))
    return found.drop("description", "published")
