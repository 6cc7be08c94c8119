"""From feed responses and fetched pages to the news index, in jobs that keep running.

Two jobs work hand in hand. One reads feed responses as they arrive and stores
the articles in them; the other reads these articles and the fetched pages and
keeps the index in step. Both an article and its page have the id that follows
from their url, so one stateful aggregation by id holds the latest of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkstream import tables
from inkstream.functions.hashing import url_key
from inkstream.functions.text import reduce_whitespace
from inkstream.operators import feeds
from inkstream.operators.documents import latest_by_key
from inkstream.operators.messages import NO_CONTENT
from inkstream.operators.sentiment import Lexicon, label_by_threshold, score_sentiment
from inkstream.plans.common import lexicon
from inkstream.plans.feeds import fetched_content
from inkstream.plans.index_updates import FIELDS, with_digest
from inkstream.session import run_folder
from inkstream.sources.messages import stream_files
from inkstream.streaming.runner import run_job

ARTICLE = "article_id string, received_at timestamp, response_id bigint, position int, feed string, source string, title string, content string"
DOCUMENT = "articleID string, source string, title string, content string, sentiment double, sentiment_feedback string, digest string"


def collect_articles_job(responses: DataFrame, requests: Callable[[], DataFrame], run: str, trigger_seconds: int | None = 10) -> StreamingQuery:
    """Store the articles of a stream of feed responses under ``run/articles``.

    ``requests`` reads the table of requests, which is looked up for every batch;
    a request has to be there before its response. Unusable responses are
    reported under ``run/failures``; articles without title, url or id go to
    ``run/quarantine``. A batch that runs again may store an article twice, which
    does no harm, as only the latest sighting counts.
    """
    responses.sparkSession.createDataFrame([], ARTICLE).write.mode("ignore").parquet(f"{run}/articles")  # so that the reader finds a table

    def store(batch: DataFrame, batch_id: int) -> None:
        arrived = tables.spread(batch).persist()
        try:
            feeds.unusable_responses(arrived).write.mode("overwrite").parquet(f"{run}/failures/batch_id={batch_id}")
            found = feeds.explode_articles(feeds.with_request(arrived, requests()), keep=("response_id", "received_at", "feed"))
            search = F.col("feed") == "search"
            bad = F.col("a.title").isNull() | F.col("a.url").isNull() | (search & F.col("a.articleId").isNull())
            found.where(bad).select("response_id", "position", "feed", F.to_json("a").alias("element")).write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
            source = F.coalesce(F.when(search, F.col("a.source.domain")).otherwise(F.col("a.source.name")), F.lit(feeds.NOT_AVAILABLE))
            found.where(~bad).select(
                F.when(search, F.col("a.articleId")).otherwise(url_key(F.col("a.url"))).alias("article_id"), "received_at", "response_id", "position", "feed",
                source.alias("source"), F.col("a.title").alias("title"), F.when(search, F.col("a.content")).alias("content")).write.mode("append").parquet(f"{run}/articles")
        finally:
            arrived.unpersist()

    return run_job(responses.writeStream.foreachBatch(store), f"{run}/checkpoints/articles", trigger_seconds)


def latest_sightings(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Per article id the latest ``article`` and the latest fetch of its ``page``; works on tables and streams."""
    seen = articles.select("article_id", F.struct("received_at", "response_id", "position", "feed", "source", "title", "content").alias("article"))
    fetched = fetched_content(pages, keep=("url", "fetched_at", "fetch_id"))
    fetched = fetched.select(url_key("url").alias("article_id"), F.struct("fetched_at", "fetch_id", "content").alias("page"))
    return seen.unionByName(fetched, allowMissingColumns=True).groupBy("article_id").agg(F.max("article").alias("article"), F.max("page").alias("page"))


def index_documents(sightings: DataFrame, lex: Lexicon) -> DataFrame:
    """Scored and labelled index documents. A headline's content is that of its page."""
    content = F.when(F.col("article.feed") == "search", F.col("article.content")).otherwise(F.col("page.content"))
    docs = sightings.where("article is not null").select(
        F.col("article_id").alias("articleID"), F.col("article.source").alias("source"), reduce_whitespace("article.title").alias("title"),
        reduce_whitespace(F.coalesce(content, F.lit(NO_CONTENT))).alias("content"))
    return score_sentiment(docs, lex, out="sentiment").withColumn("sentiment_feedback", label_by_threshold("sentiment"))


def index_articles_job(articles: DataFrame, pages: DataFrame, lex: Lexicon, run: str, send: Callable[[DataFrame], None] | None = None,
                       trigger_seconds: int | None = 10) -> StreamingQuery:
    """Keep the index in step with the streams ``articles`` and ``pages``.

    New and changed documents are logged under ``run/updates`` and handed to
    ``send``, one row per articleID and batch. A batch that was cut off runs again
    with the same documents, each of which replaces a whole one.
    """
    spark = articles.sparkSession
    spark.createDataFrame([], DOCUMENT).write.mode("ignore").parquet(f"{run}/updates/batch_id=-1")  # so that the first batch finds a table

    def deliver(batch: DataFrame, batch_id: int) -> None:
        log = spark.read.schema(DOCUMENT + ", batch_id int").parquet(f"{run}/updates").where(F.col("batch_id") < batch_id)
        known = latest_by_key(log.select("articleID", "digest", "batch_id"), ["articleID"], ["batch_id"]).select("articleID", "digest")
        target = f"{run}/updates/batch_id={batch_id}"
        with_digest(index_documents(batch, lex)).join(known, ["articleID", "digest"], "left_anti").select("articleID", *FIELDS, "digest").write.mode("overwrite").parquet(target)
        if send:
            send(spark.read.schema(DOCUMENT).parquet(target).drop("digest"))

    writer = latest_sightings(articles, pages).writeStream.outputMode("update").foreachBatch(deliver)
    return run_job(writer, f"{run}/checkpoints/index", trigger_seconds)


def live_index_job(spark: SparkSession, folder: str, run: str, send: Callable[[DataFrame], None] | None = None, trigger_seconds: int | None = 10) -> list[StreamingQuery]:
    """Both jobs over the recorded feeds in ``folder``.

    With ``trigger_seconds`` they keep looking for new responses and pages;
    without it, they stop after those recorded so far.
    """
    def recorded(name: str) -> DataFrame:
        path = tables.table_path(folder, name)
        return stream_files(spark, path, spark.read.parquet(path).schema)

    collecting = collect_articles_job(recorded(tables.FEED_RESPONSES), lambda: tables.read_table(spark, folder, tables.FEED_REQUESTS), run, trigger_seconds)
    articles = stream_files(spark, f"{run}/articles", ARTICLE)
    return [collecting, index_articles_job(articles, recorded(tables.FETCHED_PAGES), lexicon(spark, folder), run, send, trigger_seconds)]


def indexed_documents(spark: SparkSession, run: str) -> DataFrame:
    """The index as the updates so far have left it."""
    return latest_by_key(spark.read.parquet(f"{run}/updates"), ["articleID"], ["batch_id"]).select("articleID", *FIELDS)


def live_news_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every collected article, scored and labelled, as the news index holds it after all recorded responses and pages."""
    run = run_folder(spark, "live_news_index")
    live_index_job(spark, folder, run, trigger_seconds=None)
    return indexed_documents(spark, run)
