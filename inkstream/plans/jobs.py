"""Pipelines with side effects: ingest, publish, quarantine, index and report.

Each job computes its rows with the query functions and writes them to the
given targets. Topics go to Kafka when ``bootstrap_servers`` is given and to
recorded-topic folders otherwise; every other output is Parquet, JSON or text
under ``out``. Writes overwrite their own folder, so a re-run replaces output
instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkstream import tables
from inkstream.operators import documents as docs
from inkstream.operators import feeds
from inkstream.plans import collected, documents, feeds as feed_plans
from inkstream.plans.feeds import feed_elements
from inkstream.session import run_folder
from inkstream.sources.replay import round_stream
from inkstream.streaming.keyed import KeyedTable
from inkstream.streaming.runner import run_available, run_job
from inkstream.streaming.sinks import message_rows, write_messages

ARTICLE_TOPIC = tables.ARTICLE_TOPIC


def _publish(df: DataFrame, topics, key_col, out: str, bootstrap_servers: str | None, value_fields=None) -> None:
    if bootstrap_servers:
        write_messages(df, topics, key_col, value_fields, bootstrap_servers=bootstrap_servers)
    else:
        message_rows(df, topics, value_fields, key_col).write.mode("overwrite").partitionBy("topic").parquet(out)


def search_messages(rows: DataFrame) -> DataFrame:
    """Value fields of search articles on the article topic."""
    return rows.select(F.col("article_id").alias("articleID"), "title", "description", "content",
                       F.col("published").alias("publishedDate"), "url", F.col("source").alias("sourceDomain"))


def headline_messages(rows: DataFrame) -> DataFrame:
    """Value fields of headline articles on the article topic."""
    return rows.select(F.col("article_id").alias("articleID"), F.col("source").alias("sourceDomain"), "title", "url", "content")


def quarantine_malformed(spark: SparkSession, folder: str, out: str, topic: str = tables.SEARCH_TOPIC,
                         required=("title", "content")) -> DataFrame:
    """Write records of ``topic`` that are malformed or lack required keys, with the reason."""
    from inkstream.operators.messages import split_malformed

    _, rejected = split_malformed(tables.topic_messages(spark, folder, topic), required)
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_search_job(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> dict:
    """Replay search responses: keep raw responses, report failures, quarantine, publish articles.

    Raw responses are stored before anything is parsed, so a later replay
    reproduces the run from ``out/raw`` alone.
    """
    req = tables.read_table(spark, folder, tables.FEED_REQUESTS).where(F.col("feed") == "search")
    raw = tables.read_table(spark, folder, tables.FEED_RESPONSES).join(req.select("request_id"), "request_id", "left_semi")
    raw.write.mode("overwrite").parquet(f"{out}/raw")
    stored = spark.read.parquet(f"{out}/raw")
    feeds.unusable_responses(stored).write.mode("overwrite").parquet(f"{out}/failures")
    el = feeds.explode_articles(stored, keep=("response_id", "request_id"))
    feeds.incomplete(el).select("response_id", "request_id", "position", F.to_json("a").alias("element")).write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    rows = feeds.normalize_search(feeds.complete(el), keep=(F.col("a.pubDate").alias("published"),))  # the time goes out as it came in
    _publish(search_messages(rows), [ARTICLE_TOPIC], None, f"{out}/topic", bootstrap_servers)
    return {k: f"{out}/{k}" for k in ("raw", "failures", "quarantine", "topic")}


def ingest_headline_job(spark: SparkSession, folder: str, out: str, bootstrap_servers: str | None = None) -> dict:
    """Replay headline responses with scraped bodies; report, quarantine and publish articles."""
    resp = tables.read_table(spark, folder, tables.FEED_RESPONSES)
    req = tables.read_table(spark, folder, tables.FEED_REQUESTS).where(F.col("feed") == "headlines")
    feeds.unusable_responses(resp.join(req.select("request_id"), "request_id", "left_semi")).write.mode(
        "overwrite").parquet(f"{out}/failures")
    el = feed_elements(spark, folder, "headlines", request_cols=())
    feeds.incomplete(el).select("response_id", "request_id", "position", F.to_json("a").alias("element")).write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    rows = feed_plans.ingest_headline_articles(spark, folder)
    _publish(headline_messages(rows), [ARTICLE_TOPIC], None, f"{out}/topic", bootstrap_servers)
    return {k: f"{out}/{k}" for k in ("failures", "quarantine", "topic")}


def republish_missing_job(spark: SparkSession, folder: str, sent: str, messages: DataFrame | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """Publish collected articles that the article topic lacks, in the shape their feed's messages have; returns them.

    ``messages`` are the topic's records, by default the recorded ones. What
    this job publishes is also appended to ``sent`` and counts as arrived, so a
    second run publishes nothing, even before the topic has been recorded again.
    """
    spark.createDataFrame([], "key string, value string, topic string").write.mode("append").partitionBy("topic").parquet(sent)
    earlier = spark.read.schema("key string, value string, topic string").parquet(sent).select(F.col("value").cast("binary"))
    messages = tables.spread(tables.topic_messages(spark, folder, ARTICLE_TOPIC)) if messages is None else messages
    path = run_folder(spark, "republish_missing")
    collected.missing_articles(spark, folder, messages.select("value").union(earlier)).write.parquet(path)
    rows = spark.read.parquet(path)
    for feed, shape in (("search", search_messages), ("headlines", headline_messages)):
        message = shape(rows.where(F.col("feed") == feed))
        if bootstrap_servers:
            write_messages(message, [ARTICLE_TOPIC], bootstrap_servers=bootstrap_servers)
        write_messages(message, [ARTICLE_TOPIC], path=sent)
    return rows.drop("description", "published")


def consolidate_articles_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the table with one record for each article url."""
    collected.consolidate_articles(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_keyed_headlines_job(spark: SparkSession, folder: str, out: str, topic: str = tables.HEADLINE_TOPIC,
                                bootstrap_servers: str | None = None) -> str:
    """Publish headlines with scraped bodies to the keyed topic, keyed by publisher id."""
    rows = feed_plans.publish_keyed_headlines(spark, folder)
    _publish(rows, [topic], "key", out, bootstrap_servers, value_fields=("id", "headline", "url", "content"))
    return out


def fanout_search_job(spark: SparkSession, folder: str, out: str, topics=("search_sample", "search_lsh"),
                      bootstrap_servers: str | None = None) -> str:
    """Publish every search article, without source, to each topic; report unusable responses."""
    rows = feed_plans.fanout_search_articles(spark, folder, topics)
    fields = ("articleID", "title", "description", "content", "publishedDate", "url")
    if bootstrap_servers:
        for t in topics:
            write_messages(rows.where(F.col("topic") == t), [t], None, fields, bootstrap_servers=bootstrap_servers)
    else:
        value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
        rows.select("topic", F.lit(None).cast("string").alias("key"), value.alias("value")).write.mode(
            "overwrite").partitionBy("topic").parquet(f"{out}/topics")
    feed_plans.failed_responses(spark, folder).write.mode("overwrite").parquet(f"{out}/failures")
    return out


def upsert_articles_job(spark: SparkSession, folder: str, path: str, version: int = 1) -> DataFrame:
    """Merge article messages into the keyed article table and publish the new snapshot."""
    from inkstream.plans.common import articles as decoded

    df = decoded(spark, folder).where(F.col("articleID").isNotNull()).select(
        "articleID", "title", "content", "sourceDomain", "partition", "offset", "timestamp")
    table = KeyedTable(spark, path, ["articleID"], ["timestamp", "partition", "offset"])
    return table.merge(df, version)


def index_scored_news_job(spark: SparkSession, folder: str, path: str, quarantine: str, version: int = 1) -> DataFrame:
    """Upsert scored news into the search index; quarantine unusable documents.

    The winner per articleID is decided by (scan_id, scanned_at, doc), so
    re-running over the same scans leaves the index unchanged.
    """
    documents.news_without_article_id(spark, folder).write.mode("overwrite").parquet(quarantine)
    mapped = documents.scored_news_documents(documents.parsed_lines(spark, folder, documents.SCORED_NEWS))
    return KeyedTable(spark, path, ["articleID"], ["scan_id", "scanned_at", "doc"]).merge(mapped, version)


def bulk_index_catalog_job(spark: SparkSession, folder: str, out: str, scan: int | None = None) -> str:
    """Write one catalogue scan as newline-delimited bulk bodies for the 'demo' index."""
    rows = documents.bulk_index_catalog(spark, folder, scan)
    docs.bulk_lines(rows, "demo").write.mode("overwrite").text(out)
    return out


def apply_catalog_changes(spark: SparkSession, folder: str, index: DataFrame, scan_id: int) -> DataFrame:
    """Bring a catalogue index (one row per oid, with ``doc``) to the state of ``scan_id``, deletes included."""
    changes = documents.collection_changes(spark, folder).where(
        (F.col("collection") == documents.CATALOG) & (F.col("scan_id") == scan_id))
    lines = documents.parsed_lines(spark, folder, documents.CATALOG).where(F.col("scan_id") == scan_id)
    fresh = docs.latest_by_key(lines.select("oid", "doc", "scanned_at"), ["oid"], ["scanned_at", "doc"])
    return docs.apply_changes(index, changes, fresh, key="oid")


def merge_history(history: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Merge a new round of (url, title, received_at, response_id, position) into a title history.

    Each url's open version is carried in as the first occurrence of the
    merge, so an unchanged title extends it and a changed title closes it and
    opens the next version number. Urls that are not in the round stay untouched.
    """
    touched = occurrences.select("url").distinct().withColumn("_t", F.lit(True))
    current = history.where(F.col("valid_to").isNull()).join(touched, "url", "left_semi")
    seed = current.select("url", "title", F.col("valid_from").alias("received_at"),
                          F.lit(-1).cast("bigint").alias("response_id"), F.lit(-1).alias("position"),
                          F.col("occurrences").alias("_w"), (F.col("version") - 1).alias("_base"))
    new = occurrences.select("url", "title", "received_at", "response_id", "position", F.lit(1).cast("bigint").alias("_w"),
                             F.lit(None).cast("int").alias("_base"))
    combined = seed.unionByName(new)
    order = Window.partitionBy("url").orderBy("received_at", "response_id", "position")
    changed = F.coalesce(F.lag("title").over(order) != F.col("title"), F.lit(True))
    numbered = (combined.withColumn("_new", changed.cast("int"))
                        .withColumn("_v", F.sum("_new").over(order))
                        .withColumn("_b", F.coalesce(F.max("_base").over(Window.partitionBy("url")), F.lit(0))))
    versions = numbered.groupBy("url", (F.col("_v") + F.col("_b")).cast("int").alias("version")).agg(
        F.min_by("title", F.struct("received_at", "response_id", "position")).alias("title"),
        F.min("received_at").alias("valid_from"), F.sum("_w").alias("occurrences"))
    nxt = Window.partitionBy("url").orderBy("version")
    redone = versions.select("url", "version", "title", "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"),
                             "occurrences")
    kept = history.join(touched, "url", "left").where(F.col("_t").isNull() | F.col("valid_to").isNotNull()).drop("_t")
    return kept.unionByName(redone)


VERSION = "url string, version int, title string, valid_from timestamp, valid_to timestamp, occurrences bigint"


def headline_history_job(responses: DataFrame, requests: Callable[[], DataFrame], run: str, trigger_seconds: int | None = 10) -> StreamingQuery:
    """Keep the title history of headlines in step with a stream of feed responses.

    Each batch reads the last version of the urls it holds and adds the versions
    that it changes or opens to ``run/versions``; ``stored_history`` reads the
    result. Responses may come in any order within a batch, but no batch may hold
    earlier ones than those before it. ``requests`` reads the table of requests.
    """
    spark = responses.sparkSession
    spark.createDataFrame([], VERSION).write.mode("ignore").parquet(f"{run}/versions/batch_id=-1")  # so that the first batch finds a table

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = feeds.complete(feeds.explode_articles(feeds.with_request(tables.spread(batch), requests(), (), "headlines"), keep=("response_id", "received_at")))
        seen = found.select(F.col("a.url").alias("url"), F.col("a.title").alias("title"), "received_at", "response_id", "position").persist()
        try:
            log = spark.read.schema(VERSION + ", batch_id int").parquet(f"{run}/versions").where(F.col("batch_id") < batch_id)
            last = docs.latest_by_key(log.join(seen.select("url").distinct(), "url", "left_semi"), ["url"], ["version", "batch_id"]).drop("batch_id")
            merge_history(last, seen).write.mode("overwrite").parquet(f"{run}/versions/batch_id={batch_id}")
        finally:
            seen.unpersist()

    return run_job(responses.writeStream.foreachBatch(merge), f"{run}/checkpoint", trigger_seconds)


def stored_history(spark: SparkSession, run: str) -> DataFrame:
    """The history that ``headline_history_job`` keeps: every version of every title."""
    return docs.latest_by_key(spark.read.parquet(f"{run}/versions"), ["url", "version"], ["batch_id"]).drop("batch_id")


def count_articles_job(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Running article totals per feed, updated as each polling round arrives.

    State is the per-feed total after the last round (two rows), kept per
    micro-batch; each round's counts are added to it.
    """
    path = tables.table_path(folder, tables.FEED_REQUESTS)
    rounds = round_stream(spark, path, "round")
    requests = tables.read_table(spark, folder, tables.FEED_REQUESTS).select("request_id", "feed", "round")
    recorded = tables.read_table(spark, folder, tables.FEED_RESPONSES)

    def add_round(batch: DataFrame, batch_id: int) -> None:
        ids = [r.value for r in batch.collect()]
        if not ids:
            return
        these = requests.where(F.col("round").isin(ids))
        # Only this round's responses are parsed, so work per round stays flat.
        responses = feeds.tag_responses(recorded.join(these.select("request_id"), "request_id", "left_semi")).select(
            "request_id", F.when(F.col("usable"), F.size("articles")).otherwise(0).alias("n"))
        per = (these.join(responses, "request_id", "left")
                       .groupBy("feed", "round").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("articles")))
        done = spark.read.parquet(f"{run}/totals").where(F.col("batch_id") < batch_id)
        prev = done.groupBy("feed").agg(F.max_by("total", "round").alias("before"))
        w = Window.partitionBy("feed").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
        out = per.join(prev, "feed", "left").select(
            "feed", "round", "articles",
            (F.coalesce("before", F.lit(0)) + F.sum("articles").over(w)).cast("bigint").alias("total"))
        out.write.mode("overwrite").parquet(f"{run}/totals/batch_id={batch_id}")

    none = spark.createDataFrame([], "feed string, round bigint, articles bigint, total bigint")
    none.write.mode("ignore").parquet(f"{run}/totals/batch_id=-1")  # so that the first round finds a table
    run_available(rounds.writeStream.foreachBatch(add_round), f"{run}/checkpoint", available_now=False)
    return spark.read.parquet(f"{run}/totals").drop("batch_id")


def count_articles_stream(spark: SparkSession, folder: str) -> DataFrame:
    return count_articles_job(spark, folder, run_folder(spark, "count_articles"))
