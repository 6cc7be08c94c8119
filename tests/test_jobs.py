"""Pipelines with side effects: published topics, quarantines, keyed snapshots, merges."""

import os
import tempfile

from pyspark.sql import functions as F

from inkstream import tables
from inkstream.plans import feeds, jobs
from inkstream.streaming.keyed import KeyedTable


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_ingest_search_job_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="inkstream-test-ingest-")
    paths = jobs.ingest_search_job(spark, sf001, out)
    topic = spark.read.parquet(paths["topic"])
    assert topic.count() == feeds.ingest_search_articles(spark, sf001).count()
    assert topic.select("topic").distinct().first().topic == tables.ARTICLE_TOPIC
    assert spark.read.parquet(paths["raw"]).count() > 0
    failures = spark.read.parquet(paths["failures"])
    assert failures.where(F.col("status") == 200).count() == failures.where(F.col("reason") == "unusable_body").count()


def test_keyed_table_is_idempotent_and_batch_independent(spark, sf001):
    path = tempfile.mkdtemp(prefix="inkstream-test-keyed-")
    once = jobs.upsert_articles_job(spark, sf001, path, version=1)
    again = jobs.upsert_articles_job(spark, sf001, path, version=2)
    cols = ["articleID", "partition", "offset"]
    assert _rows(once, cols) == _rows(again, cols)
    from inkstream.plans import articles
    assert _rows(again, cols) == _rows(articles.upsert_index(spark, sf001), cols)


def test_keyed_table_publishes_whole_snapshots(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="inkstream-test-keyed-"), ["k"], ["at"])
    assert table.read() is None
    first = table.merge(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, at int, v string"), 1)
    table.merge(spark.createDataFrame([("a", 2, "new"), ("b", 0, "old")], "k string, at int, v string"), 2)
    assert _rows(table.read(), ["k", "v"]) == [("a", "new"), ("b", "y")]
    table.merge(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, at int, v string"), 1)  # run again
    assert _rows(first, ["k", "v"]) == [("a", "x"), ("b", "y")]  # readers of the first attempt keep their files
    assert _rows(table.read(), ["k", "v"]) == [("a", "new"), ("b", "y")]
    spark.range(1).write.parquet(f"{table.path}/v=3.1")
    os.remove(f"{table.path}/v=3.1/_SUCCESS")  # as a merge that was cut off leaves it
    assert _rows(table.read(), ["k", "v"]) == [("a", "new"), ("b", "y")]


def test_merge_history_round_by_round_equals_full_history(spark, sf001):
    occ = feeds._headline_occurrences(spark, sf001, cols=("round",)).select(
        "response_id", "received_at", "position", "round", F.col("a.url").alias("url"), F.col("a.title").alias("title"))
    occ = occ.where(F.col("url").isNotNull() & F.col("title").isNotNull())
    rounds = sorted(r.round for r in occ.select("round").distinct().collect())
    first = occ.where(F.col("round") == rounds[0]).drop("round")
    history = feeds.history_versions(first)
    for r in rounds[1:]:
        history = jobs.merge_history(history, occ.where(F.col("round") == r).drop("round"))
    cols = ["url", "version", "title", "valid_from", "valid_to", "occurrences"]
    assert _rows(history, cols) == _rows(feeds.headline_history(spark, sf001), cols)


def test_count_articles_stream_equals_batch(spark, sf001):
    got = jobs.count_articles_stream(spark, sf001)
    cols = ["feed", "round", "articles", "total"]
    assert _rows(got, cols) == _rows(feeds.count_articles(spark, sf001), cols)
