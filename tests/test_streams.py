"""Streaming jobs: restarts, several micro-batches, and agreement with the batch answer."""

import hashlib
import json
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.operators import sampling, sentiment, topics
from inkstream.plans import articles, feeds, streams
from inkstream.plans.common import headlines, lexicon
from inkstream.sources.messages import read_message_files


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _cut(table):
    """The rows in four files that a stream reads one after the other."""
    folder = tempfile.mkdtemp(prefix="inkstream-test-topic-")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


@pytest.fixture(scope="module")
def split_topic(sf001):
    """The topic table cut into four files in timestamp order, oldest file first."""
    return _cut(pq.read_table(os.path.join(sf001, "topic_messages.parquet")).sort_by("timestamp"))


@pytest.fixture(scope="module")
def late_topic(sf001):
    """The same in order of arrival, so that late records come in a later file than their neighbours in time."""
    table = pq.read_table(os.path.join(sf001, "topic_messages.parquet")).sort_by([("topic", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    rows = table.select(["topic", "partition", "timestamp"]).to_pandas()
    arrived = rows.groupby(["topic", "partition"]).timestamp.cummax().sort_values(kind="stable")
    assert not rows.timestamp[arrived.index].is_monotonic_increasing
    return _cut(table.take(arrived.index.to_numpy()))


def test_write_json_stream_restarts_without_duplicates(spark, sf001):
    run = tempfile.mkdtemp(prefix="inkstream-test-json-")
    first = streams.write_json_stream(spark, sf001, run=run).count()
    again = streams.write_json_stream(spark, sf001, run=run)
    keys = again.select("partition", "offset")
    assert again.count() == first == keys.distinct().count()
    batch = sentiment.with_sentiment(headlines(spark, sf001), lexicon(spark, sf001))
    cols = ["partition", "offset", "id", "sentiment_score", "sentiment_category"]
    assert _rows(again, cols) == _rows(batch, cols)


def test_collection_append_is_idempotent(spark, sf001):
    run = tempfile.mkdtemp(prefix="inkstream-test-coll-")
    a = streams.append_scored_to_collection(spark, sf001, run=run).count()
    b = streams.append_scored_to_collection(spark, sf001, run=run)
    assert b.count() == a == b.select("partition", "offset").distinct().count()


def test_running_reservoir_ignores_batch_boundaries(spark, split_topic, sf001):
    run = tempfile.mkdtemp(prefix="inkstream-test-res-")
    stream = read_message_files(spark, split_topic, topics=[tables.SEARCH_TOPIC], max_files_per_trigger=1)
    streams.running_reservoir_job(stream, run, k=15, show=False)
    snaps = spark.read.parquet(f"{run}/sample")
    assert snaps.select("batch_id").distinct().count() == 4
    last = snaps.where(F.col("batch_id") == 3)
    msgs = tables.topic_messages(spark, sf001, tables.SEARCH_TOPIC)
    expected = sampling.reservoir_sample(sampling.with_message_priority(msgs), 15)
    assert _rows(last, ["partition", "offset"]) == _rows(expected, ["partition", "offset"])


def test_recency_reservoir_across_batches_matches_loop(spark, late_topic, sf001):
    run = tempfile.mkdtemp(prefix="inkstream-test-rec-")
    stream = read_message_files(spark, late_topic, topics=[tables.HEADLINE_TOPIC], max_files_per_trigger=1)
    streams.recency_reservoir_job(stream, run, k=100)
    assert spark.read.parquet(f"{run}/slots").select("batch_id").distinct().count() == 4
    got = {r.slot: (r.partition, r.offset) for r in streams.current_recency_reservoir(spark, run).collect()}
    rows = sorted((r.timestamp, r.partition, r.offset) for r in
                  tables.topic_messages(spark, sf001, tables.HEADLINE_TOPIC).collect())
    expected = {}
    for seq, (_, p, o) in enumerate(rows):
        slot = seq if seq < 100 else int(hashlib.sha256(f"42:{seq}".encode()).hexdigest()[:15], 16) % 100
        expected[slot] = (p, o)
    assert got == expected


def test_topic_trend_stream_equals_batch(spark, sf001):
    from inkstream.operators import topics
    from inkstream.plans.common import articles as read_articles

    got = streams.topic_trend_windows(spark, sf001)
    rules = topics.load_topics(tables.read_table(spark, sf001, tables.WATCH_TOPICS))
    batch = streams.topic_trend_aggregate(read_articles(spark, sf001, fields=("title", "content")), rules)
    cols = ["window_start", "topic", "articles"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_sampled_sentiment_stream_equals_batch_sample(spark, sf001):
    got = streams.sampled_sentiment_stream(spark, sf001)
    sample = articles.reservoir_sample(spark, sf001).select("partition", "offset")
    scored = articles.scored_records(spark, sf001).join(sample, ["partition", "offset"])
    cols = ["articleID", "source", "title", "sentiment", "sentiment_feedback"]
    assert _rows(got, cols) == _rows(scored, cols)


def test_poll_rounds_stream_equals_batch(spark, sf001):
    got = streams.poll_headline_rounds(spark, sf001)
    batch = feeds.poll_round_outcomes(tables.read_table(spark, sf001, tables.FEED_REQUESTS),
                                      tables.read_table(spark, sf001, tables.FEED_RESPONSES))
    cols = ["round", "country", "request_id", "status", "articles", "received_at"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_topic_trends_split_each_text_once(spark):
    texts = spark.createDataFrame([("2026-03-01 01:00:00", "Rain", "sun and rain")], "timestamp string, title string, content string")
    texts = texts.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    rules = [topics.TopicRule("weather", "any", (("rain",), ("snow",))), topics.TopicRule("both", "all", (("sun",), ("rain",)))]
    counted = streams.topic_trend_aggregate(texts, rules)
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert {(r.topic, r.articles) for r in counted.collect()} == {("weather", 1), ("both", 1)}


def test_rounds_are_stored_apart_with_their_responses(spark, tmp_path):
    requests = spark.createDataFrame([(1, "headlines", "us", 10), (1, "headlines", "gb", 11), (2, "headlines", "us", 12)],
                                     "round long, feed string, country string, request_id long")
    responses = spark.createDataFrame([(1, 10, 500), (2, 10, 200), (3, 12, 200), (4, 99, 200)], "response_id long, request_id long, status int")
    path = str(tmp_path / "rounds")
    streams.store_rounds(requests, responses, path)
    found = {n: _rows(spark.read.parquet(f"{path}/round={n}"), ["country", "request_id", "response.response_id"]) for n in (1, 2)}
    assert found == {1: sorted([("us", 10, None), ("gb", 11, None), (None, None, 1), (None, None, 2)], key=repr),
                     2: sorted([("us", 12, None), (None, None, 3)], key=repr)}


def test_mirror_applies_scans_recorded_while_it_runs(spark):
    folder, run = (tempfile.mkdtemp(prefix="inkstream-test-mirror-") for _ in range(2))

    def record(scan, titles):
        rows = [("catalog", scan, datetime(2024, 1, scan), json.dumps({"_id": {"$oid": k}, "title": t})) for k, t in titles.items()]
        spark.createDataFrame(rows, "collection string, scan_id long, scanned_at timestamp, doc string").write.mode("append").parquet(f"{folder}/store_docs.parquet")

    def titles():
        return {r._id: r.title for r in streams.catalog_index(spark, run).read().collect()}

    record(1, {"a": "one", "b": "two"})
    query = streams.mirror_catalog_job(spark, folder, run, trigger_seconds=1)
    try:
        query.processAllAvailable()
        assert titles() == {"a": "one", "b": "two"}
        record(2, {"a": "changed", "c": "three"})
        query.processAllAvailable()
        assert titles() == {"a": "changed", "b": "two", "c": "three"}
    finally:
        query.stop()
    record(3, {"b": "later"})
    streams.mirror_catalog_job(spark, folder, run, trigger_seconds=None)
    assert titles() == {"a": "changed", "b": "later", "c": "three"}


def test_append_mode_emits_closed_windows_only(spark, split_topic, sf001):

    from inkstream.operators import topics
    from inkstream.plans.common import articles as read_articles
    from inkstream.operators.messages import decode_messages

    run = tempfile.mkdtemp(prefix="inkstream-test-append-")
    rules = topics.load_topics(tables.read_table(spark, sf001, tables.WATCH_TOPICS))
    stream = decode_messages(read_message_files(spark, split_topic, topics=[tables.ARTICLE_TOPIC], max_files_per_trigger=1),
                             ("title", "content"), keep=("topic", "partition", "offset", "timestamp"))
    q = streams.append_windows_job(streams.topic_trend_aggregate(stream, rules), f"{run}/out", f"{run}/cp", 1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    emitted = spark.read.parquet(f"{run}/out")
    batch = streams.topic_trend_aggregate(read_articles(spark, sf001, fields=("title", "content")), rules)
    full = {(r.window_start, r.topic): r.articles for r in batch.collect()}
    got = {(r.window_start, r.topic): r.articles for r in emitted.collect()}
    assert got and all(full[k] == v for k, v in got.items())
    latest = max(k[0] for k in full)
    assert all(k[0] < latest for k in got)


@pytest.mark.parametrize("job, key", [
    (streams.read_topic_messages, ["topic", "partition", "offset"]),
    (streams.streaming_dedupe_articles, ["url"]),
    (streams.headline_sentiment_stream, ["partition", "offset"]),
], ids=["read_topic_messages", "streaming_dedupe_articles", "headline_sentiment_stream"])
def test_restart_continues_without_repeating(spark, sf001, job, key):
    run = tempfile.mkdtemp(prefix="inkstream-test-restart-")
    first = job(spark, sf001, run=run).count()
    again = job(spark, sf001, run=run)
    assert again.count() == first == again.select(*key).distinct().count()


def test_drop_reprints_stream_keeps_one_per_content(spark, split_topic, sf001):
    from inkstream.operators.messages import decode_messages

    run = tempfile.mkdtemp(prefix="inkstream-test-reprints-")
    stream = decode_messages(read_message_files(spark, split_topic, topics=[tables.ARTICLE_TOPIC], max_files_per_trigger=1),
                             ("content",), keep=("topic", "partition", "offset", "timestamp"))
    out = streams.drop_reprints_stream(stream).select("partition", "offset", "content_sha256")
    from inkstream.streaming.runner import run_available
    run_available(out.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/cp")
    got = spark.read.parquet(f"{run}/out")
    batch = articles.drop_reprints(spark, sf001).where(F.col("copies") >= 1)
    distinct_contents = decode_messages(tables.topic_messages(spark, sf001, tables.ARTICLE_TOPIC), ("content",)).where(
        F.col("content").isNotNull()).select("content").distinct().count()
    assert got.count() == got.select("content_sha256").distinct().count() == distinct_contents
    assert batch.count() >= distinct_contents


def test_for_each_batch_and_console_sinks(spark, split_topic):
    from inkstream.streaming.sinks import batch_writer, for_each_batch, read_batches, write_console

    run = tempfile.mkdtemp(prefix="inkstream-test-feb-")
    stream = read_message_files(spark, split_topic, topics=[tables.SEARCH_TOPIC], max_files_per_trigger=1)
    q = for_each_batch(stream, lambda b: b.select("partition", "offset"), batch_writer(f"{run}/out"), f"{run}/cp")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = read_batches(spark, f"{run}/out")
    expected = spark.read.parquet(split_topic).where(F.col("topic") == tables.SEARCH_TOPIC).count()
    assert got.count() == got.select("partition", "offset").distinct().count() == expected
    console = write_console(stream.select("partition", "offset"), checkpoint=f"{run}/console")
    try:
        console.processAllAvailable()
    finally:
        console.stop()
