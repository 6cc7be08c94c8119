"""Streaming jobs over recorded topics, rounds and scans.

Each ``*_job`` function builds and starts a Structured Streaming query from a
source DataFrame, so the same job runs on Kafka or on recorded files. The
query functions run a job over the recorded tables to the end of their
input (with a checkpoint under ``spark.checkpoint.dir``) and return what the
sink holds afterwards, which is the job's final result.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import BucketedRandomProjectionLSH, HashingTF, IDF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkstream import tables
from inkstream.functions.text import word_set
from inkstream.operators import lsh, messages, sampling, sentiment, topics
from inkstream.operators.messages import NO_CONTENT, decode_messages, fill_missing_content
from inkstream.plans.articles import to_scored_records
from inkstream.plans.common import lexicon
from inkstream.plans.documents import catalog_documents, CATALOG, CATALOG_COLUMNS, parse_lines
from inkstream.plans.feeds import poll_round_outcomes
from inkstream.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS
from inkstream.session import run_folder
from inkstream.sources.messages import read_message_files, stream_files
from inkstream.sources.replay import round_stream
from inkstream.streaming.keyed import KeyedTable
from inkstream.streaming.runner import run_available, run_job
from inkstream.streaming.sinks import (BATCH_COLUMN, batch_writer, committed_batches, latest_rows, read_batches,
                                       topic_batch_writer, write_collection)

ALL_TOPICS = (tables.ARTICLE_TOPIC, tables.HEADLINE_TOPIC, tables.SEARCH_TOPIC)
WATERMARK = "3 days"


def topic_stream(spark: SparkSession, folder: str, topics_=ALL_TOPICS) -> DataFrame:
    return read_message_files(spark, tables.table_path(folder, tables.TOPIC_MESSAGES), topics=list(topics_))


def _decoded_stream(spark, folder, topic, fields):
    return decode_messages(topic_stream(spark, folder, (topic,)), fields,
                           keep=("topic", "partition", "offset", "timestamp"))


# --- plain streams ------------------------------------------------------------

def read_topic_messages(spark: SparkSession, folder: str, topics_=ALL_TOPICS, run: str | None = None) -> DataFrame:
    """Every record of the given topics from the earliest offset, key and value as text.

    With the same ``run`` folder a restarted query continues from its
    checkpointed offsets.
    """
    run = run or run_folder(spark, "read_topic_messages")
    out = messages.message_text(topic_stream(spark, folder, topics_))
    run_available(out.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def streaming_dedupe_articles(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """One record per article URL.

    State within the three-day watermark drops repeats while they are near;
    those that come later are dropped against the URLs already written.
    """
    run = run or run_folder(spark, "streaming_dedupe_articles")
    s = _decoded_stream(spark, folder, tables.ARTICLE_TOPIC, ("url",)).where(F.col("url").isNotNull())
    deduped = s.withWatermark("timestamp", WATERMARK).dropDuplicatesWithinWatermark(["url"])
    out = deduped.select("url", "partition", "offset")

    def add_new(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.parquet(f"{run}/out").where(F.col("batch_id") < batch_id).select("url")
        batch.join(known, "url", "left_anti").write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")

    spark.createDataFrame([], out.schema).write.mode("ignore").parquet(f"{run}/out/batch_id=-1")  # so that the first batch finds a table
    run_available(out.writeStream.foreachBatch(add_new), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def drop_reprints_stream(stream: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Streaming reprint removal: the first record of each exact content within the watermark.

    Keyed by the content digest, so state holds 64-character keys, and is
    dropped once the watermark passes.
    """
    keyed = stream.where(F.col("content").isNotNull()).withColumn("content_sha256", F.sha2("content", 256))
    return keyed.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["content_sha256"])


# --- windowed aggregates ------------------------------------------------------

def _windowed_final(spark, run, agg: DataFrame, keys) -> DataFrame:
    """Run a windowed aggregate in update mode into a changelog and compact it.

    Every micro-batch writes the windows it changed; the latest version of a
    window is its final value. (In append mode the same aggregate emits each
    window once the watermark passes it.)
    """
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(f"{run}/changes"))
    run_available(writer, f"{run}/checkpoint")
    changes = read_batches(spark, f"{run}/changes")
    return latest_rows(changes, keys, ["batch_id"]).drop("batch_id")


def topic_trend_aggregate(stream: DataFrame, rules, window: str = "6 hours") -> DataFrame:
    matched = topics.match_topics(stream, rules, keep=("timestamp",))
    return (matched.withWatermark("timestamp", WATERMARK)
                   .groupBy(F.window("timestamp", window), "topic")
                   .agg(F.count("*").alias("articles"))
                   .select(F.col("window.start").alias("window_start"), "topic", "articles"))


def topic_trend_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-topic matches per six-hour event-time window, from the article stream."""
    rules = topics.load_topics(tables.read_table(spark, folder, tables.WATCH_TOPICS))
    s = _decoded_stream(spark, folder, tables.ARTICLE_TOPIC, ("title", "content"))
    run = run_folder(spark, "topic_trend_windows")
    return _windowed_final(spark, run, topic_trend_aggregate(s, rules), ["window_start", "topic"])


def source_sentiment_aggregate(stream: DataFrame, lex, window: str = "1 hour") -> DataFrame:
    scored = sentiment.score_sentiment(fill_missing_content(stream), lex)
    label = sentiment.label_by_threshold("polarity")
    return (scored.withWatermark("timestamp", WATERMARK)
                  .groupBy(F.window("timestamp", window), F.col("sourceDomain").alias("source"))
                  .agg(F.count("*").alias("articles"), F.count_if(label == "Positive").alias("positive"),
                       F.count_if(label == "Negative").alias("negative"),
                       F.count_if(label == "Neutral").alias("neutral"), F.avg("polarity").alias("mean_polarity"))
                  .select(F.col("window.start").alias("window_start"), "source", "articles", "positive",
                          "negative", "neutral", "mean_polarity"))


def append_windows_job(agg: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 60):
    """Run a watermarked window aggregate live in append mode.

    Each window is written once, when the watermark passes its end, to
    Parquet files at ``path`` (exactly once through the file sink's log).
    """
    return (agg.writeStream.outputMode("append").format("parquet").option("path", path)
               .option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start())


def sentiment_by_source_window(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sentiment counts and mean polarity per source, from the article stream."""
    s = _decoded_stream(spark, folder, tables.ARTICLE_TOPIC, ("sourceDomain", "content"))
    run = run_folder(spark, "sentiment_by_source_window")
    return _windowed_final(spark, run, source_sentiment_aggregate(s, lexicon(spark, folder)),
                           ["window_start", "source"])


def publishing_sessions(df: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Publishing sessions per source: runs of records with gaps under ``gap``.

    Works on a table or, after ``withWatermark``, on a stream (append mode
    emits a session once the watermark passes its end).
    """
    s = df.where(F.col("sourceDomain").isNotNull())
    agg = s.groupBy(F.col("sourceDomain").alias("source"), F.session_window("timestamp", gap).alias("w")).agg(
        F.count("*").alias("articles"))
    return agg.select("source", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                      "articles")


def publishing_sessions_job(stream: DataFrame, path: str, checkpoint: str, gap: str = "30 minutes"):
    """Live publishing sessions: session windows with a three-day watermark, appended when closed."""
    sessions = publishing_sessions(stream.withWatermark("timestamp", WATERMARK), gap)
    return append_windows_job(sessions, path, checkpoint)


def publishing_bursts(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of article publishing per source, separated by gaps of 30 minutes or more.

    The table form splits each source by hour so a dominant publisher is not
    processed in one task; ``publishing_sessions`` is the streaming form.
    """
    from inkstream.plans.common import articles

    df = articles(spark, folder, fields=("sourceDomain",)).where(F.col("sourceDomain").isNotNull())
    s = sampling.sessions(df, "sourceDomain", "timestamp", gap_minutes * 60)
    return s.select(F.col("sourceDomain").alias("source"), "session_start",
                    (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    F.col("rows").alias("articles"))


# --- the main job -------------------------------------------------------------

SCORED_SCHEMA = ("articleID string, source string, title string, content string, sentiment double, "
                 "sentiment_feedback string")


def sampled_sentiment_job(stream: DataFrame, lex, out_path: str, checkpoint: str, k: int = 400, seed: int = 42,
                          output_topic: str = "scored_articles", bootstrap_servers: str | None = None,
                          run: bool = True, **kafka: str):
    """Decode, fill, sample ``k`` per micro-batch, score, label and publish.

    Each micro-batch is sampled on its own (bottom-k by priority, a bounded
    top-k), then only the sample is scored and published as JSON messages.
    """
    decoded = fill_missing_content(decode_messages(stream, ARTICLE_FIELDS, keep=("topic", "partition", "offset")))
    publish = topic_batch_writer(out_path, [output_topic], bootstrap_servers=bootstrap_servers, **kafka)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            sample = sampling.sample_messages(rows, k, seed)
            publish(to_scored_records(sample, lex).drop("partition", "offset"), batch_id)
        finally:
            rows.unpersist()

    writer = decoded.writeStream.foreachBatch(process)
    return run_available(writer, checkpoint) if run else writer


def main_job(spark: SparkSession, brokers: str, input_topics: list[str], output_topic: str, checkpoint: str,
             lexicon_path: str, username: str | None = None, password: str | None = None):
    """Entry point of the live job: Kafka in, scored sample out, with a checkpoint."""
    from inkstream.operators.sentiment import load_lexicon
    from inkstream.sources.messages import kafka_options, read_messages

    auth = kafka_options(brokers, username, password)
    stream = read_messages(spark, input_topics, brokers, **{k: v for k, v in auth.items() if k != "kafka.bootstrap.servers"})
    lex = load_lexicon(spark.read.parquet(lexicon_path))
    writer = sampled_sentiment_job(stream, lex, out_path="", checkpoint=checkpoint, output_topic=output_topic,
                                   bootstrap_servers=brokers, run=False,
                                   **{k: v for k, v in auth.items() if k != "kafka.bootstrap.servers"})
    return writer.option("checkpointLocation", checkpoint).start()


def sampled_sentiment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records of the 400-message sample published by the main job."""
    run = run_folder(spark, "sampled_sentiment_stream")
    sampled_sentiment_job(topic_stream(spark, folder, (tables.ARTICLE_TOPIC,)), lexicon(spark, folder),
                          f"{run}/topic", f"{run}/checkpoint")
    published = read_batches(spark, f"{run}/topic")
    return published.select(F.from_json("value", SCORED_SCHEMA).alias("r")).select("r.*")


# --- keyed headlines ----------------------------------------------------------

HEADLINE_OUT = ("partition", "offset", *HEADLINE_FIELDS, "sentiment_score", "sentiment_category")
HEADLINE_JSON_SCHEMA = ("partition int, offset bigint, id string, headline string, url string, content string, "
                        "sentiment struct<score: double, category: string>, sentiment_score double, "
                        "sentiment_category string")


def scored_headline_stream(spark: SparkSession, folder: str) -> DataFrame:
    s = _decoded_stream(spark, folder, tables.HEADLINE_TOPIC, HEADLINE_FIELDS)
    return sentiment.with_sentiment(s, lexicon(spark, folder))


def headline_sentiment_job(stream: DataFrame, run: str, topic: str = "headlines_scored",
                           bootstrap_servers: str | None = None, trigger_seconds: int | None = None):
    """Deliver scored headlines to JSON files, a topic and the document collection.

    One query writes all three sinks from each micro-batch, each into a folder
    (or message batch) named by the batch id, so a replay never duplicates
    output; the checkpoint lives apart from the outputs. With ``trigger_seconds``
    the job keeps running.
    """
    cols = ["partition", "offset", *HEADLINE_FIELDS, "sentiment", "sentiment_score", "sentiment_category"]
    to_json_files = batch_writer(f"{run}/files", "json")
    to_topic = topic_batch_writer(f"{run}/topic", [topic], key_col="id", bootstrap_servers=bootstrap_servers)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).persist()
        try:
            to_json_files(rows, batch_id)
            to_topic(rows, batch_id)
            write_collection(rows.select(*HEADLINE_OUT), batch_id, f"{run}/collection")
        finally:
            rows.unpersist()

    return run_job(stream.writeStream.foreachBatch(deliver), f"{run}/checkpoint", trigger_seconds)


def headline_sentiment_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Scored keyed headlines as delivered to the JSON-lines output."""
    run = run or run_folder(spark, "headline_sentiment_stream")
    headline_sentiment_job(scored_headline_stream(spark, folder), run)
    return read_batches(spark, f"{run}/files", "json", HEADLINE_JSON_SCHEMA + ", batch_id int").drop("batch_id")


def write_json_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Scored headlines appended to JSON-lines files by the exactly-once file sink."""
    run = run or run_folder(spark, "write_json_stream")
    out = scored_headline_stream(spark, folder).select(*HEADLINE_OUT)
    run_available(out.writeStream.format("json").option("path", f"{run}/out"), f"{run}/checkpoint")
    schema = ("partition int, offset bigint, id string, headline string, url string, content string, "
              "sentiment_score double, sentiment_category string")
    return spark.read.schema(schema).json(f"{run}/out")


def append_scored_to_collection(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Scored headlines appended to a document collection once per micro-batch."""
    run = run or run_folder(spark, "append_scored_to_collection")
    out = scored_headline_stream(spark, folder).select(*HEADLINE_OUT)
    writer = out.writeStream.foreachBatch(lambda b, i: write_collection(b, i, f"{run}/collection"))
    run_available(writer, f"{run}/checkpoint")
    schema = ("partition int, offset bigint, id string, headline string, url string, content string, "
              "sentiment_score double, sentiment_category string, batch_id int")
    return spark.read.schema(schema).json(f"{run}/collection").drop("batch_id")


# --- running samples ----------------------------------------------------------

def _previous_snapshot(spark, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state written by the latest completed batch before ``batch_id`` (empty if none).

    Completed batches are found by listing their folders, so only one
    snapshot is read however long the stream has run.
    """
    earlier = [b for b in committed_batches(spark, path) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{BATCH_COLUMN}={earlier[-1]}")


SAMPLE_STATE = "topic string, partition int, offset bigint, value binary, priority string"


def running_reservoir_job(stream: DataFrame, run: str, k: int = 15, seed: int = 42, show: bool = True, trigger_seconds: int | None = None):
    """Uniform sample of ``k`` over everything delivered so far.

    State is the current sample (at most ``k`` rows), saved per micro-batch
    under the batch id. Each batch merges its own bottom-k with the previous
    sample, so the result does not depend on batch boundaries and a replayed
    batch recomputes the same snapshot. With ``trigger_seconds`` the job keeps
    running.
    """
    spark = stream.sparkSession
    state = f"{run}/sample"

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = sampling.reservoir_sample(sampling.with_message_priority(batch, seed), k).select(
            "topic", "partition", "offset", "value", "priority")
        prev = _previous_snapshot(spark, state, batch_id, SAMPLE_STATE)
        current = sampling.reservoir_sample(prev.unionByName(fresh), k)
        current.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        if show:
            spark.read.parquet(f"{state}/batch_id={batch_id}").orderBy("priority").show(k, truncate=False)

    return run_job(stream.writeStream.foreachBatch(merge), f"{run}/checkpoint", trigger_seconds)


def running_reservoir_stream(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The running uniform sample of the search topic after all of it was delivered."""
    run = run_folder(spark, "running_reservoir_stream")
    running_reservoir_job(topic_stream(spark, folder, (tables.SEARCH_TOPIC,)), run, k)
    last = _previous_snapshot(spark, f"{run}/sample", 1 << 30, SAMPLE_STATE)
    return decode_messages(last, ("articleID", "title"), key_col=None)


WAITING_STATE = "partition int, offset bigint, timestamp timestamp, value binary"
SLOT_STATE = "seq bigint, partition int, offset bigint, value binary"


def _numbered(waiting: DataFrame, seen: int) -> DataFrame:
    """Arrivals numbered from ``seen`` in (timestamp, partition, offset) order."""
    ranked = sampling.arrival_rank(waiting, "timestamp", ["partition", "offset"], out="rank")
    return ranked.select((F.col("rank") + F.lit(seen)).cast("bigint").alias("seq"), "partition", "offset", "value")


def recency_reservoir_job(stream: DataFrame, run: str, k: int = 100, seed: int = 42, delay: str = WATERMARK, trigger_seconds: int | None = None):
    """Recency reservoir of ``k`` slots kept across micro-batches.

    An arrival's number is its rank by (timestamp, partition, offset) in the
    whole topic, so it is settled only when no earlier record can come any more:
    records wait until the stream is ``delay`` past them. Every settled arrival
    writes its slot and the last writer wins. State is the ``k`` slots, the number
    of settled arrivals and the records that wait. Records that are later than
    ``delay`` are numbered when they arrive. With ``trigger_seconds`` the job keeps
    running.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        waiting = _previous_snapshot(spark, f"{run}/waiting", batch_id, WAITING_STATE).unionByName(
            batch.select("partition", "offset", "timestamp", "value")).persist()
        slots = _previous_snapshot(spark, f"{run}/slots", batch_id, SLOT_STATE + ", settled bigint")
        try:
            seen = slots.select(F.max("settled")).first()[0] or 0
            end = waiting.select(F.max("timestamp")).first()[0]
            over = F.col("timestamp") < F.lit(end) - F.expr(f"INTERVAL {delay}")
            settled = waiting.where(over)
            merged = sampling.recency_reservoir(slots.drop("settled").unionByName(_numbered(settled, seen)), "seq", k, seed)
            waiting.where(~over).write.mode("overwrite").parquet(f"{run}/waiting/batch_id={batch_id}")
            merged.drop("slot").withColumn("settled", F.lit(seen + settled.count()).cast("bigint")).write.mode("overwrite").parquet(
                f"{run}/slots/batch_id={batch_id}")
        finally:
            waiting.unpersist()

    return run_job(stream.writeStream.foreachBatch(merge), f"{run}/checkpoint", trigger_seconds)


def current_recency_reservoir(spark: SparkSession, run: str, k: int = 100, seed: int = 42) -> DataFrame:
    """The reservoir as it stands, records that still wait included."""
    slots = _previous_snapshot(spark, f"{run}/slots", 1 << 30, SLOT_STATE + ", settled bigint")
    seen = slots.select(F.max("settled")).first()[0] or 0
    waiting = _numbered(_previous_snapshot(spark, f"{run}/waiting", 1 << 30, WAITING_STATE), seen)
    return sampling.recency_reservoir(slots.drop("settled").unionByName(waiting), "seq", k, seed)


def recency_reservoir_stream(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The 100-slot recency reservoir of the keyed headline topic after all of it arrived."""
    run = run_folder(spark, "recency_reservoir_stream")
    recency_reservoir_job(topic_stream(spark, folder, (tables.HEADLINE_TOPIC,)), run, k)
    return decode_messages(current_recency_reservoir(spark, run, k), ("id", "headline"), key_col=None, keep=("slot", "seq", "partition", "offset"))


# --- similarity buckets and projections ---------------------------------------

def lsh_bucket_job(stream: DataFrame, run: str, num_hashes: int = 10, num_bands: int = 1, trigger_seconds: int | None = None):
    """Quarantine bad search records; emit each good record's band buckets. With ``trigger_seconds`` the job keeps running."""
    tagged = stream.withColumn("reason", messages.malformed_reason("value", ("title", "content")))

    def split(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            b.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason").write.mode(
                "overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
            good = decode_messages(b.where(F.col("reason").isNull()), ("title", "content"), key_col=None)
            words = good.select("partition", "offset", "title", word_set("content").alias("words"))
            sig = words.select("partition", "offset", "title", lsh.minhash_signature("words", num_hashes).alias("sig"))
            buckets = F.coalesce(lsh.band_buckets("sig", num_hashes, num_bands),
                                 F.array_repeat(F.lit(None).cast("string"), num_bands))
            out = sig.select("partition", "offset", "title", F.posexplode(buckets).alias("band", "bucket"))
            out.select("partition", "offset", F.col("band").cast("int").alias("band"), "title", "bucket").write.mode(
                "overwrite").parquet(f"{run}/buckets/batch_id={batch_id}")
        finally:
            b.unpersist()

    return run_job(tagged.writeStream.foreachBatch(split), f"{run}/checkpoint", trigger_seconds)


def lsh_bucket_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Band buckets of every good search record, from the search stream."""
    run = run_folder(spark, "lsh_bucket_stream")
    lsh_bucket_job(topic_stream(spark, folder, (tables.SEARCH_TOPIC,)), run)
    return spark.read.parquet(f"{run}/buckets").drop("batch_id")


def fit_projection_model(training: DataFrame, seed: int = 42, num_features: int = 1024,
                         bucket_length: float = 2.0, num_tables: int = 3) -> PipelineModel:
    """Tokenizer, hashed TF, IDF and random-projection LSH fitted on a static table."""
    stages = [Tokenizer(inputCol="text", outputCol="words"),
              HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
              IDF(inputCol="tf", outputCol="tfidf"),
              BucketedRandomProjectionLSH(inputCol="tfidf", outputCol="buckets", bucketLength=bucket_length,
                                          numHashTables=num_tables, seed=seed)]
    return Pipeline(stages=stages).fit(training)


def tfidf_projection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Random-projection buckets of streamed headlines under TF-IDF fitted on the article table."""
    from inkstream.plans.common import articles

    run = run_folder(spark, "tfidf_projection_stream")
    training = articles(spark, folder, fields=("content",), fill=True).select(F.col("content").alias("text"))
    fit_projection_model(training).write().overwrite().save(f"{run}/model")
    model = PipelineModel.load(f"{run}/model")
    s = _decoded_stream(spark, folder, tables.HEADLINE_TOPIC, ("content",))
    s = s.select("partition", "offset", F.coalesce("content", F.lit(NO_CONTENT)).alias("text"))
    flat = F.transform(F.col("buckets"), lambda v: F.get(vector_to_array(v), 0))
    out = model.transform(s).select("partition", "offset", flat.alias("buckets"))
    run_available(out.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


# --- rounds and scans ----------------------------------------------------------

def poll_headline_rounds(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Headline polling delivered round by round: each request's final outcome and article count.

    Requests and responses are first stored by round, so that each micro-batch
    reads the files of its own round alone, however long the recording is. A
    round has one request for each country, few enough for one task.
    """
    run = run or run_folder(spark, "poll_headline_rounds")
    rounds = round_stream(spark, tables.table_path(folder, tables.FEED_REQUESTS), "round", "feed", "headlines")
    stored = f"{run}/rounds/{uuid.uuid4().hex}"  # a restart stores anew what has been recorded by then
    schema = store_rounds(tables.read_table(spark, folder, tables.FEED_REQUESTS).where(F.col("feed") == "headlines"),
                          tables.read_table(spark, folder, tables.FEED_RESPONSES), stored)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        paths = [f"{stored}/round={r.value}" for r in batch.collect()]
        if not paths:
            return
        rows = spark.read.schema(schema).option("basePath", stored).parquet(*paths).coalesce(1)
        asked, answered = rows.where("response is null"), rows.where("response is not null").select("response.*")
        poll_round_outcomes(asked, answered).write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")

    run_available(rounds.writeStream.foreachBatch(deliver), f"{run}/checkpoint", available_now=False)
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def store_rounds(requests: DataFrame, responses: DataFrame, path: str) -> StructType:
    """Write requests, and responses to them as ``response``, to one folder for each round; returns the rows' schema."""
    asked = requests.select("round", "feed", "country", "request_id")
    answered = responses.join(asked.select("request_id", "round").distinct(), "request_id")
    answered = answered.select("round", F.struct(*responses.columns).alias("response"))
    rows = asked.unionByName(answered, allowMissingColumns=True)
    rows.repartition("round").write.partitionBy("round").parquet(path)
    return rows.schema


def mirror_catalog_job(spark: SparkSession, folder: str, run: str, trigger_seconds: int | None = 10):
    """Keep the catalogue index under ``run`` in step with the scans of its collection.

    New scans are looked for every ``trigger_seconds``; without it, those
    recorded so far are applied and the query stops. The checkpoint knows the
    files already read, so a restart neither loses nor repeats a scan. The
    document that is latest in (scan_id, scanned_at, doc) order wins per
    ``_id``; documents missing from later scans stay.
    """
    path = tables.table_path(folder, tables.STORE_DOCS)
    rows = stream_files(spark, path, spark.read.parquet(path).schema).where(F.col("collection") == CATALOG)
    index = catalog_index(spark, run)

    def apply(batch: DataFrame, batch_id: int) -> None:
        index.merge(catalog_documents(parse_lines(batch)), batch_id)

    return run_job(rows.writeStream.foreachBatch(apply), f"{run}/checkpoint", trigger_seconds)


def catalog_index(spark: SparkSession, run: str) -> KeyedTable:
    return KeyedTable(spark, f"{run}/index", ["_id"], ["scan_id", "scanned_at", "doc"])


def mirror_catalog_index(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue index after mirroring every recorded scan."""
    run = run_folder(spark, "mirror_catalog_index")
    mirror_catalog_job(spark, folder, run, trigger_seconds=None)
    return catalog_index(spark, run).read().select(*CATALOG_COLUMNS)
