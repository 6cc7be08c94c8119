"""Alerts the followers of saved topics to each new story once, whoever else reports it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkstream import tables
from inkstream.operators import lsh, topics
from inkstream.operators.messages import decode_messages
from inkstream.plans.text import text_of_words
from inkstream.session import checkpoint_root, run_folder
from inkstream.sources.messages import read_message_files
from inkstream.streaming.runner import run_job

MESSAGE = ("partition", "offset")
RECORD = ("topic", *MESSAGE)
ALERT = "topic string, partition int, offset bigint, title string, url string, keys array<string>"
TEXT = "set_id string, words array<string>, bands array<string>"


def with_neighbours(least: DataFrame, links: DataFrame) -> DataFrame:
    """(topic, key, first) with the least ``first`` of each key and of the keys linked to it."""
    beside = least.join(links, "key").select("topic", F.col("other").alias("key"), "first")
    return least.select("topic", "key", "first").unionByName(beside).groupBy("topic", "key").agg(F.min("first").alias("first"))


def one_of_each_story(records: DataFrame, links: DataFrame, told: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) of which no two of a topic are alike, and to one of which every other is.

    ``records`` has one row (partition, offset, topics, keys) for each message.
    Two records are alike if they share one of their ``keys``, or if ``links``
    (key, other), given in both directions, joins two of their keys. Those like
    the keys in ``told`` (topic, key) are left out from the start. Most records
    are like no other and are taken at once. In each round for the rest,
    the records that come first among all they are like, in an order drawn by
    hash, are taken, and what is like them is dropped. Records meet in their keys
    alone, so a story with many copies forms no pairs.
    """
    keyed = records.select(*MESSAGE, F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").union(links.select("key")).union(told.select("key"))
    met = keyed.join(met.distinct(), "key", "left_semi").checkpoint()
    alone = records.join(met.select(*MESSAGE), list(MESSAGE), "left_anti")
    taken = [alone.select(F.explode("topics").alias("topic"), *MESSAGE)]
    first = F.struct(F.xxhash64("partition", "offset").alias("drawn"), "partition", "offset")
    still_open = met.join(records.select(*MESSAGE, "topics"), list(MESSAGE)).select(F.explode("topics").alias("topic"), *MESSAGE, first.alias("first"), "key")
    known = with_neighbours(told.select("topic", "key", F.lit(0).alias("first")), links)
    while True:
        alike = still_open.join(known, ["topic", "key"], "left_semi").select(*RECORD).distinct()
        still_open = still_open.join(alike, list(RECORD), "left_anti").checkpoint()
        if still_open.isEmpty():
            break
        least = with_neighbours(still_open.groupBy("topic", "key").agg(F.min("first").alias("first")), links)
        ahead = still_open.select(*RECORD, "key").join(least, ["topic", "key"]).groupBy(*RECORD).agg(F.min("first").alias("first"))
        chosen = ahead.where((F.col("first.partition") == F.col("partition")) & (F.col("first.offset") == F.col("offset"))).select(*RECORD).checkpoint()
        taken.append(chosen)
        marks = still_open.join(chosen, list(RECORD), "left_semi").select("topic", "key", F.lit(0).alias("first")).distinct()
        known = with_neighbours(marks, links)
    return reduce(DataFrame.unionByName, taken)


def topic_records(messages: DataFrame, rules: list[topics.TopicRule]) -> DataFrame:
    """One row per article message that matches saved ``topics``, with the ``keys`` that name its story; its words stay behind."""
    df = decode_messages(tables.spread(messages), ("title", "content", "url"), key_col=None, keep=("partition", "offset", "value"))
    df = df.select(*MESSAGE, "title", "content", "url", F.sha2("value", 256).alias("value"), F.sha2(text_of_words("content"), 256).alias("set_id"))
    told = ("title", "url", "value", "set_id")
    found = topics.match_topics(df, rules, keep=(*MESSAGE, *told)).groupBy(*MESSAGE).agg(
        F.collect_set("topic").alias("topics"), F.first(F.struct(*told)).alias("told")).select(*MESSAGE, "topics", "told.*")
    named = [F.concat(F.lit(f"{name}:"), name) for name in ("value", "url", "set_id")]
    return found.withColumn("keys", F.array_compact(F.array(*named))).drop("value")


def distinct_texts(messages: DataFrame, records: DataFrame) -> DataFrame:
    """The distinct word sets of ``records``, with their band buckets. Words are kept as one text, which takes a third of the room."""
    df = decode_messages(tables.spread(messages), ("content",), key_col=None)
    texts = df.select(text_of_words("content").alias("text")).withColumn("set_id", F.sha2("text", 256))
    texts = texts.join(records.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.first("text").alias("text"))
    words = F.split("text", " ")
    texts = texts.withColumn("bands", lsh.band_buckets(lsh.minhash_signature(words, 10), 10, 5)).checkpoint()
    return texts.select("set_id", words.alias("words"), "bands")


def near_copies(texts: DataFrame, told: DataFrame) -> DataFrame:
    """Links in both directions between the keys of ``texts`` (distinct word sets) and of those in ``told`` that are near copies."""
    buckets = texts.select(F.explode("bands").alias("bucket")).distinct()
    near = told.select("set_id", F.explode("bands").alias("bucket")).join(buckets, "bucket", "left_semi").select("set_id").distinct()
    earlier = told.join(near, "set_id", "left_semi").join(texts, "set_id", "left_anti").dropDuplicates(["set_id"])
    pairs = lsh.similar_set_pairs(texts.unionByName(earlier.checkpoint()))
    one, other = (F.concat(F.lit("set_id:"), name) for name in ("s1", "s2"))
    ends = F.explode(F.array(F.struct(one.alias("key"), other.alias("other")), F.struct(other.alias("key"), one.alias("other"))))
    return pairs.select(ends.alias("e")).select("e.*").checkpoint()


def alert_topics_job(messages: DataFrame, rules: list[topics.TopicRule], run: str, send: Callable[[DataFrame], None] | None = None,
                     trigger_seconds: int | None = 10) -> StreamingQuery:
    """Alert to the stories in a stream of article messages, in the batch in which they arrive.

    Alerts are logged under ``run/alerts`` and handed to ``send``. A batch that
    was cut off runs again and makes the same alerts, with the same topic,
    partition and offset, by which a receiver knows them. The texts of alerts
    stay under ``run/texts``, so that later reprints are known; only those that
    share a bucket with a new text are compared.
    """
    spark = messages.sparkSession
    checkpoint_root(spark)
    for name, schema in (("alerts", ALERT), ("texts", TEXT)):  # so that the first batch finds both tables
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run}/{name}/batch_id=-1")

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        return spark.read.schema(schema + ", batch_id int").parquet(f"{run}/{name}").where(F.col("batch_id") < batch_id).drop("batch_id")

    def alert(batch: DataFrame, batch_id: int) -> None:
        found = topic_records(batch, rules).checkpoint()
        texts = distinct_texts(batch, found)
        links = near_copies(texts, earlier("texts", TEXT, batch_id))
        told = earlier("alerts", ALERT, batch_id).select("topic", F.explode("keys").alias("key")).distinct()
        new = one_of_each_story(found, links, told).join(found, list(MESSAGE))
        new.select(*RECORD, "title", "url", "keys").write.mode("overwrite").parquet(f"{run}/alerts/batch_id={batch_id}")
        texts.join(new.select("set_id"), "set_id", "left_semi").write.mode("overwrite").parquet(f"{run}/texts/batch_id={batch_id}")
        if send:
            send(spark.read.schema(ALERT).parquet(f"{run}/alerts/batch_id={batch_id}").drop("keys"))

    return run_job(messages.writeStream.foreachBatch(alert), f"{run}/checkpoint", trigger_seconds)


def alert_saved_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that followers of the saved topics get from all recorded article messages: one per topic and story."""
    run = run_folder(spark, "alert_saved_topics")
    messages = read_message_files(spark, tables.table_path(folder, tables.TOPIC_MESSAGES), topics=[tables.ARTICLE_TOPIC])
    alert_topics_job(messages, topics.load_topics(tables.read_table(spark, folder, tables.WATCH_TOPICS)), run, trigger_seconds=None)
    return spark.read.schema(ALERT).parquet(f"{run}/alerts").drop("keys")
