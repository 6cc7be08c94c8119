"""Queries over the article, headline and search topics: decoding, sentiment and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.hashing import sha256_hex, url_key
from inkstream.functions.text import reduce_whitespace as reduce_ws
from inkstream.operators import messages as msg
from inkstream.operators import sampling, sentiment
from inkstream.plans.common import articles, decoded_topic, headlines, lexicon
from inkstream.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS

# Sentiment labels, in report order.
LABELS = ("Positive", "Negative", "Neutral")


def decode_article_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Article records decoded with the main job's four-field schema."""
    msgs = tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC)
    return msg.decode_messages(msgs, ARTICLE_FIELDS)


def fill_missing_content(spark: SparkSession, folder: str) -> DataFrame:
    """Article content with null (absent, null or malformed) replaced by 'No Content'."""
    return articles(spark, folder, fill=True).select("partition", "offset", "content")


def reservoir_sample(spark: SparkSession, folder: str, k: int = 400, seed: int = 42) -> DataFrame:
    """Uniform sample of ``min(k, n)`` article records by SHA-256 priority."""
    msgs = tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC).select("topic", "partition", "offset")
    sample = sampling.reservoir_sample(sampling.with_message_priority(msgs, seed), k)
    return sample.select("partition", "offset", "priority")


def _scored_articles(spark: SparkSession, folder: str, fill: bool) -> DataFrame:
    lex = lexicon(spark, folder)
    return sentiment.score_sentiment(articles(spark, folder, fill=fill), lex)


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity of every article record's content (null for null content)."""
    return _scored_articles(spark, folder, fill=False).select("partition", "offset", "polarity")


def label_by_threshold(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Polarity and threshold label of every article record (null content filled)."""
    df = _scored_articles(spark, folder, fill=True)
    return df.select("partition", "offset", "polarity",
                     sentiment.label_by_threshold("polarity", threshold).alias("label"))


def label_by_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity and sign label of every keyed headline record."""
    df = sentiment.score_sentiment(headlines(spark, folder), lexicon(spark, folder))
    return df.select("partition", "offset", "polarity", sentiment.label_by_sign("polarity").alias("label"))


def to_scored_records(df: DataFrame, lex, threshold: float = 0.5) -> DataFrame:
    """Project decoded, filled articles to the scored output record."""
    scored = sentiment.score_sentiment(df, lex, out="sentiment")
    return scored.select(
        *[c for c in ("partition", "offset") if c in df.columns],
        "articleID", F.col("sourceDomain").alias("source"), "title", "content", "sentiment",
        sentiment.label_by_threshold("sentiment", threshold).alias("sentiment_feedback"))


def scored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every article record scored and projected to the output record."""
    return to_scored_records(articles(spark, folder, fill=True), lexicon(spark, folder))


def with_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Article records with the sentiment struct and its flat copies."""
    df = sentiment.with_sentiment(articles(spark, folder), lexicon(spark, folder))
    return df.select("partition", "offset", *ARTICLE_FIELDS, "sentiment", "sentiment_score", "sentiment_category")


def sample_sentiment_counts(spark: SparkSession, folder: str, k: int = 400, seed: int = 42) -> DataFrame:
    """Label counts in a uniform sample of ``k`` article records.

    The sample is chosen first on the record keys (a bounded top-k), so only
    the ``k`` sampled values are read, decoded and scored.
    """
    msgs = tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC).select("topic", "partition", "offset", "value")
    sample = sampling.sample_messages(msgs, k, seed)
    decoded = msg.fill_missing_content(msg.decode_messages(sample, ("content",), key_col=None))
    scored = sentiment.score_sentiment(decoded, lexicon(spark, folder))
    label = sentiment.label_by_threshold("polarity")
    counts = scored.agg(*[F.count_if(label == x).alias(x) for x in LABELS])
    pairs = ", ".join(f"'{x}', `{x}`" for x in LABELS)
    return counts.select(F.expr(f"stack({len(LABELS)}, {pairs}) AS (label, articles)"))


def encode_headline_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed headline records re-serialised as key and JSON value with explicit nulls."""
    return msg.encode_messages(headlines(spark, folder), HEADLINE_FIELDS, key_col="id", keep=("partition", "offset"))


def write_messages(spark: SparkSession, folder: str, topics=("headlines_out", "headlines_archive")) -> DataFrame:
    """Keyed headline messages fanned out to every target topic.

    The returned rows are what a Kafka sink receives (``topic``, ``key``,
    ``value``); ``inkstream.streaming.sinks.write_messages`` publishes them.
    """
    enc = msg.encode_messages(headlines(spark, folder), HEADLINE_FIELDS, key_col="id",
                              keep=(F.col("partition").alias("source_partition"),
                                    F.col("offset").alias("source_offset")))
    fanned = enc.withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))
    return fanned.select("topic", "source_partition", "source_offset", "key", "value")


def split_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Search records tagged ok or with the reason they are rejected."""
    msgs = tables.topic_messages(spark, folder, tables.SEARCH_TOPIC)
    tagged = msgs.select("partition", "offset", msg.malformed_reason("value", ("title", "content")).alias("reason"))
    return tagged.select("partition", "offset", F.col("reason").isNull().alias("ok"), "reason")


def assign_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Replay-safe 32-hex-digit id of every article record, derived from its URL."""
    df = decoded_topic(spark, folder, tables.ARTICLE_TOPIC, ("url",))
    return df.select("partition", "offset", "url", url_key("url").alias("article_key"))


def reduce_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Title and content with whitespace runs collapsed and trimmed."""
    df = decoded_topic(spark, folder, tables.ARTICLE_TOPIC, ("title", "content"))
    return df.select("partition", "offset", reduce_ws("title").alias("title"), reduce_ws("content").alias("content"))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per topic of malformed records and records lacking title or content."""
    from inkstream.functions.json import object_keys
    from inkstream.functions.text import utf8_text
    from inkstream.functions.time import utc_day

    msgs = tables.read_table(spark, folder, tables.TOPIC_MESSAGES).select("topic", "timestamp", "value")
    text = utf8_text("value")
    parsed = msgs.select("topic", utc_day("timestamp").alias("day"), text.alias("t"))
    keys = object_keys("t")
    # get_json_object cannot take a per-row path, so both title keys are read.
    title = F.when(F.col("topic") == tables.HEADLINE_TOPIC, F.get_json_object("t", "$.headline")).otherwise(
        F.get_json_object("t", "$.title"))
    content = F.get_json_object("t", "$.content")
    reason = (F.when(keys.isNull(), "malformed").when(title.isNull(), "missing_title")
               .when(content.isNull(), "missing_content"))
    tagged = parsed.select("topic", "day", reason.alias("reason"))
    return tagged.groupBy("topic", "day").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "missing_title").alias("missing_title"),
        F.count_if(F.col("reason") == "missing_content").alias("missing_content"),
        F.count_if(F.col("reason").isNull()).alias("usable"))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of byte-identical values re-sent to the same topic.

    Values are grouped by their SHA-256 digest (equal digests mean equal
    bytes), so the shuffle carries a 64-character key and a few small
    columns per record instead of the message bodies, and hot groups are
    combined map-side.
    """
    msgs = (tables.read_table(spark, folder, tables.TOPIC_MESSAGES)
            .where(F.col("value").isNotNull())
            .select("topic", sha256_hex("value").alias("value_sha256"), "partition", "offset", "timestamp"))
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    grouped = msgs.groupBy("topic", "value_sha256").agg(
        F.count("*").alias("copies"), first.alias("_first"), F.max("timestamp").alias("last_timestamp"))
    return grouped.where(F.col("copies") >= 2).select(
        "topic", "value_sha256", "copies", F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"), "last_timestamp")


def late_arrival_report(spark: SparkSession, folder: str, block_size: int = 1 << 16) -> DataFrame:
    """Records stamped earlier than a record at a lower offset of the same topic partition.

    A topic partition can hold a large share of all records, so its running
    maximum is not computed in one task. Offsets are cut into blocks: each
    block's maximum is aggregated in parallel, a prefix maximum runs over the
    small table of blocks, and the running maximum inside each block runs per
    block.
    """
    msgs = tables.read_table(spark, folder, tables.TOPIC_MESSAGES).select("topic", "partition", "offset", "timestamp")
    blocked = msgs.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
    block_max = blocked.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("bmax"))
    prefix = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("topic", "partition", "block", F.max("bmax").over(prefix).alias("carry"))
    inner = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("inner_max", F.max("timestamp").over(inner))
    joined = running.join(carried, ["topic", "partition", "block"])
    prior = F.greatest("inner_max", "carry")
    late = joined.where(F.col("timestamp") < prior)
    lateness = (F.unix_micros(prior) - F.unix_micros("timestamp")).cast("double") / F.lit(1_000_000.0)
    return late.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds"))


def drop_reprints(spark: SparkSession, folder: str) -> DataFrame:
    """One record per exact content: the earliest by (timestamp, partition, offset).

    Records with null content are kept alone. Groups are keyed by the
    content's SHA-256 digest, so article bodies never cross the shuffle, and
    a story republished many times is combined map-side.
    """
    df = articles(spark, folder, fields=("articleID", "content"))
    # Null content is never grouped: each such record gets a key of its own.
    group = F.when(F.col("content").isNull(), F.concat(F.lit("record:"), F.col("partition").cast("string"), F.lit(":"),
                                                       F.col("offset").cast("string"))).otherwise(sha256_hex("content"))
    keyed = df.select(group.alias("group_key"), "partition", "offset", "articleID", "timestamp")
    order = F.struct("timestamp", "partition", "offset")
    kept = keyed.groupBy("group_key").agg(
        F.min_by(F.struct("partition", "offset", "articleID"), order).alias("_k"),
        F.count("*").alias("copies"))
    return kept.select("_k.partition", "_k.offset", "_k.articleID", "copies")


def upsert_index(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed table by articleID: the latest message (timestamp, partition, offset) wins whole."""
    from inkstream.operators.documents import latest_by_key

    df = articles(spark, folder).where(F.col("articleID").isNotNull())
    latest = latest_by_key(df, ["articleID"], ["timestamp", "partition", "offset"])
    return latest.select("articleID", "title", "content", "sourceDomain", "partition", "offset")
