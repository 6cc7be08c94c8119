"""Shared readers used by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.operators.feeds import NOT_AVAILABLE
from inkstream.operators.messages import decode_messages, fill_missing_content
from inkstream.operators.sentiment import Lexicon, load_lexicon
from inkstream.schemas import ARTICLE_FIELDS, HEADLINE_FIELDS


def lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The sentiment lexicon."""
    return load_lexicon(tables.read_table(spark, folder, tables.LEXICON))


def decoded_topic(spark: SparkSession, folder: str, topic: str, fields, extra=()) -> DataFrame:
    """Records of one topic with the named value fields decoded."""
    msgs = tables.spread(tables.topic_messages(spark, folder, topic))
    return decode_messages(msgs, fields, key_col=None, keep=("topic", "partition", "offset", "timestamp", *extra))


def articles(spark: SparkSession, folder: str, fields=ARTICLE_FIELDS, fill: bool = False) -> DataFrame:
    """Article-topic records decoded with ``fields``; optionally null content filled."""
    df = decoded_topic(spark, folder, tables.ARTICLE_TOPIC, fields)
    return fill_missing_content(df) if fill else df


def headlines(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_topic(spark, folder, tables.HEADLINE_TOPIC, HEADLINE_FIELDS)


def with_publisher(df: DataFrame, sources: DataFrame, source: str = "source") -> DataFrame:
    """``df`` with the column ``publisher``: the domain behind a source, which may be given by domain or by name.

    A source that is no known domain stands for the least domain with that name,
    else for itself. Null and ``N/A`` have no publisher.
    """
    names = sources.select(F.col("domain").alias("_source"), F.lit(0).alias("rank"), "domain").union(
        sources.select("name", F.lit(1), "domain")).groupBy("_source").agg(F.min(F.struct("rank", "domain")).alias("_known"))
    joined = df.join(names, F.col(source) == F.col("_source"), "left")
    publisher = F.when(F.col(source) != NOT_AVAILABLE, F.coalesce("_known.domain", source))
    return joined.withColumn("publisher", publisher).drop("_source", "_known")
