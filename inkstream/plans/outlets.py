"""Which outlets reprint whom: origins of reprinted articles, aggregators, and a ranking of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.time import utc_day
from inkstream.plans.common import with_publisher
from inkstream.plans.text import near_duplicate_sets
from inkstream.session import checkpoint_root

ARTICLE = ("publisher", "url")


def _two_earliest(records: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the earliest record of each of the two publishers that came first: enough to answer for any third one."""
    firsts = records.groupBy(key, "publisher").agg(F.min("at").alias("at"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("at"))
    return firsts.withColumn("rank", rank).where("rank <= 2").drop("rank")


def reprinted_articles(spark: SparkSession, folder: str) -> DataFrame:
    """(publisher, url, at, origin) of every article; ``origin`` is the publisher whose near copy came first, null for an original.

    ``at`` is the (timestamp, partition, offset) of the article's first message.
    Texts with equal word sets are one node of the near-duplicate graph. Each
    node passes on the earliest records of only two publishers, so a text that is
    copied a hundred thousand times adds as many rows, never pairs.
    """
    checkpoint_root(spark)
    records, edges = near_duplicate_sets(spark, folder, keep=("timestamp", "sourceDomain", "url"))
    named = with_publisher(records, tables.read_table(spark, folder, tables.NEWS_SOURCES), "sourceDomain").where("publisher is not null and url is not null")
    articles = (named.groupBy(*ARTICLE, "set_id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("at"))
                .withColumn("start", F.min("at").over(Window.partitionBy(*ARTICLE))).checkpoint())
    texts = _two_earliest(articles.where("set_id is not null"), "set_id")
    links = edges.select("s1", "s2").union(edges.select("s2", "s1"))
    near = texts.join(links, texts.set_id == links.s1).select(F.col("s2").alias("set_id"), "publisher", "at")
    offers = _two_earliest(texts.unionByName(near), "set_id").select("set_id", F.col("publisher").alias("other"), F.col("at").alias("before"))
    copied = articles.join(offers, "set_id").where((F.col("other") != F.col("publisher")) & (F.col("before") < F.col("start")))
    origins = copied.groupBy(*ARTICLE).agg(F.min_by("other", "before").alias("origin"))
    return articles.select(*ARTICLE, F.col("start").alias("at")).distinct().join(origins, list(ARTICLE), "left")


def source_trust_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher and week, how many of its new articles are reprints of other outlets' stories."""
    week = F.date_trunc("week", utc_day("at.timestamp")).cast("date")
    counts = reprinted_articles(spark, folder).groupBy("publisher", week.alias("week")).agg(F.count("*").alias("articles"), F.count("origin").alias("reprints"))
    return counts.withColumn("reprint_share", F.col("reprints") / F.col("articles"))


def influence(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(node, influence) of a random reader who follows links (src, dst, weight), and else starts anywhere.

    ``links`` also has one row (node, null, 0) or more for each node that may
    have no link. A reader at a node without outgoing links starts anywhere, too.
    Influences sum to 1, and each is within the relative ``tolerance`` of the
    exact solution.

    Influence is proportional to the number of visits x = 1 + A x that follow
    from one start at every node. Each round adds the next term of that series.
    If every entry of a term lies between ``low`` and ``high`` times the one
    before, so do all later terms, which bounds the rest of the series for each
    node. The rounds end when these bounds are close, or when the whole rest is small.
    """
    checkpoint_root(links.sparkSession)
    out = Window.partitionBy("src")
    steps = links.where("weight > 0").withColumn("share", follow * F.col("weight") / F.sum("weight").over(out)).select("src", "dst", "share").checkpoint()
    nodes = links.select("src").union(links.select("dst")).where("src is not null").distinct()
    state = nodes.select(F.col("src").alias("node"), F.lit(1.0).alias("x"), F.lit(1.0).alias("term")).checkpoint()
    while True:
        moved = steps.join(state, steps.src == state.node).groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("term") * F.col("share")).alias("next"))
        state = state.join(moved, "node", "left").select("node", "x", F.col("term").alias("last"), F.coalesce("next", F.lit(0.0)).alias("term"))
        state = state.withColumn("x", F.col("x") + F.col("term")).checkpoint()
        ratio = F.when(F.col("last") > 0, F.col("term") / F.col("last")).when(F.col("term") > 0, F.lit(float("inf")))
        low, high, rest = state.agg(F.min(ratio), F.max(ratio), F.sum("term") * follow / (1 - follow)).first()
        if rest is None or rest <= tolerance / 4:
            low = high = 0.0
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            spread = state.agg(F.max(F.col("term") * (most - least) / (2 * F.col("x")))).first()[0]
            if spread is None or spread <= tolerance / 4:
                break
    visits = F.col("x") + F.col("term") * (least + most) / 2
    total = state.select(F.sum(visits)).scalar()
    return state.select("node", (visits / total).alias("influence"))


def outlet_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every publisher's influence: how much of other outlets' coverage goes back to it, by chains of reprints."""
    found = reprinted_articles(spark, folder).groupBy("publisher", "origin").agg(F.count("*").alias("n")).checkpoint()
    links = found.select(F.col("publisher").alias("src"), F.col("origin").alias("dst"), F.when(F.col("origin").isNotNull(), F.col("n")).otherwise(0).alias("weight"))
    copied = found.where("origin is not null").groupBy(F.col("origin").alias("node")).agg(F.sum("n").alias("originated"))
    return influence(links).join(copied, "node", "left").select(
        F.col("node").alias("publisher"), "influence", F.coalesce("originated", F.lit(0)).cast("long").alias("originated"))
