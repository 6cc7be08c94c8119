"""What the news is about: rising words, themes, daily briefings and words of good or bad news."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.text import letter_tokens, sentiment_tokens
from inkstream.functions.time import utc_day
from inkstream.operators import sentiment, topics
from inkstream.plans.common import articles, lexicon, with_publisher
from inkstream.plans.text import KEY, is_article_text, story_clusters
from inkstream.session import checkpoint_root


def _ranked(rows: DataFrame, within: list[str], order: list[Column], top: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def _term(n: Column, of: Column, rate: Column) -> Column:
    return F.when(n == 0, 0.0).otherwise(n * F.log(n / (of * rate)))


def emerging_terms(spark: SparkSession, folder: str, top: int = 20, days: int = 7) -> DataFrame:
    """Per UTC day, the words whose share of texts rose most clearly over the ``days`` before.

    Texts that were sent again count once a day. The score is the log-likelihood
    ratio of two different shares against one common share. Days without texts
    are part of the time before, with nothing in it.
    """
    texts = articles(spark, folder, fields=("content",)).where(F.col("content").isNotNull())
    texts = texts.select(F.datediff(utc_day("timestamp"), F.lit("1970-01-01")).alias("d"), F.sha2("content", 256).alias("text"), F.array_distinct(letter_tokens("content")).alias("terms"))
    texts = texts.dropDuplicates(["d", "text"])
    # Each day counts for itself and for the days after it, so that every sum is a plain aggregate.
    later = F.explode(F.sequence(F.lit(0), F.lit(days)))
    sizes = texts.groupBy("d").agg(F.count("*").alias("k")).select("k", "d", later.alias("after"))
    sizes = sizes.groupBy((F.col("d") + F.col("after")).alias("d")).agg(
        F.sum(F.when(F.col("after") == 0, F.col("k")).otherwise(0)).alias("n"), F.sum(F.when(F.col("after") > 0, F.col("k")).otherwise(0)).alias("n_before"))
    counts = texts.select("d", F.explode("terms").alias("term")).groupBy("term", "d").agg(F.count("*").alias("texts"))
    before = F.sum("texts").over(Window.partitionBy("term").orderBy("d").rangeBetween(-days, -1))
    compared = counts.withColumn("texts_before", F.coalesce(before, F.lit(0))).join(sizes.where("n_before > 0"), "d")
    c, n, c0, n0 = (F.col(name) for name in ("texts", "n", "texts_before", "n_before"))
    common = (c + c0) / (n + n0)
    rising = compared.where(c * n0 > c0 * n).withColumn("score", 2 * (_term(c, n, common) + _term(c0, n0, common)))
    return _ranked(rising, ["d"], [F.col("score").desc(), F.col("term")], top).select(
        F.date_from_unix_date("d").alias("day"), "rank", "term", "score", "texts", "texts_before")


def learn_themes(records: DataFrame, themes: int = 12, words: int = 5000, most_common: float = 0.3, rounds: int = 20, seed: int = 42) -> DataFrame:
    """The mix of themes of each record (partition, offset, content), learnt from all of them.

    The vocabulary is the ``words`` most widespread words that stand in two texts
    at least and in no more than a ``most_common`` share of them. Copies of a text
    count once while learning. The same seed gives the same themes.

    - mix: the share of each theme; equal shares for a text without known words and for a null one
    - theme, theme_terms: the largest theme and its eight most telling words
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    records = records.select(*KEY, F.sha2("content", 256).alias("text"), letter_tokens("content").alias("terms")).checkpoint()
    # Learning draws its samples by partition and place, so both are fixed.
    texts = (records.where("text is not null").dropDuplicates(["text"]).repartition(spark.sparkContext.defaultParallelism, "text")
             .sortWithinPartitions("text").checkpoint())
    spread = texts.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    known = spread.where((F.col("n") >= 2) & (F.col("n") <= F.lit(most_common) * texts.select(F.count("*")).scalar()))
    vocabulary = [r.term for r in known.orderBy(F.col("n").desc(), "term").limit(words).collect()]
    equal = F.array_repeat(F.lit(1.0 / themes), themes)
    if not vocabulary:
        return records.select(*KEY, equal.alias("mix"), F.lit(0).alias("theme"), F.array().cast("array<string>").alias("theme_terms"))
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features").transform(texts)
    model = LDA(k=themes, maxIter=rounds, seed=seed, optimizer="online", subsamplingRate=0.2).fit(counted)
    mixed = model.transform(counted).select("text", vector_to_array("topicDistribution").alias("mix"))
    told = F.array(*[F.array(*[F.lit(vocabulary[i]) for i in r.termIndices]) for r in model.describeTopics(8).orderBy("topic").collect()])
    found = records.select(*KEY, "text").join(mixed, "text", "left")
    found = found.withColumn("mix", F.when(F.aggregate("mix", F.lit(0.0), lambda a, b: a + b) > 0, F.col("mix")).otherwise(equal))
    theme = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    return found.select(*KEY, "mix", theme.alias("theme")).withColumn("theme_terms", F.get(told, F.col("theme")))


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's mix of the themes that all articles hold, found without saved queries.

    Sentences that stand for a missing body are no text.
    """
    content = F.when(is_article_text("content"), F.col("content")).alias("content")
    return learn_themes(articles(spark, folder, fields=("content",)).select(*KEY, content))


def daily_topic_digest(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Per UTC day and saved topic, the stories that most outlets covered.

    A story is a cluster of near copies, named by its first record; a record
    without near copies is a story of its own.
    """
    df = articles(spark, folder, fields=("title", "content", "sourceDomain", "url"))
    scored = sentiment.score_sentiment(df, lexicon(spark, folder))
    rules = topics.load_topics(tables.read_table(spark, folder, tables.WATCH_TOPICS))
    matched = topics.match_topics(scored, rules, keep=(*KEY, "timestamp", "title", "sourceDomain", "url", "polarity"))
    told = with_publisher(matched, tables.read_table(spark, folder, tables.NEWS_SOURCES), "sourceDomain").join(story_clusters(spark, folder), list(KEY), "left")
    story = ["day", "topic", "story_partition", "story_offset"]
    rows = told.select(utc_day("timestamp").alias("day"), "topic", F.coalesce("cluster_partition", "partition").alias("story_partition"),
                       F.coalesce("cluster_offset", "offset").alias("story_offset"), F.struct("timestamp", *KEY).alias("at"), "title", "publisher", "url", "polarity")
    stories = rows.groupBy(*story).agg(F.count_distinct("publisher").alias("outlets"), F.count_distinct("url").alias("articles"),
                                       F.avg("polarity").alias("mean_polarity"), F.min_by("title", "at").alias("title"))
    order = [F.col("outlets").desc(), F.col("articles").desc(), F.col("story_partition"), F.col("story_offset")]
    return _ranked(stories, ["day", "topic"], order, top).select("day", "topic", "rank", "story_partition", "story_offset", "title", "outlets", "articles", "mean_polarity")


def learn_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the lexicon lacks, with how clearly they mark texts of good or of bad news.

    Each distinct text with a polarity counts once. The score is the log odds
    ratio of a word in good and in bad news, in standard errors.
    """
    words = lexicon(spark, folder)
    texts = articles(spark, folder, fields=("content",)).where(F.col("content").isNotNull())
    texts = texts.select(F.sha2("content", 256).alias("text"), sentiment_tokens("content").alias("tokens")).dropDuplicates(["text"])
    scored = texts.select(sentiment.polarity_from_tokens(F.col("tokens"), words).alias("polarity"), F.array_distinct("tokens").alias("tokens")).where("polarity != 0")
    good, bad = F.count_if(F.col("polarity") > 0), F.count_if(F.col("polarity") < 0)
    totals = scored.select(F.struct(good.alias("good"), bad.alias("bad"))).scalar()
    known = tables.read_table(spark, folder, tables.LEXICON).select("word")
    counts = scored.select(F.explode("tokens").alias("word"), "polarity").groupBy("word").agg(
        good.alias("positive_texts"), bad.alias("negative_texts"), F.avg("polarity").alias("polarity")).join(known, "word", "left_anti")
    counts = counts.withColumn("totals", totals)
    p, n = F.col("positive_texts") + 0.5, F.col("negative_texts") + 0.5
    p0, n0 = F.col("totals.good") - F.col("positive_texts") + 0.5, F.col("totals.bad") - F.col("negative_texts") + 0.5
    score = (F.log(p / p0) - F.log(n / n0)) / F.sqrt(1 / p + 1 / p0 + 1 / n + 1 / n0)
    return counts.select("word", "positive_texts", "negative_texts", "polarity", score.alias("score"))
