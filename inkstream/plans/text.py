"""Queries on article text: tokens, hashed features, TF-IDF, LSH, vocabulary and topics."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.functions.text import ascii_word_count, letter_tokens, sentiment_tokens, word_set
from inkstream.functions.time import utc_day
from inkstream.operators.graph import connected_components
from inkstream.operators import features, lsh, sampling, sentiment, topics
from inkstream.plans.common import articles, decoded_topic, lexicon
from inkstream.session import checkpoint_root, run_folder, ship_code

ship_code()

KEY = ("partition", "offset")
VECTORS_AT_ONCE = 1_024  # compared with all queries in one step
QUERIES_AT_ONCE = 20_000  # vectors of 1,024 doubles that every task holds


def _tf(spark, folder, num_features=features.NUM_FEATURES) -> DataFrame:
    df = articles(spark, folder, fields=("content",), fill=True)
    return features.hashed_tf(features.tokenize(df), num_features=num_features)


def tokenize_content(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased content of every article record split at each ASCII whitespace character."""
    df = articles(spark, folder, fields=("content",), fill=True)
    return features.tokenize(df).select(*KEY, "words")


def hashed_term_frequencies(spark: SparkSession, folder: str, num_features: int = features.NUM_FEATURES) -> DataFrame:
    """Non-zero hashed term counts of every article record."""
    return features.explode_nonzero(_tf(spark, folder, num_features), "tf", KEY)


def vectors_to_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's hashed term-frequency vector as a dense list of 1,024 counts."""
    return _tf(spark, folder).select(*KEY, vector_to_array("tf").alias("features"))


def fitted_tfidf(spark: SparkSession, folder: str, save: bool = True):
    """Hashed TF for all article records plus the IDF model fitted on them.

    The model is saved under the checkpoint folder so a stream can be
    transformed with exactly these weights; the path is returned.
    """
    tf = _tf(spark, folder).select(*KEY, "tf")
    model = features.fit_idf(tf)
    path = None
    if save:
        path = run_folder(spark, "idf_model")
        model.write().overwrite().save(path)
    return tf, model, path


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero hashed counts of every article scaled by IDF fitted on the whole topic."""
    tf, model, _ = fitted_tfidf(spark, folder)
    weights = features.idf_weights(model)
    rows = features.explode_nonzero(tf, "tf", KEY)
    return rows.select(*KEY, "term_index", (F.col("count") * F.element_at(weights, F.col("term_index") + 1)).alias("tfidf"))


def minhash_lsh(spark: SparkSession, folder: str) -> DataFrame:
    """Five MinHash values per article over its non-zero hashed features."""
    return features.minhash_lsh(_tf(spark, folder)).select(*KEY, "hashes")


def random_projection_lsh(spark: SparkSession, folder: str) -> DataFrame:
    """Three random-projection bucket numbers per article TF-IDF vector."""
    tf, model, _ = fitted_tfidf(spark, folder, save=False)
    return features.random_projection_lsh(model.transform(tf)).select(*KEY, "buckets")


def minhash_signature(spark: SparkSession, folder: str, num_hashes: int = 10) -> DataFrame:
    """Ten-element SHA-256 MinHash signature of every search record's content."""
    df = decoded_topic(spark, folder, tables.SEARCH_TOPIC, ("content",))
    words = df.select(*KEY, word_set("content").alias("words"))  # a column of its own, so that each text is split once
    return words.select(*KEY, lsh.minhash_signature("words", num_hashes).alias("signature"))


def lsh_buckets(spark: SparkSession, folder: str, num_hashes: int = 10, num_bands: int = 1) -> DataFrame:
    """Title and band bucket of every article record with content."""
    df = articles(spark, folder, fields=("title", "content")).where(F.col("content").isNotNull())
    words = df.select(*KEY, "title", word_set("content").alias("words"))
    sig = words.select(*KEY, "title", lsh.minhash_signature("words", num_hashes).alias("sig"))
    out = lsh.explode_buckets(sig, "sig", (*KEY, "title"), num_hashes, num_bands)
    return out.select(*KEY, "band", "title", "bucket")


# Placeholder contents written by ingestion; they are not article text and never pair.
ERROR_BODIES = ("Article body not found.",)
FAILED_PREFIX = "Failed to retrieve article from "


def is_article_text(content: str) -> Column:
    """Whether a content is there and is no sentence that stands for a missing body."""
    return F.col(content).isNotNull() & ~F.col(content).isin(*ERROR_BODIES) & ~F.col(content).startswith(FAILED_PREFIX)


def text_of_words(content: str) -> Column:
    """The distinct words of an article text in order, joined by spaces; null if there are none.

    As an array, they would take about three times the room.
    """
    words = F.array_sort(word_set(content))
    return F.when(is_article_text(content), F.nullif(F.array_join(words, " "), F.lit("")))


def near_duplicate_sets(spark, folder, num_hashes=10, num_bands=5, threshold=0.5, keep=()):
    """Article records with the ``set_id`` of their word set, and verified edges between distinct word sets.

    ``keep`` names further fields of the messages. Texts are never moved as a
    whole: one pass over the messages leaves each record's short sketch, identical
    word sets are compared once, and only the texts of likely pairs are read again
    to be verified. Error sentences, empty texts and the content fill value never
    pair: their ``set_id`` is null.
    """
    checkpoint_root(spark)
    df = articles(spark, folder, fields=("content", *(name for name in keep if name != "timestamp")))
    recs = df.select(*KEY, *keep, text_of_words("content").alias("text")).withColumn("set_id", F.sha2("text", 256))
    words = F.split("text", " ")
    bands = lsh.band_buckets(lsh.minhash_signature(words, num_hashes), num_hashes, num_bands)
    number = F.xxhash64("set_id").alias("id")
    marked = recs.select(*KEY, *keep, "set_id", *lsh.sketch(words, bands)).checkpoint()
    sets = marked.where("set_id is not null")
    pairs = lsh.alike_sketches(sets.select(number, "n", "bits", "buckets"), threshold)
    paired = sets.select(number, *KEY).join(F.broadcast(lsh.ends(pairs).select(lsh.slot("id")).distinct()), lsh.slot("id") == F.col("slot"), "left_semi")
    first = paired.groupBy("id").agg(F.min(F.struct(*KEY)).alias("at")).select(lsh.slot("at.partition", "at.offset")).distinct()
    chosen = articles(spark, folder, fields=("content",)).join(F.broadcast(first), lsh.slot(*KEY) == F.col("slot"), "left_semi")
    texts = chosen.select(text_of_words("content").alias("text")).withColumn("set_id", F.sha2("text", 256)).select(number, "set_id", "text")
    # Most plans read the edges more than once, and each time all texts would be compared again.
    return marked.select(*KEY, *keep, "set_id"), lsh.verified_pairs(pairs, texts, threshold).checkpoint()


def _linked_texts(spark, folder):
    """``near_duplicate_sets`` without the records that cannot pair."""
    members, edges = near_duplicate_sets(spark, folder)
    return members.where(F.col("set_id").isNotNull()), edges


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of article records sharing a band bucket with word-set Jaccard of at least 0.5.

    Copies of one word set pair with each other at 1.0; pairs of distinct
    sets are expanded to their member records.
    """
    members, edges = _linked_texts(spark, folder)
    m1 = members.select(F.col("set_id").alias("s1"), F.col("partition").alias("p1"), F.col("offset").alias("o1"))
    m2 = members.select(F.col("set_id").alias("s2"), F.col("partition").alias("p2"), F.col("offset").alias("o2"))
    across = edges.join(m1, "s1").join(m2, "s2").select("p1", "o1", "p2", "o2", "jaccard")
    same = (m1.join(m2, F.col("s1") == F.col("s2"))
              .where((F.col("p1") < F.col("p2")) | ((F.col("p1") == F.col("p2")) & (F.col("o1") < F.col("o2"))))
              .select("p1", "o1", "p2", "o2", F.lit(1.0).alias("jaccard")))
    first = (F.col("p1") < F.col("p2")) | ((F.col("p1") == F.col("p2")) & (F.col("o1") < F.col("o2")))
    across = across.select(
        F.when(first, F.col("p1")).otherwise(F.col("p2")).alias("p1"),
        F.when(first, F.col("o1")).otherwise(F.col("o2")).alias("o1"),
        F.when(first, F.col("p2")).otherwise(F.col("p1")).alias("p2"),
        F.when(first, F.col("o2")).otherwise(F.col("o1")).alias("o2"), "jaccard")
    pairs = across.unionByName(same)
    return pairs.select(F.col("p1").alias("left_partition"), F.col("o1").alias("left_offset"),
                        F.col("p2").alias("right_partition"), F.col("o2").alias("right_offset"), "jaccard")


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the near-duplicate graph, named by their least record.

    Components are found on the graph of distinct word sets, as copies of a
    set are always linked.
    """
    members, edges = _linked_texts(spark, folder)
    parts = connected_components(edges.select(F.col("s1").alias("src"), F.col("s2").alias("dst")))
    sets = members.groupBy("set_id").agg(F.min(F.struct("partition", "offset")).alias("first"), F.count("*").alias("n"))
    named = (sets.join(parts.withColumnRenamed("id", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    clusters = (named.groupBy("component").agg(F.min("first").alias("label"), F.sum("n").alias("cluster_size"))
                .where("cluster_size > 1"))
    tagged = named.join(clusters, "component").select("set_id", "label", "cluster_size")
    return members.join(tagged, "set_id").select(
        *KEY, F.col("label.partition").alias("cluster_partition"), F.col("label.offset").alias("cluster_offset"),
        F.col("cluster_size").cast("bigint"))


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per letter token: records containing it and total occurrences.

    One generator emits every token (occurrence) and every distinct token of
    the record (document), so a single partially aggregated shuffle by term
    yields both counts.
    """
    df = articles(spark, folder, fields=("content",)).where(F.col("content").isNotNull())
    toks = df.select(letter_tokens("content").alias("t"))
    tagged = F.concat(F.transform("t", lambda x: F.struct(x.alias("term"), F.lit(0).alias("doc"))),
                      F.transform(F.array_distinct("t"), lambda x: F.struct(x.alias("term"), F.lit(1).alias("doc"))))
    rows = toks.select(F.explode(tagged).alias("e")).select("e.term", "e.doc")
    return rows.groupBy("term").agg(F.sum("doc").cast("bigint").alias("doc_freq"),
                                    F.sum(1 - F.col("doc")).cast("bigint").alias("occurrences"))


def heavy_hitter_terms(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The most frequent letter tokens per UTC day (at most ``top`` per day).

    Counts are combined map-side per (day, term); ranking runs per day over
    that day's vocabulary.
    """
    df = articles(spark, folder, fields=("content",)).where(F.col("content").isNotNull())
    toks = df.select(utc_day("timestamp").alias("day"), F.explode(letter_tokens("content")).alias("term"))
    counts = toks.groupBy("day", "term").agg(F.count("*").alias("estimated_count"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("estimated_count").desc(), "term"))
    return counts.withColumn("_r", rank).where(F.col("_r") <= top).select("day", "term", "estimated_count")


def top_keywords_per_article(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Each record's top TF-IDF letter tokens (ties by term)."""
    df = articles(spark, folder, fields=("content",))
    n_docs = df.select(F.count("*").cast("double")).scalar()
    counts = (df.where(F.col("content").isNotNull())
                .select(*KEY, F.explode(letter_tokens("content")).alias("term"))
                .groupBy(*KEY, "term").agg(F.count("*").alias("tf")))
    dfreq = counts.groupBy("term").agg(F.count("*").alias("df"))
    scored = counts.join(dfreq, "term").select(
        *KEY, "term", (F.col("tf") * F.log((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))).alias("score"))
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.col("score").desc(), "term"))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select(*KEY, "rank", "term", "score")


def article_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile length in words per source."""
    df = articles(spark, folder, fields=("sourceDomain", "content")).where(F.col("content").isNotNull())
    q = F.percentile_approx(ascii_word_count("content"), [0.5, 0.9, 0.99], 10000)
    agg = df.groupBy(F.col("sourceDomain").alias("source")).agg(F.count("*").alias("articles"), q.alias("q"))
    return agg.select("source", "articles", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of articles with a polar word and polar words per article, by publisher language."""
    polar = sentiment._const_map(lexicon(spark, folder).polar)
    df = articles(spark, folder, fields=("sourceDomain", "content")).where(F.col("content").isNotNull())
    counted = df.select("sourceDomain", F.size(F.filter(sentiment_tokens("content"), lambda t: F.map_contains_key(polar, t))).alias("n"))
    src = tables.read_table(spark, folder, tables.NEWS_SOURCES).select(F.col("domain").alias("sourceDomain"), "language")
    joined = counted.join(src, "sourceDomain", "left")
    return joined.groupBy(F.coalesce("language", F.lit("unknown")).alias("language")).agg(
        F.count("*").alias("articles"), F.count_if(F.col("n") > 0).alias("covered"),
        (F.sum("n") / F.count("*")).alias("polar_per_article"))


def _watch(spark, folder) -> list[topics.TopicRule]:
    return topics.load_topics(tables.read_table(spark, folder, tables.WATCH_TOPICS))


def match_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article record and saved topic it matches."""
    df = articles(spark, folder, fields=("title", "content"))
    return topics.match_topics(df, _watch(spark, folder))


def topic_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved topic: matching records and their threshold sentiment split."""
    df = articles(spark, folder, fields=("title", "content"))
    scored = sentiment.score_sentiment(df.withColumn("filled", F.coalesce("content", F.lit("No Content"))),
                                       lexicon(spark, folder), text_col="filled")
    joined = topics.match_topics(scored, _watch(spark, folder), keep=("polarity",))
    label = sentiment.label_by_threshold("polarity")
    agg = joined.groupBy("topic").agg(
        F.count("*").alias("articles"), F.count_if(label == "Positive").alias("positive"),
        F.count_if(label == "Negative").alias("negative"), F.count_if(label == "Neutral").alias("neutral"),
        F.avg("polarity").alias("mean_polarity"))
    names = tables.read_table(spark, folder, tables.WATCH_TOPICS).select("topic")
    return names.join(agg, "topic", "left").select(
        "topic", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("articles", "positive", "negative", "neutral")],
        "mean_polarity")


def _daily_scores(spark, folder) -> DataFrame:
    df = articles(spark, folder, fields=("sourceDomain", "content"), fill=True)
    scored = sentiment.score_sentiment(df, lexicon(spark, folder))
    return scored.select("sourceDomain", utc_day("timestamp").alias("day"), "polarity")


def daily_sentiment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily article counts and mean polarity per publisher country."""
    src = tables.read_table(spark, folder, tables.NEWS_SOURCES).select(F.col("domain").alias("sourceDomain"), "country")
    joined = _daily_scores(spark, folder).join(src, "sourceDomain", "left")
    return joined.groupBy("day", F.coalesce("country", F.lit("unknown")).alias("country")).agg(
        F.count("*").alias("articles"), F.avg("polarity").alias("mean_polarity"),
        (F.count_if(F.col("polarity") > 0.5) / F.count("*")).alias("positive_share"))


def sentiment_shift_alerts(spark: SparkSession, folder: str, min_articles: int = 20, delta: float = 0.2) -> DataFrame:
    """Sources whose daily mean polarity moved by at least ``delta`` from their previous qualifying day."""
    daily = (_daily_scores(spark, folder).where(F.col("sourceDomain").isNotNull())
             .groupBy(F.col("sourceDomain").alias("source"), "day")
             .agg(F.count("*").alias("n"), F.avg("polarity").alias("mean_polarity"))
             .where(F.col("n") >= min_articles))
    prev = Window.partitionBy("source").orderBy("day")
    with_prev = daily.select("source", "day", "mean_polarity", F.lag("day").over(prev).alias("previous_day"),
                             F.lag("mean_polarity").over(prev).alias("previous_mean"))
    change = F.col("mean_polarity") - F.col("previous_mean")
    return with_prev.where(F.col("previous_day").isNotNull() & (F.abs(change) >= delta)).select(
        "source", "day", "previous_day", "mean_polarity", "previous_mean", change.alias("change"))


def source_leaderboard(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top sources per UTC day by distinct article URLs."""
    df = articles(spark, folder, fields=("sourceDomain", "url"))
    df = df.where(F.col("sourceDomain").isNotNull() & F.col("url").isNotNull())
    counts = (df.select(utc_day("timestamp").alias("day"), F.col("sourceDomain").alias("source"), "url").distinct()
                .groupBy("day", "source").agg(F.count("*").alias("articles")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("articles").desc(), "source"))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select("day", "rank", "source", "articles")


def approx_distinct_articles(spark: SparkSession, folder: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct URLs per UTC day and source from mergeable HLL sketches.

    Sketches are exact while a group is small and can be stored and merged
    into longer periods without rescanning the topic.
    """
    df = articles(spark, folder, fields=("sourceDomain", "url")).where(F.col("url").isNotNull())
    agg = df.groupBy(utc_day("timestamp").alias("day"), F.col("sourceDomain").alias("source")).agg(
        F.hll_sketch_agg("url", lg_config_k).alias("sketch"))
    return agg.select("day", "source", F.hll_sketch_estimate("sketch").alias("distinct_urls"))


def _vector_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors with their partitions and offsets, some at a time, read in place: a whole batch is never copied."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(start, VECTORS_AT_ONCE)
            yield (part["v"].flatten().to_numpy().reshape(part.num_rows, -1), *(part[name].to_numpy().astype(np.int64) for name in KEY))


def nearest_articles(spark: SparkSession, folder: str, k: int = 5, sample: int = 400, seed: int = 42) -> DataFrame:
    """For each sampled article, its ``k`` nearest other articles by TF-IDF Euclidean distance.

    The sample's vectors are broadcast in blocks of bounded size; every task compares a batch of articles with all of them in
    NumPy and keeps only its best ``k + 1`` per query, with exact distances.
    The final top-k runs over those few candidates per query, so no vector
    crosses a shuffle.
    """
    tf, model, _ = fitted_tfidf(spark, folder, save=False)
    vecs = model.transform(tf).select(*KEY, vector_to_array("tfidf").alias("v"))
    msgs = tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC).select("topic", *KEY)
    chosen = sampling.reservoir_sample(sampling.with_message_priority(msgs, seed), sample).select(*KEY)
    keep = k + 1
    schema = "partition int, offset bigint, neighbour_partition int, neighbour_offset bigint, distance double"
    output = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("neighbour_partition", pa.int32()), ("neighbour_offset", pa.int64()), ("distance", pa.float64())])

    def compare(queries: list) -> DataFrame:
        vectors = np.array([r.v for r in queries], dtype=np.float64)
        ids = np.array([(r.partition, r.offset) for r in queries], dtype=np.int64)
        shared = spark.sparkContext.broadcast((vectors, ids))

        def nearest(batches):
            qm, qi = shared.value
            qnorm = (qm * qm).sum(axis=1)
            best_d = np.full((len(qm), 0), np.inf)
            best_p = np.zeros((len(qm), 0), dtype=np.int64)
            best_o = np.zeros((len(qm), 0), dtype=np.int64)
            for x, parts, offs in _vector_slices(batches):
                # Rank by the fast expansion, then recompute the kept few exactly.
                d2 = qnorm[:, None] + (x * x).sum(axis=1)[None, :] - 2.0 * (qm @ x.T)
                self_hit = (qi[:, 0][:, None] == parts[None, :]) & (qi[:, 1][:, None] == offs[None, :])
                d2 = np.where(self_hit, np.inf, d2)
                m = min(keep, d2.shape[1])
                idx = np.argpartition(d2, m - 1, axis=1)[:, :m]
                exact = np.sqrt(((x[idx] - qm[:, None, :]) ** 2).sum(axis=2))
                exact = np.where(np.take_along_axis(self_hit, idx, axis=1), np.inf, exact)
                cat_d = np.concatenate([best_d, exact], axis=1)
                cat_p = np.concatenate([best_p, parts[idx]], axis=1)
                cat_o = np.concatenate([best_o, offs[idx]], axis=1)
                m = min(keep, cat_d.shape[1])
                sel = np.argpartition(cat_d, m - 1, axis=1)[:, :m]
                best_d = np.take_along_axis(cat_d, sel, axis=1)
                best_p = np.take_along_axis(cat_p, sel, axis=1)
                best_o = np.take_along_axis(cat_o, sel, axis=1)
            rows = []
            for qj in range(len(qm)):
                for c in range(best_d.shape[1]):
                    if np.isfinite(best_d[qj, c]):
                        rows.append((int(qi[qj, 0]), int(qi[qj, 1]), int(best_p[qj, c]), int(best_o[qj, c]),
                                     float(best_d[qj, c])))
            if rows:
                columns = zip(("partition", "offset", "neighbour_partition", "neighbour_offset", "distance"), zip(*rows))
                yield pa.RecordBatch.from_pydict(dict(columns), schema=output)

        return vecs.mapInArrow(nearest, schema)

    queries = vecs.join(chosen, list(KEY)).toLocalIterator()
    cands = spark.createDataFrame([], schema)
    while block := list(islice(queries, QUERIES_AT_ONCE)):
        cands = cands.union(compare(block))
    order = Window.partitionBy(*KEY).orderBy("distance", "neighbour_partition", "neighbour_offset")
    ranked = cands.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*KEY, "rank", "neighbour_partition", "neighbour_offset", "distance")


def story_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per story cluster: its size, first and last record time and mean polarity of its records."""
    clusters = story_clusters(spark, folder)
    scored = sentiment.score_sentiment(articles(spark, folder, fields=("content",), fill=True), lexicon(spark, folder))
    joined = clusters.join(scored.select(*KEY, "timestamp", "polarity"), list(KEY))
    return joined.groupBy("cluster_partition", "cluster_offset").agg(
        F.first("cluster_size").alias("cluster_size"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"), F.avg("polarity").alias("mean_polarity"))
