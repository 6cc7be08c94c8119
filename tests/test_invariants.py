"""Invariants and error bounds for queries whose output is not fixed exactly."""

import html as htmllib
import json
import os
import re

import duckdb
from pyspark.sql import functions as F

from inkstream.functions.time import utc_day
from inkstream.plans import articles, feeds, text
from inkstream.plans.common import articles as decoded_articles


def test_term_counts_sum_to_token_counts(spark, sf001):
    toks = text.tokenize_content(spark, sf001).select("partition", "offset", F.size("words").alias("n"))
    sums = text.hashed_term_frequencies(spark, sf001).groupBy("partition", "offset").agg(F.sum("count").alias("s"))
    joined = toks.join(sums, ["partition", "offset"], "left").select("n", F.coalesce("s", F.lit(0.0)).alias("s"))
    assert joined.where(F.col("n") != F.col("s")).count() == 0
    dense = text.vectors_to_arrays(spark, sf001).select(F.size("features").alias("w"),
                                                        F.aggregate("features", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert {r.w for r in dense.collect()} == {1024}


def test_tfidf_is_count_times_idf(spark, sf001):
    tf = text.hashed_term_frequencies(spark, sf001)
    n = articles.decode_article_messages(spark, sf001).count()
    df = tf.groupBy("term_index").agg(F.count("*").alias("df"))
    expected = tf.join(df, "term_index").select(
        "partition", "offset", "term_index", (F.col("count") * F.log(F.lit(n + 1.0) / (F.col("df") + 1))).alias("e"))
    got = text.tf_idf(spark, sf001)
    joined = expected.join(got, ["partition", "offset", "term_index"], "full_outer")
    assert joined.where(F.col("e").isNull() | F.col("tfidf").isNull() | (F.abs(F.col("e") - F.col("tfidf")) > 1e-9)).count() == 0


def test_length_quantiles_within_rank_bounds(spark, sf001):
    got = {r.source: r for r in text.article_length_quantiles(spark, sf001).collect()}
    rows = decoded_articles(spark, sf001, fields=("sourceDomain", "content")).where(F.col("content").isNotNull()).select(
        "sourceDomain", F.size(F.regexp_extract_all("content", F.lit("[^ \\t\\n\\x0B\\f\\r]+"), 0)).alias("n")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.sourceDomain, []).append(r.n)
    assert set(got) == set(groups)
    for src, lengths in groups.items():
        lengths.sort()
        n = len(lengths)
        for q, v in ((0.5, got[src].p50), (0.9, got[src].p90), (0.99, got[src].p99)):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_distinct_url_estimates_within_bounds(spark, sf001):
    got = {(r.day, r.source): r.distinct_urls for r in text.approx_distinct_articles(spark, sf001).collect()}
    exact = {}
    for r in decoded_articles(spark, sf001, fields=("sourceDomain", "url")).where(F.col("url").isNotNull()).select(
            utc_day("timestamp").alias("day"), "sourceDomain", "url").distinct().collect():
        exact[(r.day, r.sourceDomain)] = exact.get((r.day, r.sourceDomain), 0) + 1
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.15 * n


def test_encoded_values_parse_back_to_fields(spark, sf001):
    from inkstream.plans.common import headlines

    enc = {(r.partition, r.offset): (r.key, json.loads(r.value)) for r in articles.encode_headline_messages(spark, sf001).collect()}
    for r in headlines(spark, sf001).collect():
        key, value = enc[(r.partition, r.offset)]
        assert list(value) == ["id", "headline", "url", "content"]
        assert value == {"id": r.id, "headline": r.headline, "url": r.url, "content": r.content}
        assert key == r.id


def _regex_body(page):
    """An independent, regex-based reading of the extraction rules."""
    m = re.search(r"<article\b[^>]*>", page, re.I)
    if not m:
        return "Article body not found.", "no_article"
    rest = page[m.end():]
    end = re.search(r"</article\s*>", rest, re.I)
    rest = rest[:end.start()] if end else rest
    rest = re.sub(r"<!--.*?-->", "", rest, flags=re.S)
    rest = re.sub(r"<(script|style)\b.*?</\1\s*>", "<x>", rest, flags=re.S | re.I)
    pieces = re.split(r"<p\b[^>]*>", rest, flags=re.I)
    if len(pieces) == 1:
        return "", "no_paragraphs"
    paras = []
    for piece in pieces[1:]:
        piece = re.split(r"</p\s*>", piece, flags=re.I)[0]
        nodes = [htmllib.unescape(t).strip() for t in re.split(r"<[^>]*>", piece)]
        paras.append("".join(n for n in nodes if n))
    return " ".join(paras), "ok"


def test_body_extraction_agrees_with_regex_reading(spark, sf001):
    got = feeds.extract_article_body(spark, sf001).collect()
    con = duckdb.connect()
    pages = dict(con.execute(f"SELECT DISTINCT fetch_id, html FROM read_parquet('{os.path.join(sf001, 'fetched_pages.parquet')}') "
                             "WHERE status = 200 AND html IS NOT NULL").fetchall())
    assert len(got) == len(pages)
    for r in got:
        assert (r.body, r.body_status) == _regex_body(pages[r.fetch_id]), r.fetch_id


def test_invalid_utf8_replaced_like_python(spark, sf001, odd):
    import pyarrow.parquet as pq

    from inkstream.operators.messages import message_text

    for folder in (sf001, odd):
        path = os.path.join(folder, "topic_messages.parquet")
        expected = {}
        for r in pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist():
            if r["value"] is not None:
                expected[(r["topic"], r["partition"], r["offset"])] = r["value"].decode("utf-8", errors="replace")
        got = {(r.topic, r.partition, r.offset): r.value_text
               for r in message_text(spark.read.parquet(path)).collect() if r.value_text is not None}
        assert got == expected
