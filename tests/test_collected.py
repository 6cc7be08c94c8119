"""Consolidated and republished articles against plain Python over the same sightings."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.plans import collected, feeds, jobs
from inkstream.plans.common import articles, with_publisher

ERRORS = ("Article body not found.", "Failed to retrieve article from ")


def publisher_of(folder):
    sources = pq.read_table(f"{folder}/news_sources.parquet").to_pylist()
    domains = {s["domain"] for s in sources}
    return lambda source: None if source in (None, "N/A") else source if source in domains else min((s["domain"] for s in sources if s["name"] == source), default=source)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_record_for_each_url(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    received = {r["response_id"]: r["received_at"].replace(tzinfo=None) for r in pq.read_table(f"{folder}/feed_responses.parquet", columns=["response_id", "received_at"]).to_pylist()}
    publisher = publisher_of(folder)
    seen = defaultdict(list)
    for r in feeds.union_feeds(spark, folder).collect():
        seen[r.url].append((received[r.response_id], r.title, publisher(r.source), r.published_at, r.content))
    sent = articles(spark, folder, fields=("title", "content", "publishedDate", "url", "sourceDomain"))
    for r in sent.withColumn("at", collected.parse_instant("publishedDate")).collect():
        if r.title is not None and r.url is not None:
            seen[r.url].append((r.timestamp, r.title, publisher(r.sourceDomain), r["at"], r.content))
    bodies = {r.fetch_id: r.body for r in feeds.extract_article_body(spark, folder).collect() if r.body_status == "ok"}
    fetches = defaultdict(list)
    for r in pq.read_table(f"{folder}/fetched_pages.parquet", columns=["url", "fetched_at", "fetch_id"]).to_pylist():
        fetches[r["url"]].append((r["fetched_at"], r["fetch_id"]))
    expected = set()
    for url, rows in seen.items():
        times = [at for at, *_ in rows]
        body = bodies.get(max(fetches[url])[1]) if url in fetches else None
        texts = [(len(c), c) for *_, c in rows if c is not None and c != ERRORS[0] and not c.startswith(ERRORS[1])]
        expected.add((url, max((at, t) for at, t, *_ in rows)[1], max(((at, p) for at, _, p, *_ in rows if p), default=(0, None))[1], min((p for *_, p, _ in rows if p), default=None),
                      body if body is not None else max(texts, default=(0, None))[1], min(times), max(times), len(rows)))
    assert {tuple(r) for r in collected.consolidate_articles(spark, folder).collect()} == expected


def test_publishers_by_domain_name_or_source(spark):
    sources = spark.createDataFrame([("b.test", "Post"), ("a.test", "Post"), ("Post2", "X"), ("c.test", "Post2"), ("d.test", "N/A")], "domain string, name string")
    names = ["Post", "b.test", "Post2", "other", "N/A", None]
    found = with_publisher(spark.createDataFrame([(n,) for n in names], "source string"), sources)
    assert {r.source: r.publisher for r in found.collect()} == {"Post": "a.test", "b.test": "b.test", "Post2": "Post2", "other": "other", "N/A": None, None: None}


def test_missing_articles_are_published_once(spark, sf001, tmp_path):
    arrived = {r.url for r in articles(spark, sf001, fields=("url",)).collect()}
    received = {r["response_id"]: r["received_at"] for r in pq.read_table(f"{sf001}/feed_responses.parquet", columns=["response_id", "received_at"]).to_pylist()}
    latest = {}
    for feed, rows in (("search", feeds.ingest_search_articles(spark, sf001)), ("headlines", feeds.ingest_headline_articles(spark, sf001))):
        for r in rows.collect():
            at = (received[r.response_id], r.response_id, r.position)
            if r.url not in arrived and at > latest.get(r.url, (None, ((received[0] if 0 in received else min(received.values())), -1, -1)))[1]:
                latest[r.url] = ((r.url, feed, r.response_id, r.position, r.article_id, r.source, r.title, r.content), at)
    expected = {row for row, _ in latest.values()}
    assert {tuple(r) for r in collected.republish_missing_articles(spark, sf001).collect()} == expected and expected
    sent = str(tmp_path / "sent")
    first = jobs.republish_missing_job(spark, sf001, sent)
    assert {tuple(r) for r in first.collect()} == expected
    published = [json.loads(r.value) for r in spark.read.parquet(sent).collect()]
    assert {(m["url"], m["articleID"], m["sourceDomain"], m["title"], m["content"]) for m in published} == {(u, i, s, t, c) for u, _, _, _, i, s, t, c in expected}
    assert {tuple(sorted(m)) for m in published} == {("articleID", "content", "description", "publishedDate", "sourceDomain", "title", "url"),
                                                     ("articleID", "content", "sourceDomain", "title", "url")}
    assert jobs.republish_missing_job(spark, sf001, sent).count() == 0


def test_search_articles_go_out_with_the_time_as_received(spark, sf001, tmp_path):
    paths = jobs.ingest_search_job(spark, sf001, str(tmp_path))
    sent = spark.read.parquet(paths["topic"]).select(F.get_json_object("value", "$.publishedDate").alias("t"))
    times = feeds.feed_elements(spark, sf001, "search").where("a.title is not null and a.url is not null").select("a.pubDate")
    assert sorted(map(str, sent.toPandas().t)) == sorted(map(str, times.toPandas().pubDate))
    assert tables.ARTICLE_TOPIC in {r.topic for r in spark.read.parquet(paths["topic"]).select("topic").distinct().collect()}
