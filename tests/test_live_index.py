"""The live news index against the articles of both feeds, and over batches, late pages and stops."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.plans import feeds, live_index


def test_late_pages_repeats_and_stops(spark, data_root, tmp_path):
    # Made-up feed responses and pages, one file per step.
    folder, at, index, sends, broken = str(tmp_path), dt.datetime(2026, 3, 1), {}, [], [True]
    tables.read_table(spark, f"{data_root}/odd", tables.LEXICON).write.parquet(f"{folder}/lexicon.parquet")

    def add(table, schema, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")

    def respond(number, feed, *articles, status=200):
        add("feed_requests", "request_id bigint, feed string", (number, feed))
        add("feed_responses", "response_id bigint, request_id bigint, status int, error string, body string, received_at timestamp",
            (number, number, status, None, json.dumps({"articles": articles}), at + dt.timedelta(hours=number)))

    def fetch(number, url, text):
        add("fetched_pages", "fetch_id bigint, url string, status int, html string, error string, fetched_at timestamp",
            (number, url, 200, f"<html><body><article><p>{text}</p></article></body></html>", None, at + dt.timedelta(hours=number)))

    def send(docs):
        if broken:
            raise RuntimeError("the index went away")
        sends.append(sorted(r.title for r in docs.collect()))
        index.update({r.title: r.content for r in docs.collect()})

    def run():
        sends.clear()
        live_index.live_index_job(spark, folder, f"{folder}/run", send, trigger_seconds=None)
        return sorted(title for some in sends for title in some)

    story = {"title": "late page", "url": "http://a.example/1", "source": {"name": "A"}}
    found = {"articleId": "x", "title": "search", "url": "http://b.example/1", "content": "one  text"}
    respond(1, "headlines", story)
    respond(2, "search", found, {**found, "articleId": None}, {**found, "title": None})
    respond(3, "search", status=500)
    fetch(1, "http://c.example/other", "nobody links here")
    with pytest.raises(Exception, match="the index went away"):
        run()
    broken.clear()
    assert run() == ["late page", "search"] and index == {"late page": "No Content", "search": "one text"}
    fetch(2, story["url"], "the body")
    respond(4, "search", found)
    assert run() == ["late page"] and index["late page"] == "the body"
    assert run() == []
    respond(5, "search", {**found, "content": "another text"})
    assert run() == ["search"] and index["search"] == "another text"
    assert spark.read.parquet(f"{folder}/run/quarantine").count() == 2
    assert [r.reason for r in spark.read.parquet(f"{folder}/run/failures").collect()] == ["http_500"]
    assert live_index.indexed_documents(spark, f"{folder}/run").where(F.col("articleID") == "x").count() == 1
