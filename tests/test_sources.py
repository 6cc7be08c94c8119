"""Sources: distributed fetching with a made-up transport, collection exports."""

import json
import os
import tempfile


from inkstream.sources import http
from inkstream.sources.collections import read_collection


def fake_transport(url):
    # Made-up responses for the test: no network is used.
    if "fail" in url:
        return None, None, "ValueError: connection refused"
    if "limited" in url:
        return 429, "slow down", None
    return 200, json.dumps({"articles": [{"url": url}]}), None


def test_request_url_encodes_parameters(spark):
    df = spark.createDataFrame([('"chip export"', None, "en")], "q string, category string, language string")
    url = df.select(http.request_url("https://feed.example/v1", ["q", "category", "language"],
                                     {"apiKey": "KEY"}).alias("u")).first().u
    assert url == "https://feed.example/v1?q=%22chip+export%22&language=en&apiKey=KEY"


def test_fetch_keeps_failures_as_values(spark):
    urls = [f"https://feed.example/{x}" for x in ("a", "fail", "limited", "b")]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "request_id long, url string")
    got = {r.request_id: (r.status, r.error is not None) for r in
           http.fetch(df, "url", fake_transport, partitions=2, rate_per_second=1000).collect()}
    assert got == {0: (200, False), 1: (None, True), 2: (429, False), 3: (200, False)}


def test_fetch_pages_fetches_each_url_once(spark):
    df = spark.createDataFrame([("https://news.example/x",), ("https://news.example/x",), (None,)], "url string")
    pages = http.fetch_pages(df, "url", fake_transport, partitions=2).collect()
    assert [p.url for p in pages] == ["https://news.example/x"]


def test_read_collection_export(spark):
    folder = tempfile.mkdtemp(prefix="inkstream-test-coll-")
    # Made-up export lines for the test.
    with open(os.path.join(folder, "scan.json"), "w") as fh:
        fh.write('{"_id": {"$oid": "a1"}, "title": "t"}\n{broken\n')
    rows = {r.doc: (r.oid, r.valid) for r in read_collection(spark, folder).collect()}
    assert rows['{"_id": {"$oid": "a1"}, "title": "t"}'] == ("a1", True)
    assert rows["{broken"] == (None, False)


def test_poll_feed_stores_each_round(spark):
    import time

    out = tempfile.mkdtemp(prefix="inkstream-test-poll-")
    requests = spark.createDataFrame([(c, f"https://feed.example/top?country={c}") for c in ("us", "gb")],
                                     "country string, url string")
    q = http.poll_feed(spark, requests, "url", fake_transport, f"{out}/rounds", f"{out}/cp", interval="1 second",
                       partitions=2)
    try:
        def done_rounds():
            root = f"{out}/rounds"
            if not os.path.isdir(root):
                return 0
            return sum(os.path.exists(os.path.join(root, p, "_SUCCESS")) for p in os.listdir(root))

        deadline = time.time() + 90
        while time.time() < deadline and done_rounds() < 2:
            time.sleep(1)
    finally:
        q.stop()
    rounds = spark.read.parquet(f"{out}/rounds")
    per_round = {r["round"]: r["count"] for r in rounds.groupBy("round").count().collect()}
    assert len(per_round) >= 2 and set(per_round.values()) == {2}


def test_replay_responses_takes_final_attempt(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    requests = spark.createDataFrame([(1, "us"), (2, "gb")], "request_id long, country string")
    responses = spark.createDataFrame(
        [(10, 1, t, 429, None, None), (11, 1, t + dt.timedelta(seconds=5), 200, "{}", None)],
        "response_id long, request_id long, received_at timestamp, status int, body string, error string")
    got = {r.request_id: r.status for r in http.replay_responses(requests, responses).collect()}
    assert got == {1: 200, 2: None}
