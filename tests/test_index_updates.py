"""Updates of the news index: what each scan changes, replayed, after stops, and with scans that come later."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from inkstream.plans import index_updates

FIELDS = ["articleID", *index_updates.FIELDS]


def test_nothing_is_lost_or_repeated_over_stops(spark, tmp_path):
    # Made-up exports of a collection, one file per scan.
    def scan(number, *docs):
        rows = [("scored_news", number, dt.datetime(2026, 3, number), doc if isinstance(doc, str) else json.dumps(doc)) for doc in docs]
        spark.createDataFrame(rows, "collection string, scan_id bigint, scanned_at timestamp, doc string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/store_docs.parquet")

    index, broken = {}, [True]

    def send(docs):
        rows = docs.collect()
        for n, row in enumerate(rows):
            if broken and n == 1:
                raise RuntimeError("the index went away")
            index[row.articleID] = (row.title, row.sentiment)

    def run(trigger_seconds=None):
        return index_updates.deliver_updates_job(index_updates.scan_stream(spark, str(tmp_path)), f"{tmp_path}/run", send, trigger_seconds)

    scan(1, {"articleID": "a", "title": "x  y", "sentiment": 0.5}, {"articleID": "b", "title": None}, {"title": "no id"}, "{broken")
    with pytest.raises(Exception, match="the index went away"):
        run()
    broken.clear()
    run()
    assert index == {"a": ("x y", 0.5), "b": (None, None)}
    scan(2, {"articleID": "a", "title": "x y", "sentiment": {"$numberDouble": "0.5"}})
    scan(3, {"articleID": "b", "title": ""}, {"articleID": "c", "title": "new"})
    index.clear()
    run()
    assert index == {"b": ("", None), "c": ("new", None)}
    updates = spark.read.parquet(f"{tmp_path}/run/updates")
    assert sorted((r.scan_id, r.articleID) for r in updates.collect()) == [(1, "a"), (1, "b"), (3, "b"), (3, "c")]
    assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/run/quarantine").collect()) == ["missing_articleID", "unparseable"]
    query = run(trigger_seconds=1)
    try:
        scan(4, {"articleID": "d", "title": "live"})
        query.processAllAvailable()
        assert index["d"] == ("live", None) and query.isActive
    finally:
        query.stop()
    assert updates.where(F.col("digest").isNull()).count() == 0
