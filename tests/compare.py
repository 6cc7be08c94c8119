"""Row-by-row comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("topic_messages", "feed_requests", "feed_responses", "fetched_pages", "store_docs", "news_sources",
          "lexicon", "watch_topics")
PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "inkstream", "plans")


def equivalent_sql(name: str) -> str:
    with open(os.path.join(PLANS, f"{name}.sql")) as fh:
        return fh.read()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, name: str):
    cols, expected = duckdb_rows(folder, equivalent_sql(name))
    got = spark_df.select(*cols).collect()
    a, b = normalised(got), normalised(expected)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{name}: {len(diffs)} differing rows, first: {diffs[0]}"
