"""Fetching feeds and article pages over HTTP as a distributed job.

Requests are spread over ``partitions`` tasks; each task fetches its rows
with a blocking transport and paces itself to ``rate_per_second /
partitions``, so the whole job respects the provider's limit. A failed
request becomes a row (status, body, error) instead of failing the task.
Because a retried task repeats its requests, fetched responses should be
stored (``write``) before anything parses them; replays then read the
stored table instead of the network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.session import ship_code

ship_code()

Transport = Callable[[str], tuple]
RESULT_FIELDS = "status int, body string, error string, received_at timestamp"


def request_url(base_url: str, params: Sequence[str], fixed: dict[str, str] | None = None) -> Column:
    """``base_url?p1=v1&p2=v2`` from request columns (null parameters are left out)."""
    parts = [F.when(F.col(p).isNotNull(), F.concat(F.lit(f"{p}="), F.url_encode(F.col(p).cast("string"))))
             for p in params]
    for k, v in (fixed or {}).items():
        parts.append(F.lit(f"{k}={v}"))
    return F.concat(F.lit(base_url + "?"), F.concat_ws("&", *parts))


def http_transport(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """A transport using the standard library: (status, body, error) per URL."""

    def get(url: str):
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace"), None
        except Exception as e:  # a transport failure is a value, not a task failure
            return None, None, f"{type(e).__name__}: {e}"

    return get


def fetch(df: DataFrame, url_col: str, transport: Transport, partitions: int = 8,
          rate_per_second: float | None = None, spread_by: str | Column | None = None) -> DataFrame:
    """Add ``status``, ``body``, ``error`` and ``received_at`` by fetching each row's URL.

    Rows are repartitioned (by ``spread_by`` if given, else by URL hash) so
    each task gets a share of the requests and its share of the rate limit.
    """
    key = F.col(spread_by) if isinstance(spread_by, str) else (spread_by if spread_by is not None else F.xxhash64(url_col))
    spread = df.repartition(partitions, key)
    delay = (partitions / rate_per_second) if rate_per_second else 0.0
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + ", " + RESULT_FIELDS

    def run(batches):
        last = 0.0
        for pdf in batches:
            out = []
            for url in pdf[url_col]:
                if delay:
                    wait = last + delay - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                status, body, error = transport(url) if url is not None else (None, None, "no url")
                out.append((status, body, error, pd.Timestamp.now(tz="UTC")))
            res = pd.DataFrame(out, columns=["status", "body", "error", "received_at"], index=pdf.index)
            res["status"] = res["status"].astype("Int32")
            yield pd.concat([pdf, res], axis=1)

    return spread.mapInPandas(run, schema)


def fetch_pages(articles: DataFrame, url_col: str, transport: Transport, partitions: int = 8,
                rate_per_second: float | None = None) -> DataFrame:
    """Fetch each distinct article page once: ``url``, ``status``, ``html``, ``error``, ``fetched_at``."""
    urls = articles.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    fetched = fetch(urls, "url", transport, partitions, rate_per_second)
    return fetched.select("url", "status", F.col("body").alias("html"), "error",
                          F.col("received_at").alias("fetched_at"))


def replay_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Recorded responses in place of the network: each request's final attempt."""
    from inkstream.operators.feeds import final_attempts

    last = final_attempts(responses)
    return requests.join(last, "request_id", "left").select(
        *requests.columns, F.col("last.status").alias("status"), F.col("last.body").alias("body"),
        F.col("last.error").alias("error"), F.col("last.received_at").alias("received_at"))


def poll_feed(spark, requests: DataFrame, url_col: str, transport: Transport, out: str, checkpoint: str,
              interval: str = "60 seconds", partitions: int = 8, rate_per_second: float | None = None):
    """Re-issue a request set every ``interval`` and store each round's raw responses.

    Spark's rate source is the clock: each micro-batch is one round. The
    request set is fetched in tasks and written under ``round=<batch id>``
    before anything parses it, so a replayed round overwrites its own
    responses and later jobs replay the stored rounds instead of the network.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def round_of_requests(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        fetched = fetch(requests, url_col, transport, partitions, rate_per_second)
        fetched.withColumn("round", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/round={batch_id}")

    return (ticks.writeStream.foreachBatch(round_of_requests).option("checkpointLocation", checkpoint)
                 .trigger(processingTime=interval).start())
