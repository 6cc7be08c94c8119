"""Fixed-size samples that merge across partitions and micro-batches.

A uniform sample of ``k`` rows keeps the ``k`` smallest pseudo-random
priorities (bottom-k). Spark plans ``orderBy(...).limit(k)`` as a top-k per
partition followed by a merge of at most ``k`` rows per partition, so no
partition ever holds more than ``k`` rows of state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.hashing import message_priority, sha256_hex


def with_message_priority(df: DataFrame, seed: int = 42, out: str = "priority") -> DataFrame:
    """Priority of a topic record: SHA-256 of ``seed:topic:partition:offset``."""
    return df.withColumn(out, message_priority(seed, "topic", "partition", "offset"))


def reservoir_sample(df: DataFrame, k: int = 400, priority_col: str = "priority") -> DataFrame:
    """Exactly ``min(k, n)`` rows: those with the smallest priority."""
    return df.orderBy(F.col(priority_col)).limit(k)


MESSAGE_KEY = ("topic", "partition", "offset")


def sample_messages(df: DataFrame, k: int = 400, seed: int = 42) -> DataFrame:
    """Full rows of the bottom-k sample of topic records, with ``priority``.

    The sample is chosen on the key columns alone (a bounded top-k that never
    reads the message values), and the chosen rows are fetched with a join
    against at most ``k`` keys. Only sampled rows reach later, costly steps.
    """
    keys = reservoir_sample(with_message_priority(df.select(*MESSAGE_KEY), seed), k)
    return df.join(keys, list(MESSAGE_KEY))


def recency_slot(seq: str | Column, k: int = 100, seed: int = 42) -> Column:
    """Slot of arrival ``seq`` in a recency reservoir of ``k`` slots.

    The first ``k`` arrivals fill slots 0 to k-1; every later arrival
    overwrites slot ``int(sha256(seed:seq)[:15], 16) mod k``.
    """
    s = F.col(seq) if isinstance(seq, str) else seq
    digest = sha256_hex(F.concat(F.lit(f"{seed}:"), s.cast("string")))
    hashed = F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)"), F.lit(k)).cast("int")
    return F.when(s < k, s.cast("int")).otherwise(hashed)


def recency_reservoir(df: DataFrame, seq_col: str = "seq", k: int = 100, seed: int = 42) -> DataFrame:
    """Last writer per slot: the exponentially biased reservoir of a numbered stream.

    ``max_by`` per slot aggregates partially before the shuffle, so each task
    sends at most ``k`` rows.
    """
    slotted = df.withColumn("slot", recency_slot(seq_col, k, seed))
    others = [c for c in df.columns]
    latest = slotted.groupBy("slot").agg(F.max_by(F.struct(*others), F.col(seq_col)).alias("_row"))
    return latest.select("slot", "_row.*")


def arrival_rank(df: DataFrame, ts_col: str, ties: list[str], out: str = "rank",
                 bucket_micros: int = 1_000_000) -> DataFrame:
    """Dense 0-based rank of rows by (``ts_col``, *``ties``) without a global sort in one task.

    Rows are cut into fixed time buckets: a prefix sum over the bucket counts
    (a table that grows with the time span, not the data) gives each bucket's
    first rank, and rows are numbered inside their bucket in parallel.
    """
    from pyspark.sql import Window

    bucket = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_micros))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(ts_col), *[F.col(c) for c in ties])
    numbered = tagged.withColumn("_i", F.row_number().over(inside))
    return (numbered.join(starts, "_bucket")
                    .withColumn(out, (F.col("_start") + F.col("_i") - 1).cast("bigint"))
                    .drop("_bucket", "_i", "_start"))


def sessions(df: DataFrame, key: str, ts_col: str, gap_seconds: int, block_seconds: int = 3600) -> DataFrame:
    """Sessions per ``key``: runs of rows whose consecutive gaps are under ``gap_seconds``.

    Returns ``key``, ``session_start`` (first timestamp), ``last`` (last
    timestamp) and ``rows``. A single key may hold a large share of all rows,
    so no window spans all of a key's rows: rows are cut into (key, time
    block) groups, the first row of a block looks back to the previous
    block's last timestamp (from a small per-block table), and session
    numbers come from prefix sums over that table.
    """
    from pyspark.sql import Window

    micros = F.unix_micros(F.col(ts_col))
    rows = df.select(F.col(key).alias("k"), F.col(ts_col).alias("ts"),
                     F.floor(micros / F.lit(block_seconds * 1_000_000)).alias("blk"))
    blocks = rows.groupBy("k", "blk").agg(F.max("ts").alias("blk_last"))
    by_block = Window.partitionBy("k").orderBy("blk")
    blocks = blocks.withColumn("prev_last", F.lag("blk_last").over(by_block))
    in_block = Window.partitionBy("k", "blk").orderBy("ts")
    prev = F.coalesce(F.lag("ts").over(in_block), F.col("prev_last"))
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(prev)
    flagged = (rows.join(blocks.select("k", "blk", "prev_last"), ["k", "blk"])
                   .withColumn("new", (prev.isNull() | (gap >= F.lit(gap_seconds * 1_000_000))).cast("int"))
                   .withColumn("n_in", F.sum("new").over(in_block.rowsBetween(Window.unboundedPreceding, 0))))
    per_block = flagged.groupBy("k", "blk").agg(F.sum("new").alias("starts"))
    offsets = per_block.withColumn(
        "before", F.coalesce(F.sum("starts").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = flagged.join(offsets.select("k", "blk", "before"), ["k", "blk"]).withColumn(
        "session", F.col("before") + F.col("n_in"))
    return numbered.groupBy("k", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("last"), F.count("*").alias("rows")).select(
        F.col("k").alias(key), "session_start", "last", "rows")
