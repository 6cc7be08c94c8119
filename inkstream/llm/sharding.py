"""Consistent-hash sharding with bounded loads.

Every shard owns many points (virtual nodes) on a hash ring. A row belongs to
the first point clockwise of its key's hash. A shard takes rows only up to its
capacity; the rows that find it full go on clockwise to the next point whose
shard has room. Adding a shard therefore moves few rows, and no shard can hold
more than its capacity.

Only the number of rows on each arc between two points decides where they
overflow to, so the walk round the ring runs over ``shards * points`` counters,
whatever the size of the data. Rows then find their shard from their rank
within their arc.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order; positions are 63-bit."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big") >> 1, shard)
        for shard in range(shards) for point in range(points))


def capacities(total: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may hold. Without slack they add up to ``total`` and differ by one at most."""
    if slack:
        return [math.ceil(total * (1 + slack) / shards)] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def overflow(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, end rank, shard, first slot).

    ``counts`` holds the rows of each arc of the ring and ``owners`` the shard
    at its end. Rows that find a full shard are carried to the next arc; after
    two walks round the ring all have a place, as the room suffices for all.
    """
    room, used = list(room), [0] * len(room)
    placed, carried = [], []  # carried: (arc, first rank, end rank) still looking for a shard
    for step in range(2 * len(counts)):
        arc = step % len(counts)
        if step < len(counts) and counts[arc]:
            carried.append((arc, 0, counts[arc]))
        shard = owners[arc]
        while carried and room[shard]:
            origin, rank, end = carried.pop()
            taken = min(end - rank, room[shard])
            placed.append((origin, rank, rank + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
            if rank + taken < end:
                carried.append((origin, rank + taken, end))
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = 64, slack: float = 0.0,
                  part_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``home_shard``, ``shard`` and ``slot`` added.

    ``home_shard`` is the shard that plain consistent hashing of the column
    ``key`` names; ``shard`` is where the row lies within the bounded loads, and
    ``slot`` counts the shard's rows from 0 without gaps. With ``slack`` 0 the
    shards' row counts are at most one apart; a larger slack moves fewer rows
    when the number of shards changes. Rows with equal or null keys share a
    home and overflow from there like any others; an empty table gives an empty
    result. Existing columns of the three names are replaced. Rows of a busy
    arc are ranked in parts of about ``part_rows``.
    """
    spark = rows.sparkSession
    nodes = ring(shards, points)
    ends = np.array([position for position, _ in nodes])
    owners = [shard for _, shard in nodes] + [nodes[0][1]]  # the last arc runs on to the first point

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, place.to_numpy()).astype(np.int32))

    names = [name for name in rows.columns if name not in ("home_shard", "shard", "slot")]
    keyed = rows.select(F.struct(*names).alias("_row"), F.xxhash64(*names).alias("_tie"), arc_of(F.shiftrightunsigned(F.xxhash64(key), 1)).alias("_arc"))
    counts = [0] * len(owners)
    for arc, n in keyed.groupBy("_arc").count().collect():  # a counter for each arc, whatever the number of rows
        counts[arc] = n
    parts = F.element_at(F.lit([1 + n // part_rows for n in counts]), F.col("_arc") + 1)
    keyed = keyed.withColumn("_part", F.pmod("_tie", parts))

    before = Window.partitionBy("_arc").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_arc", "_part").count().select("_arc", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("_arc", "_part").orderBy("_tie")) - 1)
    ranked = ranked.join(offsets, ["_arc", "_part"]).withColumn("_rank", F.col("_n") + F.col("_before"))

    pieces = overflow(counts, owners, capacities(sum(counts), shards, slack))
    pieces = spark.createDataFrame(pieces, "_arc int, _from long, _end long, shard int, _slot long")  # two for each arc and shard at most
    by_arc = pieces.groupBy("_arc").agg(F.collect_list(F.struct("_from", "_end", "shard", "_slot")).alias("_pieces"))
    own = F.filter("_pieces", lambda p: (p["_from"] <= F.col("_rank")) & (F.col("_rank") < p["_end"]))[0]
    home = F.element_at(F.lit(owners), F.col("_arc") + 1)
    return (ranked.join(F.broadcast(by_arc), "_arc").withColumn("_own", own)
            .select("_row.*", home.alias("home_shard"), F.col("_own.shard").alias("shard"), (F.col("_own._slot") + F.col("_rank") - F.col("_own._from")).alias("slot")))
