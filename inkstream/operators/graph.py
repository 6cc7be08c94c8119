"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.session import checkpoint_root


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (src, dst): the least id that it is linked to, itself included.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the least one around it (large star), then its smaller ones
    and itself (small star). Distances shrink by a constant factor each round,
    so a chain of any length takes a logarithmic number of rounds. Every round
    is checkpointed, so a lost executor costs that round alone. A null end links
    nothing.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = ends.where("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    loops = ends.where("src = dst").select(F.col("src").alias("id"), F.col("src").alias("component"))
    before, state = None, _state(links)
    while state != before:
        both = links.union(links.select("v", "u"))
        large = (both.join(_least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = _least(large)
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(least).distinct().checkpoint()
        before, state = state, _state(links)
    stars = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return stars.union(centres).union(loops).groupBy("id").agg(F.min("component").alias("component"))
