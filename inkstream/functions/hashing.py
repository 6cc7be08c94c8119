"""Hash expressions: SHA-256 hex digests, sampling priorities, derived ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkstream.functions.text import col_of


def sha256_hex(value: str | Column) -> Column:
    """Lower-case hex SHA-256 of text (as UTF-8) or bytes."""
    return F.sha2(col_of(value), 256)


def message_priority(seed: int, *parts: str | Column) -> Column:
    """Sampling priority: SHA-256 of ``seed:part1:part2:...`` in decimal text.

    Keeping the rows with the k smallest priorities is a uniform sample of
    fixed size that does not depend on partitioning or arrival order.
    """
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces.append(col_of(p).cast("string"))
    return sha256_hex(F.concat_ws(":", *pieces))


def url_key(url: str | Column) -> Column:
    """Replay-safe 32-hex-digit article id: the first half of SHA-256 of the URL."""
    return F.substring(sha256_hex(url), 1, 32)
