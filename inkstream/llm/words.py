"""Words of whole Arrow text columns as NumPy arrays: where they lie and a 64-bit hash of each.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
SOLID = np.ones(256, bool)
SOLID[list(SPACES)] = False
ALNUM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PAD = 8  # zero bytes after each block, so that eight bytes can be read from any position


class Block(NamedTuple):
    """Some whole texts in one byte array: text ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # the text within the block that each word belongs to


def blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[Block]:
    """The column's texts in blocks of about ``size`` bytes; a longer text is a block of its own."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        piece = np.zeros(bounds[end] - bounds[row] + PAD, np.uint8)
        piece[:-PAD] = data[bounds[row] : bounds[end]]
        yield Block(row, piece, bounds[row : end + 1] - bounds[row])
        row = end


def valid_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a replacement character for each part of a text that is no valid UTF-8."""
    return docs.withColumn("text", F.make_valid_utf8("text"))


def split_words(data: np.ndarray, bounds: np.ndarray, within: np.ndarray = SOLID) -> Words:
    """The runs of bytes that ``within`` is true for; ``ALNUM`` leaves out ASCII punctuation."""
    solid = within[data[:-PAD]]
    edge = np.zeros(len(solid) + 1, bool)
    edge[bounds] = True
    starts, ends = edge[:-1].copy(), edge[1:].copy()
    starts[1:] |= ~solid[:-1]
    ends[:-1] |= ~solid[1:]
    starts = np.flatnonzero(starts & solid)
    return Words(starts, np.flatnonzero(ends & solid) + 1, np.searchsorted(bounds, starts, "right") - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes at a time."""
    lanes = np.ndarray(len(data) - PAD + 1, "<u8", data, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    at, which = starts, None
    while len(left):
        drop = (8 * np.clip(8 - left, 0, 7)).astype(np.uint64)
        lane = (lanes[at] << drop) >> drop
        if which is None:
            out = mix(out ^ lane)
            which = np.flatnonzero(left > 8)
            at, left = at[which] + 8, left[which] - 8
        else:
            out[which] = mix(out[which] ^ lane)
            more = left > 8
            which, at, left = which[more], at[more] + 8, left[more] - 8
    return out


def likeness(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, the least hash of its windows of five words: copies share it, and so do most edited copies.

    Texts of under five words are one window each.
    """
    window, whole = hashes.copy(), np.diff(rows, prepend=-1) > 0
    for k in range(1, 5):
        inside = np.flatnonzero(rows[k:] == rows[:-k])
        window[inside] = mix(window[inside]) + hashes[inside + k]
    whole[inside] = True
    window, rows = mix(window[whole]), rows[whole]
    out, first = np.zeros(n, np.uint64), np.flatnonzero(np.diff(rows, prepend=-1))
    if len(first):
        out[rows[first]] = np.minimum.reduceat(window, first)
    return out.view(np.int64)


def sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each pair of neighbouring bounds; an empty range gives zero."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
