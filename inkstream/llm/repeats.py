"""Removes text that repeats an earlier passage, found from merged Burrows-Wheeler transforms.

1. Every window of ``LENGTH`` bytes is given an anchor: the 32 bytes in it with
   the least hash. Equal windows have equal anchors at equal places. Neighbouring
   windows share an anchor, and together they make a segment.
2. Segments are grouped by anchor. Where whole segments are equal, all but the
   first repeat it. Segments that share an anchor but differ (at the edges of a
   repeated passage, or at an edit) need a closer look.
3. Those are sorted by suffix in shards of bounded size. The shards' transforms
   are merged by refining how their suffixes interleave, one byte of common
   prefix a step, without sorting them again. Suffixes that still share their
   prefix after ``LENGTH`` steps start with equal windows, and all but the
   earliest of them repeat it.

Only anchors and the few unclear segments are shuffled besides the texts, and
one passage in many documents is a single row of each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstream.llm.words import PAD, blocks, mix
from inkstream.session import run_folder

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR + 1  # anchors that a window has to choose from
BASE = 0x9E3779B97F4A7C15 | 3
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
SEGMENT = "anchor long, segment long, doc_id long, start long, n long, copied boolean"


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hashes:
    """Hashes of any span of a byte array, all from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        if not hasattr(Hashes, "up") or len(Hashes.up) <= n:
            Hashes.up = powers(BASE, max(n, 1 << 20))
            Hashes.down = powers(pow(BASE, -1, 1 << 64), max(n, 1 << 20))
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES[data] * Hashes.up[:n], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * Hashes.down[starts] + (ends - starts).astype(np.uint64))


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor hash, segment hash) of every segment of a block."""
    data = data[:-PAD]
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    found = hashes(places, places + ANCHOR)
    least = (found >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)  # ties go to the first
    span = 1
    while span < REACH:  # the least of ``span`` neighbours
        step = min(span, REACH - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    inside = np.flatnonzero(starts + LENGTH <= bounds[text + 1])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.concatenate([[True], (np.diff(inside) > 1) | (np.diff(anchor[inside]) != 0) | (np.diff(text[inside]) != 0)])
    first = inside[new]
    n = np.diff(np.concatenate([np.flatnonzero(new), [len(inside)]]))
    at = anchor[first]
    whole = mix(hashes(first, first + n + LENGTH - 1) + (at - first).astype(np.uint64))
    return text[first], first - bounds[text[first]], n, found[at].view(np.int64), whole.view(np.int64)


def differs(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def repeats_first(doc: np.ndarray, start: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For places in groups that begin where ``new`` is true, whether each is another place than its group's first."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (start != start[first])


def find_segments(docs: DataFrame) -> DataFrame:
    """Every segment of (doc_id, text); ``copied`` if an earlier row of the same block has the same one."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in blocks(batch.column(1), 1 << 18):
                text, start, n, anchor, whole = segments(data, bounds)
                doc = ids[first + text]
                order = np.lexsort((start, doc, whole, anchor))
                copied = np.zeros(len(order), bool)
                copied[order] = repeats_first(doc[order], start[order], differs(whole[order]) | differs(anchor[order]))
                # What is known to be a copy needs no partner any more, so it may go to any task.
                anchor = np.where(copied, mix((doc * 31 + start).astype(np.uint64)).view(np.int64), anchor)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, whole, doc, start, n, copied)], ["anchor", "segment", "doc_id", "start", "n", "copied"])

    return docs.mapInArrow(each, SEGMENT)


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All positions in the order of the suffixes of their strings; ``left`` is how many bytes each suffix has, its end mark included.

    Ranks by 8, 16, 32, ... bytes are refined until they cover the longest string;
    equal suffixes of different strings keep the order of the strings.
    """

    def after(size: int) -> np.ndarray:
        out = np.zeros(len(rank), rank.dtype)
        more = np.flatnonzero(left > size)
        out[more] = rank[more + size]
        return out

    rank = data.astype(np.uint64)
    for size in (1, 2, 4):  # an end mark is 0 and nothing follows it, so zeros can stand for what is missing
        rank = rank << np.uint64(8 * size) | after(size)
    place, size = np.arange(len(rank), dtype=np.uint64), 8
    while True:
        order = np.argsort(rank)
        rank[order] = np.cumsum(differs(rank[order]), dtype=np.uint64)
        if size >= left.max(initial=0):
            return np.argsort(rank * np.uint64(len(rank)) + place)
        rank = rank * np.uint64(len(rank) + 1) + after(size)
        size *= 2


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard, the positions of its sorted suffixes, and how many bytes of its string precede each.

    Bytes are raised by one to make room for the end mark 0 of each string; UTF-8 has no byte 255.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8) + np.uint8(1)
    ends = np.cumsum(sizes)
    data[ends - 1] = 0
    place = np.arange(len(data))
    order = suffix_order(data, np.repeat(ends, sizes) - place)
    depth = (place - np.repeat(ends - sizes, sizes))[order]
    return np.where(depth == 0, np.uint8(0), data[order - 1]), order, depth


def merge(transforms: list[np.ndarray], depths: list[np.ndarray], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of some shards by their first ``steps`` bytes.

    Returns the suffixes whose prefixes of that length repeat, in their common
    order and numbered through all shards, and the group of equal prefixes that
    each is in. In each step the suffixes, in the order found so far, put their
    preceding byte in front: sorting by that byte alone orders them by one byte
    more. Only suffixes with ``steps`` bytes before them (``depths``) begin, and
    one that shares its prefix with no other leaves.
    """
    letters, longer, offset = np.concatenate(transforms), [], 0
    for some in transforms:  # where the suffix that is one byte longer stands in its shard
        at = np.empty(len(some), np.int32)
        at[np.argsort(some, kind="stable")] = np.arange(offset, offset + len(some))
        longer.append(at)
        offset += len(some)
    longer = np.concatenate(longer)
    suffix = np.flatnonzero(np.concatenate(depths) >= steps).astype(np.int32)
    group = np.zeros(len(suffix), np.int32)
    for _ in range(steps):
        letter = letters[suffix]
        order = np.argsort(letter, kind="stable")
        suffix, letter, group = longer[suffix[order]], letter[order], group[order]
        new = differs(letter) | differs(group)
        shared = ~(new & np.append(new[1:], True)[: len(new)])
        suffix, group = suffix[shared], np.cumsum(new, dtype=np.int32)[shared]
    return suffix, group


def repeated_windows(texts: list[bytes], doc: np.ndarray, start: np.ndarray, shard_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, place) of every window in ``texts`` that another one equals and precedes."""
    sizes = np.array([len(text) + 1 for text in texts])
    number = np.cumsum(sizes) // shard_bytes
    shards = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(number)) + 1)
    built = [transform([texts[i] for i in some]) for some in shards]
    suffix, group = merge([letters for letters, _, _ in built], [depth for _, _, depth in built], LENGTH)
    before = np.cumsum([0, *(len(order) for _, order, _ in built)])
    place = np.concatenate([order + begin for begin, (_, order, _) in zip(before, built)])[suffix]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    text = np.searchsorted(begins, place, "right") - 1
    doc, start = doc[text], start[text] + place - begins[text]
    order = np.lexsort((start, doc, group))
    later = repeats_first(doc[order], start[order], differs(group[order]))
    return doc[order][later], start[order][later]


def resolve(unclear: DataFrame, chunk_bytes: int = 1 << 18, shard_bytes: int = 1 << 16) -> DataFrame:
    """(doc_id, start, n) runs of repeated windows among segments (anchor, doc_id, start, bytes) that share an anchor."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            doc, start = repeated_windows([row[3] for row in held], np.array([row[1] for row in held]), np.array([row[2] for row in held]), shard_bytes)
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            new = np.flatnonzero(differs(doc) | differs(start - np.arange(len(start))))
            return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(np.diff(np.append(new, len(doc))))], ["doc_id", "start", "n"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= chunk_bytes and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield flush()

    return (unclear.select("anchor", "doc_id", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(each, "doc_id long, start long, n long"))


def cut(data: bytes, runs: list[dict]) -> tuple[int, int, bytes]:
    """(bytes removed, runs removed, what is left) of a text whose windows in ``runs`` are repeated."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [run["start"] for run in runs], 1)
    np.add.at(change, [run["start"] + run["n"] - 1 + LENGTH for run in runs], -1)
    gone = np.cumsum(change)[:-1] > 0
    return int(gone.sum()), int((gone & np.append(True, ~gone[:-1])).sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    Each byte goes that lies in a ``LENGTH``-byte string which also starts
    earlier: in a document with a smaller doc_id, or before in the same one.
    ``kept`` holds the remaining bytes. A null text is empty. A doc_id must name
    one text; rows repeated whole count as one document and get the same result,
    and rows without a doc_id are left as they are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    named = docs.where("doc_id is not null")
    within = Window.partitionBy("anchor", "segment").orderBy("doc_id", "start")
    around = Window.partitionBy("anchor")
    path = run_folder(docs.sparkSession, "repeats")
    (find_segments(named)
     .withColumn("unclear", F.min("segment").over(around) != F.max("segment").over(around))  # first, as its shuffle serves both
     .withColumn("copied", F.col("copied") | (F.dense_rank().over(within) > 1))
     .where("copied or unclear").select("anchor", "doc_id", "start", "n", "copied").write.parquet(path))
    found = docs.sparkSession.read.parquet(path)

    unclear = (found.where("not copied").join(named, "doc_id")
               .select("anchor", "doc_id", "start", F.substring("text", F.col("start").cast("int") + 1, F.col("n").cast("int") + (LENGTH - 1)).alias("bytes")))
    runs = found.where("copied").select("doc_id", "start", "n").union(resolve(unclear))
    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            removed, spans, kept = zip(*(cut(text, runs) if runs else (0, 0, text) for text, runs in zip(texts, batch.column(2).to_pylist()))) if texts else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = docs.where("doc_id is null").withColumn("runs", F.lit(None).cast("array<struct<start:long,n:long>>"))
    return (named.join(by_doc, "doc_id", "left").select("doc_id", "text", "runs").union(whole)
            .mapInArrow(each, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
