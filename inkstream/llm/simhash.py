"""Near duplicates by SimHash fingerprints, linked through a byte-position index.

Fingerprints that differ in at most ``d`` of 64 bits share at least ``8 - d``
of their eight bytes. The index lists each distinct fingerprint under a few sets
of byte positions with the bytes found there, chosen so that two fingerprints
with that many matches meet in a list. For each pair that meets, the shared
bytes are tallied over all eight positions. Pairs that reach the guaranteed
number of matches are checked bit by bit. A list returns a chain through each
linked group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.llm.words import LOWER
from inkstream.operators.graph import connected_components
from inkstream.session import checkpoint_root

SEED = 42
LOWER_TABLE = bytes(LOWER)
# Fourteen sets of four byte positions. Every choice of five positions holds exactly one of them.
FOURS = [places for places in combinations(range(8), 4) if reduce(xor, places) == 0]


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a text's word shingles, lower-cased in A-Z; 0 for a text without words."""
    words = text.translate(LOWER_TABLE).split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *ends]
    hashes = [digest(line[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :])] or [digest(line, SEED)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is the long with the same 64 bits."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(x.as_py() or b"", width) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def alike(one: np.uint64, others: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``others`` differ from ``one`` in at most ``bits`` bits; only those that share enough bytes are compared by bit."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - bits
    near[near] = np.bitwise_count(differing[near]) <= bits
    return near


def chains(members: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect the same members of one list as all pairs within ``bits`` would."""
    links = []
    while len(members) > 1:
        root, frontier, members = int(members.view(np.int64)[0]), members[:1], members[1:]
        while len(frontier) and len(members):
            near = np.zeros(len(members), bool)
            for one in frontier:
                near |= alike(one, members, bits)
            frontier, members = members[near], members[~near]
            links += [(x, root) for x in frontier.view(np.int64).tolist()]
    return links


def linked_fingerprints(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """(src, dst) links between the values of the long column ``fingerprint``, at most ``bits`` apart through the chain."""
    masks = [sum(0xFF << 8 * p for p in places) for places in (FOURS if bits <= 3 else combinations(range(8), 8 - bits))]
    keys = [F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))) for n, mask in enumerate(masks)]
    index = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).repartition("key").sortWithinPartitions("key")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(ends: np.ndarray) -> pa.RecordBatch:
            starts = np.concatenate([[0], ends[:-1]])
            found = [x for a, b in zip(starts, ends) if b - a > 1 for x in chains(values[a:b], bits)] if len(ends) else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["src", "dst"])

        for batch in batches:  # the last list of a batch may go on in the next one
            keys = np.concatenate([keys, batch.column(1).to_numpy()])
            values = np.concatenate([values, batch.column(0).to_numpy().view(np.uint64)])
            ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if len(ends):
                yield links(ends)
                keys, values = keys[ends[-1] :], values[ends[-1] :]
        yield links(np.array([len(keys)]))

    return index.mapInArrow(each, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the least doc_id that links lead to. Null and wordless
    texts have fingerprint 0 and are linked like any other; rows without a
    doc_id take part but name no component. Copies are one entry of the index.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, width).checkpoint()
    owners = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("owner")).checkpoint()
    links = linked_fingerprints(owners.select("fingerprint"), bits).checkpoint()
    parts = connected_components(links).withColumnRenamed("id", "fingerprint")
    named = owners.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("owner").alias("component_id"))
    return marked.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: each group keeps its least doc_id. Rows without a doc_id stay."""
    copies = near_duplicates(docs, width, bits).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
