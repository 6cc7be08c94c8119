"""The tree of shared beginnings of conversations, and what caching them would save.

Conversations are sequences of turn codes, sorted and cut into range shards.
Each shard holds its sequences in a ternary search tree: a node has one turn,
links to its siblings with lower and higher turns, and one to the turns that
follow it. The middle sequence goes in first, then the middles of both halves,
and so on, which keeps siblings balanced. Counts are summed from the last node
made back to the first. Only beginnings of a shard's first and last sequence can
go on in a neighbour; these few nodes are merged across shards afterwards.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.llm.digests import joined_pieces, ordered_digests
from inkstream.session import run_folder

CODE = 16  # bytes of a turn's code
NO_ONE = sha256(b"").hexdigest()


class Sequence(NamedTuple):
    path: bytes  # the codes of its turns
    sizes: list[int]  # bytes of each turn's text
    conv_id: int  # the least conversation with these turns
    members: int
    ends: str  # digest of all of them


class Tree:
    """A ternary search tree; node 0 is the root, before any turn."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.next, self.parent, self.depth, self.size = [-1], [0], [0], [0], [0], [0], [0]

    def add(self, parent: int, turn: int, size: int) -> int:
        for column, value in zip((self.turn, self.lower, self.higher, self.next, self.parent, self.depth, self.size), (turn, 0, 0, 0, parent, self.depth[parent] + 1, size)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of the last turn."""
        at = 0
        for turn, size in zip(turns, sizes):
            links, link = self.next, at
            while (node := links[link]) and self.turn[node] != turn:
                links, link = (self.lower if turn < self.turn[node] else self.higher), node
            if not node:
                node = links[link] = self.add(at, turn, size)
            at = node
        return at


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle, then the middles of both halves, and so on."""
    waiting = deque([(0, n)])
    while waiting:
        low, high = waiting.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def beginnings(path: bytes) -> list[bytes]:
    """A key for each beginning of a sequence, the empty one included."""
    digest, keys = sha256(), [sha256().digest()[:CODE]]
    for i in range(0, len(path), CODE):
        digest.update(path[i : i + CODE])
        keys.append(digest.copy().digest()[:CODE])
    return keys


NODE = {"first": pa.binary(), "key": pa.binary(), "parent_key": pa.binary(), "parent_conv_id": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
        "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "size": pa.int64(), "ends_sha256": pa.string()}
NODE_FIELDS = ("first binary, key binary, parent_key binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
               "size long, ends_sha256 string")


def shard_nodes(sequences: list[Sequence]) -> pa.RecordBatch:
    """The nodes of sorted, distinct sequences.

    Those that a neighbouring shard may share have a ``key``; their children,
    leaves and savings leave out what lies under other such nodes.
    """
    codes = sorted({s.path[i : i + CODE] for s in sequences for i in range(0, len(s.path), CODE)})
    number = {code: n for n, code in enumerate(codes)}
    turns = [[number[s.path[i : i + CODE]] for i in range(0, len(s.path), CODE)] for s in sequences]
    tree, ends = Tree(), {}
    for i in middle_first(len(sequences)):
        ends[tree.insert(turns[i], sequences[i].sizes)] = sequences[i]
    n = len(tree.turn)
    keys, firsts = [None] * n, [None] * n
    for outer in (0, -1):
        at = tree.insert(turns[outer], sequences[outer].sizes)
        for key in reversed(beginnings(sequences[outer].path)):
            keys[at], firsts[at] = key, sequences[outer].path[:CODE] if at else None
            at = tree.parent[at]
    least, members, children, leaves, saved = [None] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for node, found in ends.items():
        least[node], members[node] = found.conv_id, found.members
    for node in range(n - 1, -1, -1):  # a node was made before those below it
        if not keys[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.size[node]
        if node:
            above = tree.parent[node]
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            if not keys[node]:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
    above = tree.parent
    columns = {"first": firsts, "key": keys, "parent_key": [keys[above[i]] if i else None for i in range(n)], "parent_conv_id": [None if keys[above[i]] else least[above[i]] for i in range(n)],
               "conv_id": least, "depth": tree.depth, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "size": tree.size,
               "ends_sha256": [ends[i].ends if i in ends else None for i in range(n)]}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in NODE.items()], list(NODE))


def turn_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes) of every conversation, in order of turn, nulls first, then of the turns' codes."""
    role, text = (F.coalesce(F.make_valid_utf8(name), F.lit("")) for name in ("role", "text"))
    code = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * CODE)
    coded = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", code.alias("code"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    listed = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
    every = conversations.select("conv_id").distinct().join(listed, "conv_id", "left")
    return every.select("conv_id", F.unhex(F.coalesce(F.array_join("ts.code", ""), F.lit(""))).alias("path"), F.coalesce("ts.size", F.array().cast("array<long>")).alias("sizes"))


def _below(nodes: pd.DataFrame) -> pd.DataFrame:
    """Shared nodes that begin with one turn, with the sums of the shared nodes below them."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    where = {key: i for i, key in enumerate(nodes["key"])}
    children, leaves, saved = (nodes[name].tolist() for name in ("n_children", "n_leaves", "saved_tokens"))
    for i, (parent, members, size) in enumerate(zip(nodes["parent_key"], nodes["n_convs"], nodes["size"])):
        leaves[i] = leaves[i] or 1
        saved[i] += (members - 1) * size
        above = where.get(parent)
        if above is not None:
            children[above] += 1
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)


def prefix_nodes(turns: DataFrame, conversations: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id (a long), turn, role and text; ``conversations`` lists
    every conv_id, also those without turns. Null roles and texts count as
    empty, bytes that are no valid UTF-8 as replacement characters.

    - conv_id, depth: the least conversation that begins so, and the number of turns
    - parent_conv_id: the conv_id of the beginning that is one turn shorter
    - n_convs, n_children, n_leaves: conversations that begin so, next turns, and beginnings from here on that nothing follows
    - saved_tokens: bytes of text that need not be read again if each beginning from here on is read once
    - ends_sha256: digest of the comma-joined conversations that end here

    A task holds ``shard_turns`` turns, or one longer conversation, at a time.
    Merging takes two sequences of nodes per shard.
    """
    spark = turns.sparkSession
    path = run_folder(spark, "prefixes")
    turn_sequences(turns, conversations).write.parquet(f"{path}/sequences")
    sequences = spark.read.parquet(f"{path}/sequences").withColumn("key", F.unhex(F.sha2("path", 256)))
    members = sequences.select("key", "conv_id", F.col("conv_id").cast("string").alias("line"))
    ends = ordered_digests(joined_pieces(members, "key", "conv_id", "line", ","), "key", "conv_id", "line", ",")
    distinct = sequences.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("members"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(Sequence(*row))
                count += len(held[-1].sizes)
                if count >= shard_turns:
                    yield shard_nodes(held)
                    held, count = [], 0
        if held:
            yield shard_nodes(held)

    dealt = distinct.join(ends, "key").select("path", "sizes", "conv_id", "members", "sha256").repartitionByRange("path").sortWithinPartitions("path")
    dealt.mapInArrow(each, NODE_FIELDS).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least = F.min("conv_id").alias("conv_id")
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.first("first").alias("first"), F.first("parent_key").alias("parent_key"), F.lit(None).cast("long").alias("parent_conv_id"), least, F.first("depth").alias("depth"), *sums,
        F.first("size").alias("size"), F.max("ends_sha256").alias("ends_sha256")).select(*NODE)
    merged = shared.where("depth > 0").groupBy("first").applyInPandas(lambda group: _below(group), NODE_FIELDS)
    merged.write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    top = shared.where("depth = 0")
    under = merged.where("depth = 1")
    root = top.withColumns({name: F.col(name) + F.coalesce(under.select(total).scalar(), F.lit(0)) for name, total in (
        ("n_children", F.count("*")), ("n_leaves", F.sum("n_leaves")), ("saved_tokens", F.sum("saved_tokens")))}).withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    outer = merged.union(root)
    inner = nodes.where("key is null")
    names = outer.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    children = inner.where("parent_key is not null").union(outer).join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("above")).select(*NODE)
    found = inner.where("parent_key is null").union(children)
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ONE)).alias("ends_sha256"))
