"""Trees of shared beginnings against a plain dictionary of them. All conversations here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from inkstream.llm import shared_prefixes


def plain_nodes(conversations):
    """Rows of ``prefix_nodes`` for {conv_id: ((role, text), ...)}."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    rows = []
    for path, names in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(name) for name in sorted(names) if len(conversations[name]) == len(path))
        rows.append((min(names), len(path), min(members[path[:-1]]) if path else None, len(names), sum(len(p) == len(path) + 1 for p in below),
                     sum(p not in parents for p in below), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_middles_come_first():
    assert list(shared_prefixes.middle_first(7)) == [3, 1, 5, 0, 2, 4, 6]


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_nodes_match_a_dictionary_of_beginnings(spark, shard_turns):
    rng = random.Random(shard_turns)
    said = [("user", "Hi."), ("user", "Hé?"), ("assistant", ""), ("", "Hi."), ("system", "x" * 5000)]
    talks = {name: tuple(rng.choices(said, (8, 4, 4, 1, 1), k=rng.choice([0, 1, 2, 3, 5, 9]))) for name in range(-20, 130)}
    talks |= {name: talks[3] for name in range(200, 330)} | {400: tuple(said * 60), 401: tuple(said * 59)}
    rows = [(name, i or None, role or None, text or None, "clash") for name, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    every = spark.createDataFrame([(name,) for name in talks] * 2, "conv_id long")
    found = shared_prefixes.prefix_nodes(turns, every, shard_turns)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_nodes(talks)


def test_odd_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert shared_prefixes.prefix_nodes(turns, turns).count() == 0
    alone = shared_prefixes.prefix_nodes(turns, spark.range(2).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in alone] == [(0, 0, None, 2, 0, 1, 0, sha256(b"0,1").hexdigest())]
    same = spark.createDataFrame([(1, None, "user", "b"), (1, None, "user", "b"), (1, None, "user", "b")], turns.schema)
    assert shared_prefixes.prefix_nodes(same, same).count() == 4
