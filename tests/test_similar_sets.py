"""The join of near-identical word sets, with common words in every set and buckets larger than a block."""

import json
import random
from datetime import datetime
from pathlib import Path

from inkstream.operators import lsh
from inkstream.plans.text import near_duplicate_sets
from inkstream.session import checkpoint_root
from inkstream.tables import spread
from inkstream.sources.messages import MESSAGE_SCHEMA


def word_sets():
    """Made-up texts of common words and a few rare ones, each third one a changed copy of the text before."""
    draw = random.Random(5)
    sets = []
    for i in range(240):
        size = draw.choice([3, 30, 60, 700])
        if i % 3 == 2:
            words = [*sets[-1][draw.randint(0, len(sets[-1]) // 2):], f"new{i}"]
        else:
            words = [f"common{n}" for n in draw.sample(range(60), min(size, 60) // 2)] + [f"rare{draw.randrange(20_000)}" for _ in range(size // 2)]
        sets.append(sorted(set(words)))
    return sets


def test_pairs_equal_brute_force_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(lsh, "BLOCK", 50)  # the only bucket has five blocks
    sets = word_sets()
    rows = spark.createDataFrame([(f"{i:03}", words, ["all"]) for i, words in enumerate(sets)], "set_id string, words array<string>, bands array<string>")
    found = {(r.s1, r.s2): r.jaccard for r in lsh.similar_set_pairs(rows).collect()}
    expected = {}
    for i, a in enumerate(sets):
        for j in range(i + 1, len(sets)):
            shared = len(set(a) & set(sets[j]))
            if 2 * shared >= len(a) + len(sets[j]) - shared:
                expected[f"{i:03}", f"{j:03}"] = shared / (len(a) + len(sets[j]) - shared)
    assert len(expected) > 30 and found == expected


def test_sketches_grow_with_their_sets(spark):
    sizes = [1, 64, 65, 3000]
    rows = spark.createDataFrame([(n, [f"w{i}" for i in range(n)]) for n in sizes], "n int, words array<string>")
    bits = {r.n: r.bits for r in rows.select("n", lsh.parity_bits("words").alias("bits")).collect()}
    assert [64 * len(bits[n]) for n in sizes] == [512, 512, 1024, 32_768]
    assert sum((b & (2**64 - 1)).bit_count() for b in bits[3000]) > 2500


def test_links_are_found_once_however_often_they_are_read(spark, tmp_path, capsys):
    words = [f"word{n}" for n in range(40)]
    texts = [" ".join(words), " ".join(words[1:]), "another text"]  # made up for this test
    rows = [(None, json.dumps({"content": text}).encode(), "news_articles", 0, n, datetime(2026, 3, 2), 0) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    _, edges = near_duplicate_sets(spark, str(tmp_path))
    edges.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert [r.jaccard for r in edges.collect()] == [39 / 40]


def test_sets_that_share_a_number_are_still_told_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(f"{i:03}", words, ["all"]) for i, words in enumerate(word_sets())], "set_id string, words array<string>, bands array<string>")
    expected = set(lsh.similar_set_pairs(rows).collect())
    monkeypatch.setattr(lsh, "SLOTS", 3)
    assert expected and set(lsh.similar_set_pairs(rows).collect()) == expected


def test_texts_without_a_near_copy_are_not_stored_again(spark, tmp_path):
    rows = [(None, json.dumps({"content": " ".join(f"word{n}of{i}" for i in range(2000))}).encode(), "news_articles", 0, n, datetime(2026, 3, 2), 0) for n in range(40)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/topic_messages.parquet")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {path for path in root.rglob("part-*")}
    members, edges = near_duplicate_sets(spark, str(tmp_path))
    stored = sum(path.stat().st_size for path in root.rglob("part-*") if path not in before)
    assert members.count() == 40 and edges.isEmpty()
    assert 0 < stored < sum(len(row[1]) for row in rows) / 4


def test_a_scan_that_keeps_half_of_the_cores_busy_is_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    half = spark.range(0, 100, 1, max(1, -(-cores // 2)))
    assert spread(half) is half
