"""Queries without equivalent SQL, checked against brute-force Python over the same table."""

import hashlib
import itertools
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from inkstream.plans import text

SPLIT = regex.compile(r"[\s\x1c-\x1f]+")
LETTERS = regex.compile(r"\p{L}+")


def article_records(folder, topic="news_articles"):
    table = pq.read_table(os.path.join(folder, "topic_messages.parquet"),
                          columns=["topic", "partition", "offset", "value"])
    out = []
    for t, p, o, v in zip(*[table.column(c).to_pylist() for c in ("topic", "partition", "offset", "value")]):
        if t != topic:
            continue
        rec = None
        if v is not None:
            try:
                obj = json.loads(v.decode("utf-8"))
                rec = obj if isinstance(obj, dict) else None
            except (UnicodeDecodeError, ValueError):
                rec = None
        out.append(((p, o), rec or {}))
    return out


def _text(rec, key):
    v = rec.get(key)
    return v if isinstance(v, str) else None


def brute_pairs(folder, bands=5, width=2, threshold=0.5):
    items = []
    for key, rec in article_records(folder):
        c = _text(rec, "content")
        if c is None or c == "Article body not found." or c.startswith("Failed to retrieve article from "):
            continue
        words = {w for w in SPLIT.split(c) if w}
        if not words:
            continue
        sig = [min(hashlib.sha256(f"{w}_{i}".encode()).hexdigest() for w in words) for i in range(bands * width)]
        buckets = {(b, ",".join(sig[b * width:(b + 1) * width])) for b in range(bands)}
        items.append((key, words, buckets))
    pairs = {}
    for (k1, w1, b1), (k2, w2, b2) in itertools.combinations(sorted(items), 2):
        if b1 & b2:
            j = len(w1 & w2) / len(w1 | w2)
            if j >= threshold:
                pairs[(k1, k2)] = j
    return pairs


@pytest.fixture(scope="module")
def pairs(sf001):
    return brute_pairs(sf001)


def test_near_duplicate_pairs(spark, sf001, pairs):
    got = {((r.left_partition, r.left_offset), (r.right_partition, r.right_offset)): r.jaccard
           for r in text.near_duplicate_pairs(spark, sf001).collect()}
    assert got.keys() == pairs.keys()
    assert all(math.isclose(got[k], pairs[k]) for k in pairs)


def test_story_clusters(spark, sf001, pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {n for p in pairs for n in p}:
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {(r.partition, r.offset): ((r.cluster_partition, r.cluster_offset), r.cluster_size)
           for r in text.story_clusters(spark, sf001).collect()}
    assert got == expected


def test_match_topics(spark, sf001):
    topics = pq.read_table(os.path.join(sf001, "watch_topics.parquet")).to_pylist()

    def toks(s):
        return LETTERS.findall(s.lower())

    def occurs(seq, phrase):
        p = toks(phrase)
        return bool(p) and any(seq[i:i + len(p)] == p for i in range(len(seq) - len(p) + 1))

    expected = set()
    for key, rec in article_records(sf001):
        seq = toks((_text(rec, "title") or "") + " " + (_text(rec, "content") or ""))
        for t in topics:
            hits = [occurs(seq, x) for x in t["terms"]]
            ok = all(hits) if t["mode"] == "all" else any(hits) if t["mode"] == "any" else hits[0]
            if ok:
                expected.add((key, t["topic"]))
    got = {((r.partition, r.offset), r.topic) for r in text.match_topics(spark, sf001).collect()}
    assert got == expected


def test_nearest_articles_are_exact(spark, sf001):
    vecs = {}
    for r in text.tf_idf(spark, sf001).collect():
        vecs.setdefault((r.partition, r.offset), np.zeros(1024))[r.term_index] = r.tfidf
    keys = [k for k, _ in article_records(sf001)]
    mat = np.array([vecs.get(k, np.zeros(1024)) for k in keys])
    got = {}
    for r in text.nearest_articles(spark, sf001).collect():
        got.setdefault((r.partition, r.offset), []).append((r.rank, (r.neighbour_partition, r.neighbour_offset), r.distance))
    assert len(got) == min(400, len(keys))
    index = {k: i for i, k in enumerate(keys)}
    for q, rows in got.items():
        d = np.sqrt(((mat - mat[index[q]]) ** 2).sum(axis=1))
        d[index[q]] = np.inf
        fifth = np.sort(d)[4]
        assert len(rows) == 5
        for _, n, dist in rows:
            assert math.isclose(dist, d[index[n]], abs_tol=1e-9)
            assert dist <= fifth + 1e-9
