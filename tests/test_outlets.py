"""Reprints, aggregators and the ranking of outlets against plain Python and dense linear algebra."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from inkstream.plans import outlets, text
from inkstream.plans.common import articles
from tests.test_collected import publisher_of


def plain_reprints(spark, folder):
    """{(publisher, url): (start, origin or None)} from the pairs of near-duplicate messages."""
    publisher = publisher_of(folder)
    records, starts = {}, {}
    for r in articles(spark, folder, fields=("sourceDomain", "url")).collect():
        if publisher(r.sourceDomain) is not None and r.url is not None:
            at, article = (r.timestamp, r.partition, r.offset), (publisher(r.sourceDomain), r.url)
            records[r.partition, r.offset] = (at, article)
            starts[article] = min(starts.get(article, at), at)
    before = defaultdict(list)
    for r in text.near_duplicate_pairs(spark, folder).collect():
        ends = [records.get(end) for end in ((r.left_partition, r.left_offset), (r.right_partition, r.right_offset))]
        if None not in ends:
            for (_, article), (at, other) in (ends, ends[::-1]):
                if other[0] != article[0] and at < starts[article]:
                    before[article].append((at, other[0]))
    return {article: (start, min(before[article])[1] if article in before else None) for article, start in starts.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reprints_and_weekly_shares(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = plain_reprints(spark, folder)
    assert any(origin for _, origin in expected.values())
    assert {(r.publisher, r.url): (tuple(r["at"]), r.origin) for r in outlets.reprinted_articles(spark, folder).collect()} == expected
    weeks = defaultdict(list)
    for (publisher, _), ((at, *_), origin) in expected.items():
        weeks[publisher, at.date() - dt.timedelta(days=at.weekday())].append(origin is not None)
    found = {(r.publisher, r.week): (r.articles, r.reprints, r.reprint_share) for r in outlets.source_trust_drift(spark, folder).collect()}
    assert found == {key: (len(some), sum(some), sum(some) / len(some)) for key, some in weeks.items()}
    ranked = {r.publisher: (r.influence, r.originated) for r in outlets.outlet_influence(spark, folder).collect()}
    links = defaultdict(int)
    for (publisher, _), (_, origin) in expected.items():
        links[publisher, origin] += origin is not None
    exact = dense_influence(links)
    assert ranked.keys() == exact.keys()
    assert all(abs(ranked[p][0] / exact[p] - 1) < 5e-4 and ranked[p][1] == sum(n for (_, q), n in links.items() if q == p) for p in exact)


def dense_influence(links):
    nodes = sorted({p for pair in links for p in pair if p is not None})
    place, n = {p: i for i, p in enumerate(nodes)}, len(nodes)
    move = np.zeros((n, n))
    for (q, p), weight in links.items():
        if p is not None:
            move[place[p], place[q]] += weight
    total = move.sum(axis=0)
    move = np.where(total > 0, move / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def graphs():
    rng = random.Random(2)
    yield "chain", {(i, i + 1): 1 for i in range(30)}
    yield "two apart", {(0, 1): 1, (1, 0): 2, (2, 3): 5, (4, None): 0}
    yield "star", {(i, 0): 3 for i in range(1, 40)} | {(0, 1): 1}
    yield "mixed", {(rng.randrange(25), rng.randrange(25)): rng.randint(1, 9) for _ in range(90)}
    yield "no links", {(i, None): 0 for i in range(3)}


@pytest.mark.parametrize("name,links", list(graphs()))
def test_influence_matches_the_dense_solution(spark, name, links):
    rows = spark.createDataFrame([(q, p, w) for (q, p), w in links.items()], "src int, dst int, weight long")
    found = {r.node: r.influence for r in outlets.influence(rows).collect()}
    exact = dense_influence(links)
    assert found.keys() == exact.keys() and all(abs(found[p] / exact[p] - 1) < 2e-4 for p in exact)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_no_outlets_no_influence(spark):
    assert outlets.influence(spark.createDataFrame([], "src int, dst int, weight long")).count() == 0
