"""Rising words, themes, briefings and sentiment words against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from inkstream.plans import text, trends
from inkstream.plans import articles as article_plans
from inkstream.plans.common import articles
from tests.test_collected import publisher_of

LETTERS = regex.compile(r"\p{L}+")
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def near(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def assert_rows(found, expected, keys):
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in found}
    assert found.keys() == expected.keys()
    assert not [(k, found[k], expected[k]) for k in expected if not all(map(near, found[k], expected[k]))]


@SCALES
def test_emerging_terms(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    days = defaultdict(set)
    for r in articles(spark, folder, fields=("content",)).collect():
        if r.content is not None:
            days[r.timestamp.date()].add(r.content)
    counts = {day: Counter(t for some in texts for t in set(LETTERS.findall(some.lower()))) for day, texts in days.items()}
    expected = {}
    for day, texts in days.items():
        before = [day - dt.timedelta(days=i) for i in range(1, 8)]
        n, n0, rising = len(texts), sum(len(days[b]) for b in before if b in days), []
        for term, c in counts[day].items():
            c0 = sum(counts[b][term] for b in before if b in counts)
            if n0 and c * n0 > c0 * n:
                rate = (c + c0) / (n + n0)
                rising.append((-2 * (c * math.log(c / (n * rate)) + (c0 * math.log(c0 / (n0 * rate)) if c0 else 0)), term, c, c0))
        rising.sort(key=lambda r: (round(r[0], 9), r[1]))
        expected |= {(day, rank): (term, -score, c, c0) for rank, (score, term, c, c0) in enumerate(rising[:20], 1)}
    assert_rows(trends.emerging_terms(spark, folder).collect(), expected, 2)


@SCALES
def test_learned_sentiment_words(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    polarity = {(r.partition, r.offset): r.polarity for r in article_plans.score_sentiment(spark, folder).collect()}
    texts = {r.content: polarity[r.partition, r.offset] for r in articles(spark, folder, fields=("content",)).collect() if polarity[r.partition, r.offset]}
    known = {r["word"] for r in pq.read_table(f"{folder}/lexicon.parquet").to_pylist()}
    found = defaultdict(list)
    for content, value in texts.items():
        for word in set(LETTERS.findall(regex.sub("(?i)n't", " not", content).lower())) - known:
            found[word].append(value)
    good, bad = sum(v > 0 for v in texts.values()), sum(v < 0 for v in texts.values())
    expected = {}
    for word, values in found.items():
        p, n = sum(v > 0 for v in values), sum(v < 0 for v in values)
        a, b, c, d = p + 0.5, good - p + 0.5, n + 0.5, bad - n + 0.5
        expected[word,] = (p, n, math.fsum(values) / len(values), (math.log(a / b) - math.log(c / d)) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    assert_rows(trends.learn_sentiment_words(spark, folder).collect(), expected, 1)


@SCALES
def test_daily_digest(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    publisher = publisher_of(folder)
    polarity = {(r.partition, r.offset): r.polarity for r in article_plans.score_sentiment(spark, folder).collect()}
    clusters = {(r.partition, r.offset): (r.cluster_partition, r.cluster_offset) for r in text.story_clusters(spark, folder).collect()}
    records = {(r.partition, r.offset): r for r in articles(spark, folder, fields=("title", "url", "sourceDomain")).collect()}
    stories = defaultdict(list)
    for r in text.match_topics(spark, folder).collect():
        at = (r.partition, r.offset)
        stories[records[at].timestamp.date(), r.topic, clusters.get(at, at)].append(at)
    days = defaultdict(list)
    for (day, topic, story), members in stories.items():
        rows = [records[at] for at in members]
        tones = [polarity[at] for at in members if polarity[at] is not None]
        first = min(rows, key=lambda r: (r.timestamp, r.partition, r.offset))
        outlets = {publisher(r.sourceDomain) for r in rows} - {None}
        days[day, topic].append((-len(outlets), -len({r.url for r in rows} - {None}), story, first.title, math.fsum(tones) / len(tones) if tones else None))
    expected = {(*key, rank): (*story, title, -outlets, -urls, tone) for key, some in days.items()
                for rank, (outlets, urls, story, title, tone) in enumerate(sorted(some, key=lambda s: s[:3])[:5], 1)}
    assert_rows(trends.daily_topic_digest(spark, folder).collect(), expected, 3)


def test_themes_tell_texts_apart(spark):
    # Made-up texts on two subjects, with copies, an empty and a missing one.
    rng = random.Random(1)
    subjects = (["goal", "match", "coach", "league", "striker", "cup"], ["bank", "rate", "bond", "loan", "credit", "fund"])
    rows = [(i % 3, i, " ".join(rng.choices(subjects[i % 2], k=30))) for i in range(120)]
    rows += [(9, i, rows[0][2]) for i in range(60)] + [(8, 0, ""), (8, 1, None)]
    table = spark.createDataFrame(rows, "partition int, offset long, content string").repartition(5)
    found = {(r.partition, r.offset): r for r in trends.learn_themes(table, themes=2, most_common=0.6).collect()}
    assert len(found) == len(rows) and all(math.isclose(sum(r.mix), 1) for r in found.values())
    assert found[8, 0].mix == found[8, 1].mix == [0.5, 0.5]
    themes = [{found[p, i].theme for p, i, _ in rows[:120] if i % 2 == side} for side in (0, 1)]
    assert [len(t) for t in themes] == [1, 1] and themes[0] != themes[1]
    assert set(found[0, 0].theme_terms[:6]) == set(subjects[0])
    again = trends.learn_themes(table.repartition(2), themes=2, most_common=0.6).collect()
    assert {(r.partition, r.offset): r for r in again} == found
    assert trends.learn_themes(table.limit(0)).count() == 0
