"""Alerts to saved topics: every story once, however it is copied and cut into batches."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from inkstream import tables
from inkstream.operators import topics
from inkstream.plans import alerts, text
from inkstream.plans.common import articles
from inkstream.sources.messages import MESSAGE_SCHEMA, read_message_files


def likeness(spark, folder):
    """For each article record, itself and the records that tell the same story."""
    near = defaultdict(set)
    for r in text.near_duplicate_pairs(spark, folder).collect():
        near[r[0], r[1]].add((r[2], r[3]))
        near[r[2], r[3]].add((r[0], r[1]))
    values = {(r.partition, r.offset): bytes(r.value) for r in tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC).collect() if r.value is not None}
    urls = {(r.partition, r.offset): r.url for r in articles(spark, folder, fields=("url",)).collect() if r.url is not None}
    for names in (values, urls):
        groups = defaultdict(set)
        for record, name in names.items():
            groups[name].add(record)
        for record, name in names.items():
            near[record] |= groups[name]
    return near


def assert_one_alert_per_story(found, candidates, near):
    assert len({tuple(r)[:3] for r in found}) == len(found)
    told = defaultdict(set)
    for r in found:
        told[r.topic].add((r.partition, r.offset))
    assert set(told) == set(candidates)
    for topic, records in candidates.items():
        assert told[topic] <= records
        for record in records:
            others = (near[record] - {record}) & told[topic]
            assert not others if record in told[topic] else others


def candidates_of(spark, folder):
    out = defaultdict(set)
    for r in text.match_topics(spark, folder).collect():
        out[r.topic].add((r.partition, r.offset))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_story_is_told_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = alerts.alert_saved_topics(spark, folder).collect()
    assert_one_alert_per_story(found, candidates_of(spark, folder), likeness(spark, folder))
    records = {(r.partition, r.offset): (r.title, r.url) for r in articles(spark, folder, fields=("title", "url")).collect()}
    assert all(records[r.partition, r.offset] == (r.title, r.url) for r in found)


def test_stories_stay_told_over_batches_and_stops(spark, data_root, tmp_path):
    folder, sent, stops = f"{data_root}/sf0.001", [], [2]
    messages = tables.topic_messages(spark, folder, tables.ARTICLE_TOPIC)
    for part in range(4):  # copies of a story fall into different batches
        messages.where(F.col("offset") % 4 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/messages")
    rules = topics.load_topics(tables.read_table(spark, folder, tables.WATCH_TOPICS))

    def send(rows):
        if stops and len(sent) == stops[0]:
            stops.clear()
            raise RuntimeError("the receiver went away")
        sent.append(rows.collect())

    def run():
        stream = read_message_files(spark, f"{tmp_path}/messages", max_files_per_trigger=1)
        alerts.alert_topics_job(stream, rules, f"{tmp_path}/run", send, trigger_seconds=None)

    with pytest.raises(Exception, match="the receiver went away"):
        run()
    run()
    assert len(sent) == 4
    assert_one_alert_per_story([r for rows in sent for r in rows], candidates_of(spark, folder), likeness(spark, folder))


def test_a_message_is_kept_once_for_all_its_topics_and_without_its_text(spark):
    text = "made-up words for this test: storm and flood"
    rows = [(None, json.dumps({"content": text, "url": "u"}).encode(), "news_articles", 0, 7, None, 0)] * 2
    rules = [topics.TopicRule(name, "phrase", ((name,),)) for name in ("storm", "flood", "drought")]
    row, = alerts.topic_records(spark.createDataFrame(rows, MESSAGE_SCHEMA), rules).collect()
    assert (row.partition, row.offset, sorted(row.topics), len(row["keys"])) == (0, 7, ["flood", "storm"], 3)
    assert text not in str(row) and "words" not in row
