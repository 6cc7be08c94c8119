"""Results do not depend on the session time zone."""

import pytest

from inkstream.plans import articles, feeds, streams, text

QUERIES = [articles.quarantine_report, feeds.normalize_search_articles, feeds.normalize_headlines,
           feeds.feed_health_report, feeds.select_articles,
           text.source_leaderboard, text.heavy_hitter_terms,
           streams.publishing_bursts, streams.sentiment_by_source_window]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_another_session_time_zone(spark, sf001, query):
    def rows():
        return sorted(map(repr, query(spark, sf001).collect()))

    before = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
