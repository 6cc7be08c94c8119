"""Input that parsers tend to accept, alter or drop by mistake. All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkstream.functions.json import decode_object, is_object
from inkstream.functions.text import reduce_whitespace
from inkstream.functions.time import parse_instant
from inkstream.operators import feeds
from inkstream.operators.graph import connected_components
from inkstream.operators.html import extract_body


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "n int, t string")
    return [r.x for r in rows.select("n", expression("t").alias("x")).orderBy("n").collect()]


def test_only_one_whole_object_is_an_object(spark):
    good = ['{}', ' {"a": [1, {"b": null}]} \n', '{"a": "}{"}']
    bad = ['{"a": 1} rest', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "{'a': 1}", '{"a": "x\ty"}', '[{}]', '"x"', "", None, '{"a": 1}]', '{"a": 1}}']
    assert column(spark, good + bad, is_object) == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("text, micros", [
    ("2026-03-02T10:00:00Z", 0), ("2026-03-02T10:00Z", 0), ("2026-03-02T11:00:00.1234567+01:00", 123456),
    ("2026-03-02T10:00:00.5Z", 500000), (" 2026-03-02T10:00:00Z", None), ("2026-03-02", None), ("2026-02-30T10:00:00Z", None)])
def test_publish_times(spark, text, micros):
    start = 1772445600000000
    found = column(spark, [text], lambda t: F.unix_micros(parse_instant(t)))
    assert found == [None if micros is None else start + micros]


def test_only_spaces_are_trimmed(spark):
    assert column(spark, ["a \u0085", " a\t b \n", "a  "], reduce_whitespace) == ["a \u0085", "a b", "a  "]


def test_one_odd_element_does_not_cost_the_others(spark):
    body = '{"articles": ["x", {"title": "T", "url": "u"}, null]}'
    rows = feeds.explode_articles(spark.createDataFrame([(1, 1, 200, body)], "response_id int, request_id int, status int, body string"))
    assert [(r.position, r.a and r.a.title) for r in rows.orderBy("position").collect()] == [(0, None), (1, "T"), (2, None)]


def test_a_bare_less_than_sign_stays_within_its_text():
    assert extract_body("<article><p>5 < 6 and <b> x </b> y<!-- z --> w</p></article>") == ("5 < 6 andxyw", "ok")


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select(((F.col("id") * 7919) % 501).alias("src"), (((F.col("id") + 1) * 7919) % 501).alias("dst"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901), (950, 950), (None, 3)], "src long, dst long")))
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(0, 501), (900, 2), (950, 1)}


def test_numbers_keep_their_text(spark):
    text = '{"a": 1.10, "b": "x 2.50, \\"3.0", "c": -0, "d": [1.50], "e": 2E3, "f": "[4.0]"}'
    got = spark.createDataFrame([(text,)], "t string").select(decode_object("t", list("abcdef")).alias("v")).first().v
    assert (got.a, got.b, got.c, got.e, got.f) == ("1.10", 'x 2.50, "3.0', "-0", "2E3", "[4.0]")
    assert got.d.startswith("[1.5")


def test_element_values_other_than_strings_are_null(spark):
    body = '{"articles": [{"title": 5, "url": "u", "source": {"name": true, "id": "i"}}, "x", {"title": "t", "source": "s"}]}'
    first, odd, last = spark.createDataFrame([(body,)], "body string").select(feeds.parsed_articles("body").alias("a")).first().a
    assert (first.title, first.url, first.source.name, first.source.id) == (None, "u", None, "i")
    assert odd is None or odd.title is None
    assert (last.title, last.source.name) == ("t", None)


def test_a_string_element_that_holds_json_is_no_object(spark):
    body = '{"articles": ["{\\"title\\":\\"T\\",\\"url\\":\\"u\\"}"]}'
    (found,) = spark.createDataFrame([(body,)], "body string").select(feeds.parsed_articles("body").alias("a")).first().a
    assert found is None or found.title is None


def test_a_time_with_a_line_feed_is_no_time(spark):
    times = ["2026-03-02T10:00:00Z\n", "2026-03-02T10:00:00\n", "Mon, 2 Mar 2026 10:00:00 GMT\n"]
    assert column(spark, times, parse_instant) == [None] * 3
