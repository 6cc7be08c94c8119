"""Edge cases of the operators on small hand-built inputs."""

import json

import pytest
from pyspark.sql import functions as F

from inkstream.functions.text import reduce_whitespace, word_set
from inkstream.operators import documents as docs
from inkstream.operators import features, lsh, messages, sampling, sentiment
from inkstream.operators.html import extract_body

LEX = sentiment.Lexicon(polar={"rewh": 800, "orre": -700, "good": 700, "bad": -700, "best": 1000},
                        intensifier={"the": 1300, "very": 1300, "extremely": 1500},
                        negator={"of": -500, "not": -500})


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_decode_bad_json_gives_nulls(spark):
    # Made-up message values for the test: one valid, one broken, one not an object.
    df = spark.createDataFrame([(0, b'{"title": "t", "content": 5, "extra": 1}'), (1, b"{bad"), (2, b"[1, 2]"),
                                (3, b'{"title": "\xff"}'), (4, None)], "offset long, value binary")
    df = df.withColumn("partition", F.lit(0)).withColumn("key", F.lit(None).cast("binary"))
    rows = {r.offset: r for r in messages.decode_messages(df, ("title", "content")).collect()}
    assert (rows[0].title, rows[0].content) == ("t", "5")
    for o in (1, 2, 3, 4):
        assert rows[o].title is None and rows[o].content is None


def test_split_malformed_reasons(spark):
    df = spark.createDataFrame([(b"{bad",), (b'{"title":"t"}',), (b'{"content":"c"}',),
                                (b'{"title":null,"content":null}',)], "value binary")
    reasons = [r.reason for r in df.select(messages.malformed_reason("value").alias("reason")).collect()]
    assert reasons == ["malformed", "missing_content", "missing_title", None]


def test_fill_missing_content(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",)], "content string")
    assert [r.content for r in messages.fill_missing_content(df).collect()] == ["No Content", "", "  "]


@pytest.mark.parametrize("html, expected", [
    ("<article><p>a <b>b</b> c</p><p>d</p></article>", ("abc d", "ok")),
    ("<div><p>x</p></div>", ("Article body not found.", "no_article")),
    ("<article><p>one</p></article><article><p>two</p></article>", ("one", "ok")),
    ("<article><h1>t</h1></article>", ("", "no_paragraphs")),
    ("<ARTICLE><P>x &amp; y<p>z</ARTICLE><p>after</p>", ("x & y z", "ok")),
    ("<article><p>a<script>var s='</p>';</script>b<!-- <p>c</p> --></p><p></p></article>", ("ab ", "ok")),
])
def test_extract_body(html, expected):
    assert extract_body(html) == expected


def test_extended_json_unwrapping(spark):
    # Made-up documents for the test.
    doc = {"_id": {"$oid": "ab"}, "d": {"$date": {"$numberLong": "1714521600123"}},
           "old": {"$date": {"$numberLong": "-1000"}}, "i": {"$numberInt": "7"}, "l": {"$numberLong": "7"},
           "f": {"$numberDouble": "0.5"}, "s": "x", "n": {"a": {"$oid": "c"}}}
    df = spark.createDataFrame([(json.dumps(doc),)], "doc string")
    out = df.select(F.explode(docs.top_level_texts("doc")).alias("field", "t")).select(
        "field", docs.normalized_field(F.try_parse_json("t"), F.col("t")).alias("n"))
    got = {r.field: (r.n.kind, r.n.value) for r in out.collect()}
    assert got["_id"] == ("string", "ab")
    assert got["d"] == ("string", "2024-05-01T00:00:00.123000")
    assert got["old"] == ("string", "1969-12-31T23:59:59")
    assert got["i"] == ("long", "7")
    assert got["l"] == ("json", '{"$numberLong":"7"}')
    assert got["f"] == ("double", "0.5")
    assert got["s"] == ("json", '"x"')
    assert got["n"][0] == "json"


@pytest.mark.parametrize("text, expected", [
    ("rewh", 0.8), ("the rewh", 1.0), ("of rewh", -0.4), ("of the rewh", -0.5), ("rewh orre", 0.05),
    ("xyz", 0.0), (None, None), ("good", 0.7), ("very good", 0.91), ("extremely best", 1.0),
    ("not very good", -0.455), ("Isn't good", -0.35), ("good, bad", 0.0), ("", 0.0),
])
def test_polarity(spark, text, expected):
    df = spark.createDataFrame([(text,)], "content string")
    got = sentiment.score_sentiment(df, LEX).first().polarity
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_labels_are_strict(spark):
    df = _one_col(spark, [-0.51, -0.5, 0.5, 0.51, -0.01, 0.0, 0.01, None], "double")
    rows = df.select(sentiment.label_by_threshold("x").alias("t"), sentiment.label_by_sign("x").alias("s")).collect()
    assert [r.t for r in rows] == ["Negative", "Neutral", "Neutral", "Positive", "Neutral", "Neutral", "Neutral", None]
    assert [r.s for r in rows] == ["Negative", "Negative", "Positive", "Positive", "Negative", "Neutral", "Positive", None]


@pytest.mark.parametrize("n", [0, 3, 5, 12])
def test_reservoir_has_min_k_n_rows_and_ignores_partitioning(spark, n):
    df = spark.createDataFrame([("t", i % 3, i) for i in range(n)], "topic string, partition int, offset long")
    a = sampling.reservoir_sample(sampling.with_message_priority(df), 5).collect()
    b = sampling.reservoir_sample(sampling.with_message_priority(df.repartition(7)), 5).collect()
    assert len(a) == min(5, n)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    full = sampling.sample_messages(df.repartition(3), 5).select("partition", "offset").collect()
    assert sorted((r.partition, r.offset) for r in full) == sorted((r.partition, r.offset) for r in a)


def test_recency_reservoir_matches_sequential_loop(spark):
    import hashlib

    n, k = 250, 20
    df = spark.createDataFrame([(i,) for i in range(n)], "seq long")
    got = {r.slot: r.seq for r in sampling.recency_reservoir(df, "seq", k).collect()}
    slots = {}
    for i in range(n):
        slot = i if i < k else int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:15], 16) % k
        slots[slot] = i
    assert got == slots
    assert n - 1 in got.values()


def test_arrival_rank_is_dense_order(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(milliseconds=(i * 7919) % 5000), i % 3, i) for i in range(300)]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long")
    ranked = sampling.arrival_rank(df, "timestamp", ["partition", "offset"]).collect()
    expected = {(p, o): r for r, (_, p, o) in enumerate(sorted(rows))}
    assert {(r.partition, r.offset): r["rank"] for r in ranked} == expected


def test_tokenizer_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([("A  b\tC ",), ("",), ("   ",), (None,)], "content string")
    got = [r.words for r in features.tokenize(df).collect()]
    assert got == [["a", "", "b", "c"], [""], [], None]


def test_hashed_term_indices(spark):
    df = spark.createDataFrame([(["news"],), (["the"],), (["content"],)], "words array<string>")
    rows = features.explode_nonzero(features.hashed_tf(df), "tf", []).collect()
    assert [r.term_index for r in rows] == [33, 657, 878]


def test_minhash_lsh_whitespace_only_gives_null(spark):
    df = spark.createDataFrame([(0, "   "), (1, "a b c")], "id int, content string")
    out = {r.id: r.hashes for r in features.minhash_lsh(features.hashed_tf(features.tokenize(df))).collect()}
    assert out[0] is None and len(out[1]) == 5


def test_sha256_minhash_signature(spark):
    df = spark.createDataFrame([("red fox runs",), ("runs fox red red",), ("Red fox runs",), ("   ",), (None,)], "t string")
    sigs = [r.s for r in df.select(lsh.text_signature("t").alias("s")).collect()]
    assert [x[:8] for x in sigs[0][:3]] == ["099a1f36", "1a0b4749", "1a971132"]
    assert sigs[0] == sigs[1]
    assert [x[:8] for x in sigs[2][:3]] == ["099a1f36", "1a0b4749", "1810e7d4"]
    assert sigs[3] == [] and sigs[4] is None


def test_bands_ignore_leftover_hashes(spark):
    df = spark.createDataFrame([("a b c d",)], "t string").select(lsh.text_signature("t").alias("sig"))
    rows = lsh.explode_buckets(df, "sig", [], 10, 3).collect()
    assert [r.band for r in rows] == [0, 1, 2]
    sig = df.first().sig
    import hashlib
    assert rows[2].bucket == hashlib.sha256(",".join(sig[6:9]).encode()).hexdigest()


def test_word_set_and_whitespace(spark):
    df = spark.createDataFrame([("a b​c\x1cd  a\t",)], "t string")
    r = df.select(word_set("t").alias("w"), reduce_whitespace("t").alias("r")).first()
    assert sorted(r.w) == ["a", "b​c", "d"]
    assert r.r == "a b​c\x1cd a"


def test_latest_by_key_replaces_whole_document(spark):
    df = spark.createDataFrame([("x", 1, "old", "keep"), ("x", 2, "new", None), ("y", 1, "only", "v")],
                               "id string, ts int, a string, b string")
    got = {r.id: (r.a, r.b) for r in docs.latest_by_key(df, ["id"], ["ts"]).collect()}
    assert got == {"x": ("new", None), "y": ("only", "v")}


def test_sessions_across_blocks_match_sequential_rule(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    rows, t = [], base
    for i in range(400):
        t = t + dt.timedelta(seconds=rnd.choice([60, 600, 1799, 1800, 1801, 5000, 7200]))
        rows.append(("hot" if i % 4 else "cold", t))
    df = spark.createDataFrame(rows, "src string, ts timestamp")
    got = sorted((r.src, r.session_start, r.last, r.rows) for r in sampling.sessions(df, "src", "ts", 1800, 600).collect())
    expected = []
    for src in ("cold", "hot"):
        times = sorted(x for s, x in rows if s == src)
        start = prev = times[0]
        n = 1
        for x in times[1:]:
            if (x - prev).total_seconds() >= 1800:
                expected.append((src, start, prev, n))
                start, n = x, 0
            prev, n = x, n + 1
        expected.append((src, start, prev, n))
    assert got == sorted(expected)


def test_scorer_modifier_cases(spark):
    lex_df = spark.createDataFrame([("rewh", "polar", 800), ("orre", "polar", -700), ("the", "intensifier", 1300),
                                    ("of", "negator", -500)], "word string, kind string, milli int")
    cases = {"rewh": 0.8, "the rewh": 1.0, "of rewh": -0.4, "of the rewh": -0.5, "rewh orre": 0.05, "xyz": 0.0, "": 0.0}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(cases)] + [(99, None)], "id int, content string")
    got = {r.id: r.polarity for r in sentiment.score_sentiment(df, sentiment.load_lexicon(lex_df)).collect()}
    for i, (t, v) in enumerate(cases.items()):
        assert got[i] == pytest.approx(v), t
    assert got[99] is None


def test_assign_ids(spark):
    df = spark.createDataFrame([("https://a.example/x",), ("https://a.example/x",), (None,)], "url string")
    derived = [r.article_id for r in messages.assign_ids(df, ["url"]).collect()]
    assert derived[0] == derived[1] and len(derived[0]) == 32
    random_ids = [r.article_id for r in messages.assign_ids(df).collect()]
    assert len(set(random_ids)) == 3 and all(len(x) == 32 for x in random_ids)
