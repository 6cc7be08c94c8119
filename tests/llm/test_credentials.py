"""Credentials found near keywords against a plain search of whole texts. All credentials here are made up for the tests."""

import re
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkstream.llm import credentials, queries

FINDER = credentials.keyword_finder()
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(credentials.BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]


PIECES = ["password", "PASSWD", "Secret", "token", "apikey", "API_KEY", "AKIA", "akia", '"', "'", " ", ":", "=", "abc", "ABCDEFGH1234", "0123456789abcdef",
          "deadBEEF", "é", "İ", "ſecret", "toKen", "\n", "x", "-._/", "AKIAAKIA"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_same_spans_as_a_plain_search(text):
    assert [span for span in credentials.credential_spans(FINDER, text) if span[0] in credentials.BASE_KINDS] == plain_spans(text)


def made_up_token(prefix, body="a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = credentials.BASE62[digit] + digits
    return prefix + body + digits


def made_up_key():
    data = bytes.fromhex("0488ade4") + bytes(range(74))
    value, digits = int.from_bytes(data + sha256(sha256(data).digest()).digest()[:4], "big"), ""
    while value:
        value, digit = divmod(value, 58)
        digits = credentials.BASE58[digit] + digits
    return digits


@pytest.mark.parametrize("kind,good", [("github", made_up_token("ghp_")), ("npm", made_up_token("npm_")), ("xprv", made_up_key())])
def test_checksums_decide(kind, good):
    def kinds(text):
        return [k for k, _, _ in credentials.credential_spans(FINDER, text)]

    wrong = good[:-1] + ("2" if good[-1] != "2" else "3")
    assert kinds(f"é {good}.") == [kind] and kinds(wrong) == kinds(good + "a") == kinds(good[:-1]) == []


def test_jobs_on_odd_rows(spark, tmp_path):
    schema = "doc_id long, text string, n_chars long, spans string"
    rows = [(1, "my token = abcdefgh12 é", 5, "clash"), (2, None, None, None), (3, "", 0, ""), (None, "ab" * 16, 1, ""), (1, "my token = abcdefgh12 é", 5, "clash"),
            (5, "word " * 300_000 + "passwd: 12345678", 0, ""), (6, "f" * 2_000_000, 0, "")]
    docs = spark.createDataFrame(rows, schema)
    bad = docs.limit(1).select(F.lit(9).cast("long").alias("doc_id"), F.unhex(F.lit("ff20")).cast("string").alias("text"), "n_chars", "spans")
    docs.union(bad).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    report = {(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans, r.base_sha256) for r in queries.leaked_credentials(spark, str(tmp_path)).collect()}
    expected = {(doc, *(sum(k == kind for k, _, _ in plain_spans(text or "")) for kind in credentials.BASE_KINDS),
                 spans := ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text or "")), sha256(spans.encode()).hexdigest())
                for doc, text, *_ in [*rows, (9, "� ")]}
    assert report == expected
    clean = credentials.find_credentials(docs, redact=True)
    assert clean.schema == docs.schema and clean.count() == 8
    assert {(r.text, r.n_chars) for r in clean.where("doc_id in (1, 2, 3) or doc_id is null").collect()} == {("my [ASSIGN] é", 13), (None, None), ("", 0), ("[HEX]", 5)}
    assert credentials.find_credentials(docs.limit(0)).count() == 0
