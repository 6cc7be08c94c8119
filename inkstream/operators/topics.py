"""Saved-topic matching: exact phrase, any of several phrases, or all of several terms.

A text matches a phrase when the phrase's tokens appear contiguously among
the text's tokens. Both are lower-cased runs of Unicode letters, so the test
is a substring search of `` p1 p2 `` in the space-joined, space-padded token
string: a per-row expression that needs no shuffle and no state on streams.
The watch list is a fixed lookup table, read once.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.text import col_of, letter_tokens

_LETTERS = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class TopicRule:
    topic: str
    mode: str
    phrases: tuple[tuple[str, ...], ...]


def phrase_tokens(text: str) -> tuple[str, ...]:
    return tuple(_LETTERS.findall(text.lower()))


def load_topics(watch: DataFrame) -> list[TopicRule]:
    """Read the saved topics, a fixed reference table that does not grow with the data."""
    rows = watch.select("topic", "mode", "terms").collect()
    return [TopicRule(r.topic, r.mode, tuple(phrase_tokens(t or "") for t in (r.terms or ()))) for r in rows]


def padded_tokens(text: str | Column) -> Column:
    """`` tok1 tok2 ... `` of a text, for contiguous phrase search."""
    return F.concat(F.lit(" "), F.array_join(letter_tokens(text), " "), F.lit(" "))


def _occurs(padded: Column, phrase: tuple[str, ...]) -> Column:
    if not phrase:
        return F.lit(False)
    return F.instr(padded, " " + " ".join(phrase) + " ") > 0


def rule_matches(padded: Column, rule: TopicRule) -> Column:
    hits = [_occurs(padded, p) for p in rule.phrases]
    if not hits:
        return F.lit(False)
    if rule.mode == "all":
        out = hits[0]
        for h in hits[1:]:
            out = out & h
        return out
    if rule.mode == "phrase":
        return hits[0]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def topics_in(padded: Column, rules: list[TopicRule]) -> Column:
    return F.array_compact(F.array(*[F.when(rule_matches(padded, r), F.lit(r.topic)) for r in rules]))


def match_topics(df: DataFrame, rules: list[TopicRule], title: str = "title", content: str = "content",
                 keep=("partition", "offset")) -> DataFrame:
    """One row per record and matching topic."""
    text = F.concat_ws(" ", F.coalesce(col_of(title), F.lit("")), F.coalesce(col_of(content), F.lit("")))
    padded = df.select(*keep, padded_tokens(text).alias("_padded"))  # tokenised once for all rules
    return padded.select(*keep, F.explode(topics_in(F.col("_padded"), rules)).alias("topic"))
