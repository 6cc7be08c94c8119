"""Lexicon sentiment: polarity in [-1, 1] with intensifiers and negators, and labels.

Scoring is a per-row expression over the token array, so it runs inside
whole-stage code on tables and stays stateless on streams. The lexicon is a
fixed lookup table; it is read once and embedded as constant maps.

Scores are summed as integers in units of 1e-9 and divided once, so labels do
not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.text import col_of, sentiment_tokens

NANO = 1_000_000_000


@dataclass(frozen=True)
class Lexicon:
    """Word weights in thousandths, by kind."""

    polar: dict[str, int]
    intensifier: dict[str, int]
    negator: dict[str, int]

    @staticmethod
    def from_rows(rows) -> "Lexicon":
        kinds: dict[str, dict[str, int]] = {"polar": {}, "intensifier": {}, "negator": {}}
        for word, kind, milli in rows:
            if word is None or kind not in kinds or milli is None:
                continue
            kinds[kind][word] = int(milli)
        return Lexicon(kinds["polar"], kinds["intensifier"], kinds["negator"])


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read the reference table ``(word, kind, milli)``, which is fixed and does not grow with the data."""
    return Lexicon.from_rows(lexicon.select("word", "kind", "milli").collect())


def _const_map(d: dict[str, int]) -> Column:
    if not d:
        return F.create_map().cast("map<string,bigint>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(int(d[k])).cast("bigint") for k in keys]))


def polarity_from_tokens(tokens: Column, lex: Lexicon) -> Column:
    """Mean token score of a token array in one left-to-right pass.

    The accumulator carries the two previous tokens, so each polar token sees
    its intensifier and negator without indexing into the array, and the
    token array is referenced once (the whole score stays one projection).
    """
    polar, inten, neg = _const_map(lex.polar), _const_map(lex.intensifier), _const_map(lex.negator)
    zero = F.struct(F.lit(None).cast("string").alias("p1"), F.lit(None).cast("string").alias("p2"),
                    F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("n"))

    def step(acc: Column, tok: Column) -> Column:
        pol = F.element_at(polar, tok)
        boost = F.element_at(inten, acc["p1"])
        raw = F.when(boost.isNotNull(), pol * boost * F.lit(1000)).otherwise(pol * F.lit(1_000_000))
        clamped = F.greatest(F.lit(-NANO), F.least(F.lit(NANO), raw))
        negator = F.element_at(neg, F.when(boost.isNotNull(), acc["p2"]).otherwise(acc["p1"]))
        signed = F.when(negator.isNotNull(), clamped * negator / F.lit(1000)).otherwise(clamped).cast("bigint")
        hit = pol.isNotNull()
        return F.struct(tok.alias("p1"), acc["p1"].alias("p2"),
                        (acc["total"] + F.when(hit, signed).otherwise(F.lit(0).cast("bigint"))).alias("total"),
                        (acc["n"] + hit.cast("bigint")).alias("n"))

    def finish(acc: Column) -> Column:
        return F.when(acc["n"] == 0, F.lit(0.0)).otherwise(
            acc["total"].cast("double") / (acc["n"].cast("double") * F.lit(float(NANO))))

    return F.aggregate(tokens, zero, step, finish)


def polarity(text: str | Column, lex: Lexicon) -> Column:
    """Mean token score; 0.0 without polar tokens and null for null text."""
    t = col_of(text)
    return F.when(t.isNotNull(), polarity_from_tokens(sentiment_tokens(t), lex))


def score_sentiment(df: DataFrame, lex: Lexicon, text_col: str = "content", out: str = "polarity") -> DataFrame:
    """Add the polarity of ``text_col``, on tables and streams alike."""
    return df.withColumn(out, polarity(F.col(text_col), lex))


def label_by_threshold(score: str | Column, threshold: float = 0.5) -> Column:
    """'Positive' above ``threshold``, 'Negative' below ``-threshold``, else 'Neutral' (strict)."""
    s = col_of(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
             .when(s > threshold, "Positive").when(s < -threshold, "Negative").otherwise("Neutral"))


def label_by_sign(score: str | Column) -> Column:
    """'Positive' above 0, 'Negative' below 0, 'Neutral' at exactly 0."""
    return label_by_threshold(score, 0.0)


def with_sentiment(df: DataFrame, lex, text_col: str = "content") -> DataFrame:
    """Add ``sentiment{score, category}`` (sign rule) and the flat copies of both."""
    scored = score_sentiment(df, lex, text_col, out="sentiment_score")
    category = label_by_sign("sentiment_score")
    return (scored.withColumn("sentiment_category", category)
                  .withColumn("sentiment", F.struct(F.col("sentiment_score").alias("score"),
                                                    F.col("sentiment_category").alias("category"))))
