"""Decoding, validating and encoding message-topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.json import decode_object, object_keys
from inkstream.functions.text import reduce_whitespace as reduce_ws
from inkstream.functions.text import utf8_text, utf8_text_lenient

# Fill value written in place of missing article content.
NO_CONTENT = "No Content"


def decode_messages(df: DataFrame, fields: Sequence[str], value_col: str = "value",
                    key_col: str | None = "key", keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Cast key and value to text and flatten the value's JSON object into ``fields``.

    Names are case-sensitive, extra fields are dropped and absent ones are
    null. A value that is not valid UTF-8 or not a JSON object gives all
    fields null and the row stays.
    """
    parsed = decode_object(utf8_text(value_col), fields)
    cols: list[Column | str] = list(keep)
    if key_col is not None:
        cols.append(utf8_text(key_col).alias("key"))
    cols.append(parsed.alias("_v"))
    return df.select(*cols).select(*keep, *(["key"] if key_col else []), *[F.col("_v")[f].alias(f) for f in fields])


def fill_missing_content(df: DataFrame, col: str = "content", value: str = NO_CONTENT) -> DataFrame:
    """Replace null content with ``value``; empty and blank strings stay."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def malformed_reason(value_col: str = "value", required: Sequence[str] = ("title", "content"),
                     null_is_missing: bool = False) -> Column:
    """Why a record is unusable: 'malformed', 'missing_<key>' or null.

    A value is malformed when it is null, not valid UTF-8 or not a JSON
    object. A required key is missing when absent (or, with
    ``null_is_missing``, when its value is null).
    """
    text = utf8_text(value_col)
    keys = object_keys(text)
    reason = F.when(keys.isNull(), F.lit("malformed"))
    for key in required:
        present = F.array_contains(keys, key)
        if null_is_missing:
            present = present & F.get_json_object(text, f"$['{key}']").isNotNull()
        reason = reason.when(~present, F.lit(f"missing_{key}"))
    return reason


def split_malformed(df: DataFrame, required: Sequence[str] = ("title", "content"),
                    value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Separate usable records from bad JSON and records missing required keys.

    Returns ``(usable, rejected)``; both keep all input columns plus ``reason``.
    """
    tagged = df.withColumn("reason", malformed_reason(value_col, required))
    return tagged.where(F.col("reason").isNull()), tagged.where(F.col("reason").isNotNull())


def encode_messages(df: DataFrame, fields: Sequence[str], key_col: str | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Serialise ``fields`` as a JSON object value (nulls written out) with an optional key."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(*keep, key.alias("key"), value.alias("value"))


def assign_ids(df: DataFrame, from_cols: Sequence[str] | None = None, out: str = "article_id") -> DataFrame:
    """Give each row a 32-hex-digit id.

    With ``from_cols`` the id is the first half of SHA-256 of those columns
    (joined with an unambiguous separator), so a replay reproduces it;
    without, it is a random UUID's hex digits.
    """
    if from_cols:
        parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in from_cols]
        return df.withColumn(out, F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32))
    return df.withColumn(out, F.regexp_replace(F.expr("uuid()"), "-", ""))


def reduce_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Collapse ASCII whitespace runs to one space and trim, in each of ``cols``."""
    for c in cols:
        df = df.withColumn(c, reduce_ws(c))
    return df


def message_text(df: DataFrame, value_col: str = "value", key_col: str = "key") -> DataFrame:
    """Key and value as text with invalid UTF-8 sequences replaced by U+FFFD."""
    return df.select("topic", "partition", "offset", "timestamp",
                     utf8_text_lenient(key_col).alias("key_text"),
                     utf8_text_lenient(value_col).alias("value_text"))
