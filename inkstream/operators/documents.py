"""Keyed documents: latest-wins upserts, Extended JSON normalisation and index actions."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from inkstream.functions.text import col_of
from inkstream.functions.time import utc_local_text
from inkstream.session import ship_code

ship_code()

INGEST_FLAGS = ("extract_binary_content", "reduce_whitespace", "run_ml_inference")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all fields kept.

    ``max_by`` is a partial aggregate: each task keeps one row per key before
    the shuffle, so a hot key costs no more than a cold one.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def flags() -> list[Column]:
    return [F.lit(True).alias(f) for f in INGEST_FLAGS]


# --- Extended JSON -----------------------------------------------------------

def parse_doc(doc: str | Column) -> Column:
    """Variant of a document line; null when it is not valid JSON."""
    return F.try_parse_json(col_of(doc))


def object_id(v: str | Column) -> Column:
    """Text of ``_id.$oid``."""
    return F.try_variant_get(col_of(v), '$._id["$oid"]', "string")


def ext_double(v: Column) -> Column:
    """A JSON number or ``{"$numberDouble": text}`` as a double, else null."""
    kind = F.schema_of_variant(v)
    plain = F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL"),
                   F.try_variant_get(v, "$", "double"))
    wrapped = F.try_variant_get(v, '$["$numberDouble"]', "string")
    return F.coalesce(plain, wrapped.try_cast("double"))


def ext_date_text(v: Column) -> Column:
    """``{"$date": {"$numberLong": ms}}`` as UTC ISO text (fraction only when non-zero)."""
    ms = F.try_variant_get(v, '$["$date"]["$numberLong"]', "string").try_cast("bigint")
    return F.when(ms.isNotNull(), utc_local_text(ms * F.lit(1000)))


def ext_int(v: Column) -> Column:
    """``{"$numberInt": text}`` as a bigint."""
    return F.try_variant_get(v, '$["$numberInt"]', "string").try_cast("bigint")


def plain_number(number: Column) -> Column:
    """A double as text in its shortest decimal form, without an exponent where 38 digits suffice."""
    text = number.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    same = digits.try_cast("double") == number
    return F.when(text.contains("E") & F.coalesce(same, F.lit(False)), digits).otherwise(text)


def normalized_field(v: Column, source: Column) -> Column:
    """Unwrap one top-level value: struct of ``kind`` and ``value`` text.

    The first matching rule wins: ``$oid`` (string), ``$date.$numberLong``
    (string), ``$numberInt`` (long), ``$numberDouble`` (double); anything else
    passes through as its ``source`` text (kind ``json``).
    """
    oid = F.try_variant_get(v, '$["$oid"]', "string")
    date_text = ext_date_text(v)
    as_int = ext_int(v)
    dbl = F.try_variant_get(v, '$["$numberDouble"]', "string").try_cast("double")
    kind = (F.when(oid.isNotNull(), "string").when(date_text.isNotNull(), "string")
             .when(as_int.isNotNull(), "long").when(dbl.isNotNull(), "double").otherwise("json"))
    value = F.coalesce(oid, date_text, as_int.cast("string"), plain_number(dbl), source)
    return F.struct(kind.alias("kind"), value.alias("value"))


def normalized_text(v: Column) -> Column:
    """A value as text after normalisation; a JSON string is taken as it is, and null stays null."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", v.cast("string")).when(kind != "VOID", normalized_field(v, F.to_json(v))["value"])


STRINGS_AND_SPACES = re.compile(r'("(?:[^"\\]|\\.)*+")|[ \t\r\n]+')


def member_texts(doc: str) -> dict[str, str]:
    """The source text of each member of a JSON object, without white space around its marks; nothing for other texts."""
    text, found, at = STRINGS_AND_SPACES.sub(r"\1", doc), {}, 1
    read = json.JSONDecoder().raw_decode
    try:
        while text[at] != "}":
            name, colon = read(text, at)
            _, end = read(text, colon + 1)
            found[name] = text[colon + 1 : end]
            at = end + (text[end] == ",")
    except (ValueError, IndexError, RecursionError):
        return {}
    return found


@F.pandas_udf(MapType(StringType(), StringType()))
def top_level_texts(docs: pd.Series) -> pd.Series:
    """``member_texts`` of each document: values come back exactly as they were written."""
    return docs.map(member_texts)


def apply_changes(index: DataFrame, changes: DataFrame, documents: DataFrame, key: str = "oid") -> DataFrame:
    """Apply inserted, updated and deleted keys to a mirrored index.

    ``changes`` has ``key`` and ``change``; ``documents`` holds the new
    versions of inserted and updated keys. Deleted and updated keys leave the
    index (anti join), then the new versions are added.
    """
    touched = changes.select(key).distinct()
    kept = index.join(touched, key, "left_anti")
    fresh = documents.join(changes.where(F.col("change") != "deleted").select(key), key, "left_semi")
    return kept.unionByName(fresh, allowMissingColumns=True)


def bulk_lines(docs: DataFrame, index: str, id_col: str = "_id") -> DataFrame:
    """Bulk-load text: per document an action line and a payload line.

    One text row per document holds both lines, so a plain text write gives
    newline-delimited bodies, one file per partition.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    payload = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != id_col]), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, payload).alias("value"))
