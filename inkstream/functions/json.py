"""JSON decoding of message values and documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from inkstream.functions.text import col_of

#: The next number of a JSON text, behind whole strings and other marks.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: A member whose number may not come back as it was written.
REWRITTEN = r":[ \t\r\n]*-?(?:0|[0-9]+[.eE])"


def string_struct(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def _wrapped(text: Column) -> Column:
    """Variant of an object that holds the text's value as ``v``; null if the text is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def is_object(text: str | Column) -> Column:
    """Whether the whole text is one JSON object.

    The parser ignores what follows a complete value, so the text is parsed
    inside an array and inside an object: nothing but a single value fits both.
    """
    t = col_of(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.coalesce(t.rlike(r"^[ \t\r\n]*\{") & in_array.isNotNull() & _wrapped(t).isNotNull(), F.lit(False))


def member(text: str | Column, name: str, kind: str = "variant") -> Column:
    """A value of the JSON object ``text``, read from the parse that ``is_object`` makes as well."""
    return F.try_variant_get(_wrapped(col_of(text)), f'$.v["{name}"]', kind)


def string_of(value: Column) -> Column:
    """The text of a variant that is a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def object_keys(text: str | Column) -> Column:
    """Top-level keys of a JSON object; null for invalid JSON or a non-object."""
    return F.when(is_object(text), F.json_object_keys(col_of(text)))


def decode_object(text: str | Column, fields: Sequence[str]) -> Column:
    """A struct of the named string fields of a JSON object.

    Names are case-sensitive; a string is taken as is, a number or boolean as
    its JSON text and a null as null. Anything that is not a JSON object gives
    a struct of nulls.
    """
    t = col_of(text)
    plain, quoted = (F.from_json(x, string_struct(fields)) for x in (t, F.regexp_replace(t, NUMBER, '$1"$2"')))
    # The parser rewrites numbers such as 1.10. Read as strings they keep their text; arrays and objects need them as they are.
    exact = F.struct(*[F.when(plain[f].rlike(r"^[\[{]"), plain[f]).otherwise(quoted[f]).alias(f) for f in fields])
    parsed = F.when(t.rlike(REWRITTEN), exact).otherwise(plain)
    nulls = F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])
    # Most values are strings, which the check's own parse holds as they are.
    kinds = [F.coalesce(F.schema_of_variant(member(t, f)), F.lit("VOID")) for f in fields]
    strings = F.struct(*[member(t, f, "string").alias(f) for f in fields])
    only_strings = reduce(and_, (kind.isin("STRING", "VOID") for kind in kinds))
    return F.when(~is_object(t) | t.isNull(), nulls).when(only_strings, strings).otherwise(parsed)
