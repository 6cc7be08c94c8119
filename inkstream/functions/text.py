"""Text expressions: UTF-8 decoding, tokenisation and whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Python's str.split() separators: Unicode whitespace plus U+001C to U+001F.
PY_SPLIT_CLASS = "[\\s\\p{Z}\\x{85}\\x{1C}-\\x{1F}]"
LETTER_RUN = "\\p{L}+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: str | Column) -> Column:
    """Bytes as text; null when the bytes are not valid UTF-8."""
    s = col_of(binary).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def utf8_text_lenient(binary: str | Column) -> Column:
    """Bytes as text with each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(binary).cast("string"))


def letter_tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(LETTER_RUN), 0)


def sentiment_tokens(text: str | Column) -> Column:
    """Letter tokens after rewriting every case-insensitive "n't" as " not"."""
    return letter_tokens(F.regexp_replace(col_of(text), "(?i)n't", " not"))


def word_set(text: str | Column) -> Column:
    """Distinct, case-sensitive words of a Python-style whitespace split."""
    pieces = F.split(col_of(text), PY_SPLIT_CLASS + "+")
    return F.array_distinct(F.filter(pieces, lambda w: w != ""))


def reduce_whitespace(text: str | Column) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim them off the ends."""
    collapsed = F.regexp_replace(col_of(text), ASCII_SPACE_CLASS + "+", " ")
    return F.trim(collapsed)


def ascii_word_count(text: str | Column) -> Column:
    """Number of maximal runs of characters other than ASCII whitespace."""
    return F.size(F.regexp_extract_all(col_of(text), F.lit("[^ \\t\\n\\x0B\\f\\r]+"), 0))


def url_host(url: str | Column) -> Column:
    """Lower-cased host of a URL without one leading ``www.``; null without ``://``."""
    u = col_of(url)
    host = F.lower(F.regexp_extract(u, "://([^/:]*)", 1))
    return F.when(F.instr(u, "://") > 0, F.regexp_replace(host, "^www\\.", ""))
