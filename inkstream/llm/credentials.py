"""Finds credentials in texts: keywords first, patterns near them, then the checksums that some credentials carry.

One Aho-Corasick automaton reads each text once and reports every keyword. Only
there is a pattern tried, anchored at the keyword, so a text without keywords
costs no search. A long hexadecimal string has no keyword of its own; any four
of its digits serve as one. Access tokens that end in a checksum of their other
characters count only if it is right, which tells them from examples and from
names that merely look like them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.llm.sanitising import SPAN, replace

#: Digits of the checksums, least value first.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_digits_hold(found: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the 30 before them."""
    body, rest = found[1][:30], zlib.crc32(found[1][:30].encode())
    for digit in reversed(found[1][30:]):
        rest, value = divmod(rest, 62)
        if BASE62[value] != digit:
            return False
    return len(body) == 30 and rest == 0


def sha_digits_hold(found: re.Match) -> bool:
    """Whether the number's last four bytes begin the double SHA-256 of the others."""
    value = 0
    for digit in found[0]:
        value = value * 58 + BASE58.index(digit)
    data = value.to_bytes(82, "big") if value < 1 << 656 else b""
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: Per kind: its keywords in lower case, the pattern that starts there, and what a match must fulfil.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 8),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), crc_digits_hold),
    "npm": (("npm_",), re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), crc_digits_hold),
    "xprv": (("xprv",), re.compile(f"xprv[{BASE58}]{{107}}(?![{BASE58}])"), sha_digits_hold),
}
#: Kinds told by their form alone; the others carry a checksum.
BASE_KINDS = ("assign", "access", "hex")


def keyword_finder() -> ahocorasick.Automaton:
    """Reports (kind, keyword length) at the last character of each keyword."""
    finder = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for keyword in keywords:
            finder.add_word(keyword, (kind, len(keyword)))
    finder.make_automaton()
    return finder


def credential_spans(finder: ahocorasick.Automaton, text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by start and then in the order of ``KINDS``.

    Per kind these are the leftmost matches that do not overlap, without those
    that fail their check. The first keyword in a match is where it starts.
    """
    lower = text.lower() if text.isascii() else text.encode().lower().decode()  # only A-Z, so that places stay
    done, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in finder.iter(lower):
        start = last + 1 - size
        if start < done[kind]:
            continue
        _, pattern, holds = KINDS[kind]
        match = pattern.match(text, start)
        if match:
            done[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    order = list(KINDS)
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def find_credentials(docs: DataFrame, redact: bool = False) -> DataFrame:
    """(doc_id, spans) for every document, or with ``redact`` the rows of ``docs`` with each credential replaced by its kind.

    Spans are (kind, start, end) in characters; credentials of different kinds
    may overlap. A null text has none and stays null. Bytes that are no valid
    UTF-8 count as replacement characters. With ``redact``, a column ``n_chars``
    is brought up to date. Every row is handled on its own: repeated rows give
    repeated results and nothing is shuffled.
    """
    docs = docs.withColumn("text", F.make_valid_utf8("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = keyword_finder()
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in credential_spans(finder, text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = keyword_finder()
        for batch in batches:
            texts = [text and replace(text, credential_spans(finder, text)) for text in batch.column("text").to_pylist()]
            for name, values in (("text", texts), ("n_chars", [None if text is None else len(text) for text in texts])):
                if name in batch.schema.names:
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    if redact:
        return docs.mapInArrow(redacted, docs.schema)
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPAN}")
