"""Token counts that follow edits without encoding whole documents again.

A document is cut where no token can reach across: before a single space
between two other characters. The pieces are the leaves of a segment tree whose
nodes hold the characters and tokens below them. An edit finds its leaves from
the character sums, encodes those leaves anew, with a neighbour where the edit
has spoilt the cut between them, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from inkstream.llm.tokens import encode, encoder
from inkstream.llm.words import valid_text

CUT = re.compile(r"(?<=\S) (?=\S)")
TREE = [("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))]


def leaves(text: str, size: int) -> list[str]:
    """The text in pieces of ``size`` characters or somewhat more."""
    out, at = [], 0
    while (cut := CUT.search(text, at + size)):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


def tree(values: list[int]) -> list[int]:
    """Node ``i`` is the sum of nodes ``2i`` and ``2i + 1``; the root is node 1 and the last half are the leaves."""
    width = 1 << (len(values) - 1).bit_length()
    nodes = [0] * width + values + [0] * (width - len(values))
    for i in range(width - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    return nodes


def put(nodes: list[int], leaf: int, value: int) -> None:
    change, i = value - nodes[leaf], leaf
    while i:
        nodes[i] += change
        i >>= 1


def leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds the character at ``place`` (the last one with text if it is the end), and where it begins."""
    i, begin = 1, 0
    while 2 * i < len(chars):
        i *= 2
        if place >= begin + chars[i] and chars[i + 1]:
            begin += chars[i]
            i += 1
    return i, begin


def edit(text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str, count) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and update both trees; also returns how many characters were encoded."""
    first, begin = leaf_at(chars, start)
    last, last_begin = leaf_at(chars, max(start, end - 1))
    finish = last_begin + chars[last]
    text = text[:start] + new + text[end:]
    finish += len(new) - (end - start)
    while begin and not CUT.match(text, begin):  # the cut before the first leaf no longer holds
        first, begin = leaf_at(chars, begin - 1)
    while finish < len(text) and not CUT.match(text, finish):
        last, _ = leaf_at(chars, finish - len(new) + (end - start))
        finish += chars[last]
    for leaf in range(first + 1, last + 1):
        put(chars, leaf, 0)
        put(tokens, leaf, 0)
    put(chars, first, finish - begin)
    put(tokens, first, count(text[begin:finish]))
    return text, finish - begin


def build_trees(docs: DataFrame, vocabulary: str, leaf_chars: int = 256) -> DataFrame:
    """``docs`` with the trees ``chars`` and ``tokens``, whose node 1 holds the whole text's count; a null text counts as empty.

    Existing columns of these names are replaced. Bytes that are no valid UTF-8
    become replacement characters.
    """
    docs = valid_text(docs.drop("chars", "tokens"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            pieces = [leaves(text.as_py() or "", leaf_chars) for text in batch.column("text")]
            found = [[tree([len(p) for p in some]) for some in pieces], [tree([len(encode(words, p)) for p in some]) for some in pieces]]
            for (name, kind), values in zip(TREE, found):
                batch = batch.append_column(name, pa.array(values, kind))
            yield batch

    return docs.mapInArrow(each, ", ".join([_fields(docs), "chars array<long>, tokens array<long>"]))


def _fields(docs: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)


def apply_edits(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` after the edits in their column ``edits``, with ``encoded_chars``, the number of characters encoded anew.

    ``docs`` has a text and its trees. ``edits`` is an array of structs (start,
    end, text): each replaces the characters from ``start`` to ``end`` of the
    text as the edits before it left it. Places beyond the text mean its end, a
    null replacement is empty, and null edits change nothing.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            texts, chars, tokens, encoded = (batch.column(n).to_pylist() for n in ("text", "chars", "tokens", "text"))
            for i, edits in enumerate(batch.column("edits").to_pylist()):
                encoded[i] = 0
                for one in edits or ():
                    if one and one["start"] is not None:
                        text = texts[i] or ""
                        start = min(max(one["start"], 0), len(text))
                        end = min(max(one["end"] if one["end"] is not None else start, start), len(text))
                        texts[i], n = edit(text, chars[i], tokens[i], start, end, one["text"] or "", lambda piece: len(encode(words, piece)))
                        encoded[i] += n
            for name, values in (("text", texts), ("chars", chars), ("tokens", tokens)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, batch.schema.field(name).type))
            yield batch.append_column("encoded_chars", pa.array(encoded, pa.int64()))

    docs = docs.drop("encoded_chars")
    return docs.mapInArrow(each, ", ".join([_fields(docs), "encoded_chars long"]))
