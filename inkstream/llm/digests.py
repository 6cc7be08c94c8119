"""SHA-256 digests of ordered groups of lines, without holding a group in memory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 16


def _kind(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def joined_pieces(rows: DataFrame, key: str, order: str, line: str, separator: str) -> DataFrame:
    """``rows`` with runs of lines that follow each other within a key joined to one line.

    Runs come from a range partitioning by key and order, so a key with very
    many lines is spread over tasks and leaves few long lines.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, lines, chars = None, None, [], 0
        for batch in batches:
            out = []
            for name, place, text in zip(*(column.to_pylist() for column in batch.columns)):
                if lines and (name != at or chars > PIECE_CHARS):
                    out.append((at, first, separator.join(lines)))
                    lines, chars = [], 0
                if not lines:
                    at, first = name, place
                lines.append(text)
                chars += len(text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), batch.schema.types)], [key, order, line])
            kinds = batch.schema.types
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((at, first, separator.join(lines)), kinds)], [key, order, line])

    dealt = rows.select(key, order, line).repartitionByRange(key, order).sortWithinPartitions(key, order)
    return dealt.mapInArrow(each, f"{key} {_kind(rows, key)}, {order} {_kind(rows, order)}, {line} string")


def ordered_digests(rows: DataFrame, key: str, order: str, line: str, separator: str) -> DataFrame:
    """(key, sha256): lower-case hex digest of each key's lines in order, joined by ``separator``.

    A digest is a sequential computation, so each key's lines pass through one
    task, one by one.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            out = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or name != at:
                    if digest is not None:
                        out.append((at, digest.hexdigest()))
                    at, digest = name, sha256()
                else:
                    digest.update(separator.encode())
                digest.update(text.encode())
            kind = batch.schema.types[0]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in out], kind), pa.array([value for _, value in out])], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], kind), pa.array([digest.hexdigest()])], [key, "sha256"])

    dealt = rows.repartition(key).sortWithinPartitions(key, order).select(key, F.col(line))
    return dealt.mapInArrow(each, f"{key} {_kind(rows, key)}, sha256 string")
