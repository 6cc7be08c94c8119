"""Packs token streams into training sequences, in document order, with the least padding and truncation.

A sequence may end where a document ends, where a sentence ends (at a cost), or
at some places within a long sentence (at a higher cost). The cuts
of a stream are chosen together: the best cost up to a cut is the least, over
the cuts at most one sequence before it, of that cut's cost plus the padding
between them. These least values come from a queue whose costs only rise, so
each cut is handled in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from inkstream.llm.tokens import encode, encoder, token_bytes
from inkstream.llm.words import valid_text

PIECE = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> np.ndarray:
    """Indices into ``places`` of the chosen cuts, first and last included.

    ``places`` rises from 0 in steps of at most ``size``; ``costs`` is what
    cutting at each place costs besides the padding.
    """
    at, extra = places.tolist(), costs.tolist()
    best, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost of a cut plus its place, its index): places only rise, so the least stays in front
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        least, back[i] = queue[0]
        best[i] = least + size - here + extra[i]
        value = best[i] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return np.array(chosen[::-1])


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, sentence_cost: int, word_cost: int,
               apart: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut and what each cut costs; no two neighbours are more than ``apart`` ids apart."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = sentence_cost
    cost[doc_ends] = 0
    cost[0] = cost[-1] = 0
    places = np.flatnonzero(cost >= 0)
    for gap in np.flatnonzero(np.diff(places) > apart):
        cost[places[gap] + apart : places[gap + 1] : apart] = word_cost
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def pack(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1, sentence_cost: int = 8, word_cost: int = 64,
         stream_tokens: int = 1 << 20) -> DataFrame:
    """Pieces of documents (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``vocabulary`` is a rank file that every executor can read. Each document's
    ids are followed by ``end_id``, so an empty or null text is one id. ``ids``
    holds little-endian unsigned 32-bit values. Every partition is packed on its
    own, about ``stream_tokens`` at a time, so nothing is shuffled and only a
    partition's last sequence can be short. Repeated rows are packed each. Bytes
    that are no valid UTF-8 count as replacement characters.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        ends_sentence = np.array([token.endswith((b".", b"!", b"?", b"\n")) for token in token_bytes(vocabulary)])
        sequence = TaskContext.get().partitionId() << 33
        kind = None
        names, arrays, starts, held = [], [], [0], 0  # documents of the stream; the first may have begun before it
        skipped = 0  # ids of the first document that earlier sequences hold

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal names, arrays, starts, held, sequence, skipped
            stream = np.concatenate(arrays)[skipped:]
            begins, finish = np.array(starts[:-1]) - skipped, np.array(starts[1:]) - skipped
            places, costs = cut_places(stream, finish, ends_sentence, sentence_cost, word_cost)
            cuts = places[best_cuts(places, costs, size)]
            if not last:
                cuts = cuts[:-1]  # the last sequence may still grow
            points = np.union1d(cuts, np.clip(begins, 0, cuts[-1]))
            a, b = points[:-1], points[1:]
            doc = np.searchsorted(begins, a, "right") - 1
            which = np.searchsorted(cuts, a, "right") - 1
            data = stream.astype("<u4").tobytes()
            out = pa.RecordBatch.from_arrays(
                [pa.array([names[d] for d in doc], kind), pa.array(a - begins[doc]), pa.array(b - a), pa.array([data[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist())], pa.binary()),
                 pa.array((finish - begins)[doc]), pa.array(sequence + which), pa.array(a - cuts[which])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            first = int(np.searchsorted(finish, cuts[-1], "right"))  # the first document with ids left
            names, arrays = names[first:], arrays[first:]
            skipped = int(cuts[-1] - begins[first]) if names else 0
            starts = [0, *np.cumsum([len(x) for x in arrays]).tolist()]
            held = starts[-1] - skipped
            return out

        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(words, text.as_py(), special=True), end_id], np.uint32)
                names.append(name.as_py())
                arrays.append(ids)
                starts.append(starts[-1] + len(ids))
                held += len(ids)
                if held >= stream_tokens:
                    yield flush(last=False)
        if names:
            yield flush(last=True)

    return valid_text(docs.select("doc_id", "text")).mapInArrow(each, PIECE.format(docs.schema["doc_id"].dataType.simpleString()))
