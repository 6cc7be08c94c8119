"""Finds test items that training documents quote, whole, edited or paraphrased.

Rare word n-grams of the items are the seeds: a document that has one is
aligned with the item around it (Smith-Waterman over words), and the share of
the item that the alignment covers is the score. An n-gram is rare if its words
would seldom meet by chance, judged from how often each occurs in the documents;
counting the n-gram itself would hide the passages that were copied most.

Items are taken in blocks of bounded size, each with one pass over the
documents, so nothing that grows is sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from inkstream.llm.words import ALNUM, LOWER, blocks, mix, span_hashes, split_words

SEED_WORDS = 3
MATCH, MISS, GAP = 2, -1, -1


class Items(NamedTuple):
    """A block of test items: item ``i`` has the word hashes ``words[bounds[i]:bounds[i + 1]]``."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray


class Seeds(NamedTuple):
    """Rare n-grams in rising order of their hash, with the place in ``Items.words`` where each starts."""

    hashes: np.ndarray
    places: np.ndarray


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes, bounds) of lower-cased words without punctuation, for runs of whole texts."""
    for first, data, bounds in blocks(column):
        data = LOWER[data]
        words = split_words(data, bounds, ALNUM)
        yield first, span_hashes(data, words.starts, words.ends), np.searchsorted(words.rows, np.arange(len(bounds)))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(words) - SEED_WORDS + 1), np.uint64)
    for n in range(SEED_WORDS):
        out = mix(out + words[n : n + len(out)])
    return out


def item_blocks(benchmark: DataFrame, words_at_once: int) -> Iterator[Items]:
    """All items with a text, in blocks of about ``words_at_once`` words."""
    ids, parts, held = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if held >= words_at_once:
            yield Items(ids, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
            ids, parts, held = [], [], 0
        ids.append(row.item_id)
        parts += [hashes for _, hashes, _ in word_hashes(pa.array([row.text]))]
        held += len(parts[-1])
    if ids:
        yield Items(ids, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))


def word_shares(docs: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """The share of all words in ``docs`` that each of the sorted hashes ``wanted`` has, at least that of half a word."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        counts = np.zeros(len(wanted) + 1, np.int64)  # the last is the number of all words
        for batch in batches:
            for _, hashes, _ in word_hashes(batch.column(0)):
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                counts[:-1] += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
                counts[-1] += len(hashes)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "n"])

    counts = np.zeros(len(wanted) + 1)
    for row in docs.select("text").mapInArrow(each, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return np.maximum(counts[:-1], 0.5) / max(counts[-1], 1)


def rare_seeds(docs: DataFrame, items: Items, chance: float, at_least: int = 3) -> Seeds:
    """The items' n-grams that random words would form at most ``chance`` times a word, and each item's rarest in any case."""
    wanted, which = np.unique(items.words, return_inverse=True)
    if not len(wanted):
        return Seeds(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    share = np.log(word_shares(docs, wanted))[which]
    hashes = seed_hashes(items.words)
    expected = sum((share[n : n + len(hashes)] for n in range(SEED_WORDS)), np.zeros(len(hashes)))
    item = np.searchsorted(items.bounds, np.arange(len(hashes)), "right") - 1
    inside = np.arange(len(hashes)) + SEED_WORDS <= items.bounds[item + 1]
    order = np.lexsort((expected, ~inside, item))
    rank = np.empty(len(hashes), np.int64)
    rank[order] = np.arange(len(hashes)) - items.bounds[item[order]]
    places = np.flatnonzero(inside & ((expected <= np.log(chance)) | (rank < at_least)))
    places = places[np.argsort(hashes[places], kind="stable")]
    return Seeds(hashes[places], places)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """(share of the item that the best local alignment covers, where in ``text`` it ends)."""
    steps = np.arange(len(text) + 1) * -GAP
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISS))
        row = np.maximum.accumulate(new + steps) - steps
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best / (MATCH * len(item)), end


def find_items(hashes: np.ndarray, bounds: np.ndarray, items: Items, seeds: Seeds, maybe: np.ndarray, least: float) -> dict[tuple[int, int], tuple[float, int]]:
    """(text, item) -> (score, word that the best alignment ends at) for the texts of one block."""
    found = seed_hashes(hashes)
    hits = np.flatnonzero(maybe[found & np.uint64(len(maybe) - 1)])
    first, last = np.searchsorted(seeds.hashes, found[hits]), np.searchsorted(seeds.hashes, found[hits], "right")
    at = np.repeat(hits, last - first)
    places = seeds.places[np.arange(len(at)) - np.repeat(np.cumsum(last - first) - last, last - first)]
    text = np.searchsorted(bounds, at, "right") - 1
    item = np.searchsorted(items.bounds, places, "right") - 1
    start = at - (places - items.bounds[item])  # where the item would begin
    out: dict[tuple[int, int], tuple[float, int]] = {}
    done: dict[tuple[int, int], int] = {}
    for n in np.lexsort((start, item, text)).tolist():
        if at[n] + SEED_WORDS > bounds[text[n] + 1]:
            continue  # runs into the next text
        key, size = (int(text[n]), int(item[n])), int(items.bounds[item[n] + 1] - items.bounds[item[n]])
        if start[n] < done.get(key, -size):
            continue  # an earlier alignment has covered this place
        slack = size // 2
        low, high = max(int(start[n]) - slack, int(bounds[key[0]])), min(int(start[n]) + size + 2 * slack, int(bounds[key[0] + 1]))
        done[key] = int(start[n]) + slack
        score, end = align(items.words[items.bounds[key[1]] : items.bounds[key[1] + 1]], hashes[low:high])
        if score >= max(least, out.get(key, (0,))[0]):
            out[key] = score, low + end - int(bounds[key[0]])
    return out


def _over_blocks(docs: DataFrame, benchmark: DataFrame, chance: float, words_at_once: int) -> Iterator:
    context = docs.sparkSession.sparkContext
    for items in item_blocks(benchmark, words_at_once):
        seeds = rare_seeds(docs, items, chance)
        maybe = np.zeros(1 << 22, bool)
        maybe[seeds.hashes & np.uint64(len(maybe) - 1)] = True
        yield context.broadcast((items, seeds, maybe))


def quoted_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, chance: float = 1e-6, words_at_once: int = 1_000_000) -> DataFrame:
    """(doc_id, item_id, score, end_word) for every document and test item that it quotes.

    ``score`` is the share of the item that its best alignment with the document
    covers, ``least`` or more; ``end_word`` is where that alignment ends. Null
    and empty texts quote nothing, and items of under three words are too short
    to be told from chance. Repeated rows are each reported.
    """
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, score double, end_word long"
    item_kind = to_arrow_type(benchmark.schema["item_id"].dataType)

    def over(shared) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, seeds, maybe = shared.value
            for batch in batches:
                for first, hashes, bounds in word_hashes(batch.column(1)):
                    found = find_items(hashes, bounds, items, seeds, maybe, least)
                    rows = batch.column(0).take(pa.array([first + text for text, _ in found], pa.int64()))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": rows, "item_id": [items.ids[item] for _, item in found],
                        "score": pa.array([score for score, _ in found.values()], pa.float64()), "end_word": pa.array([end for _, end in found.values()], pa.int64())},
                        pa.schema([("doc_id", rows.type), ("item_id", item_kind), ("score", pa.float64()), ("end_word", pa.int64())]))

        return docs.select("doc_id", "text").mapInArrow(each, schema)

    return reduce(DataFrame.union, map(over, _over_blocks(docs, benchmark, chance, words_at_once)), docs.sparkSession.createDataFrame([], schema))


def keep_clean(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, chance: float = 1e-6, words_at_once: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` that quote no test item, with all their columns."""
    kept = docs
    for shared in _over_blocks(docs, benchmark, chance, words_at_once):
        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, seeds, maybe = shared.value
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for first, hashes, bounds in word_hashes(batch.column("text")):
                    clean[[first + text for text, _ in find_items(hashes, bounds, items, seeds, maybe, least)]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(each, docs.schema)
    return kept
