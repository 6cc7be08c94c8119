"""Modified Kneser-Ney models of character n-grams, counted by Spark and kept in sorted arrays.

Characters are UTF-16 code units, so that those of every script are told apart;
the few beyond the first 65,536 take two. An n-gram of order 4 is the 64-bit
number that its units spell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.llm.words import PAD, blocks

BITS = 16


class Order(NamedTuple):
    """One order's n-grams in rising order with their log2 probabilities, and its contexts with their back-off weights."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_back: np.ndarray


def grams(data: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that lie within one text, and each text's bounds in them."""
    body = data[:-PAD]
    sizes = (body & 0xC0 != 0x80).astype(np.int64) + (body >= 0xF0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    units = np.frombuffer(body.tobytes().decode().encode("utf-16-le"), "<u2")
    codes = np.zeros(max(0, len(units) - order + 1), np.uint64)
    for n in range(order):
        codes = codes << np.uint64(BITS) | units[n : n + len(codes)]
    inside = np.ones(len(codes), bool)
    for n in range(1, order):  # n-grams that start within the last units of a text would run into the next one
        ends = bounds[1:] - n
        inside[ends[(ends >= 0) & (ends < len(codes))]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return codes[inside], before[np.minimum(bounds, len(codes))]


def count_grams(docs: DataFrame, order: int = 4) -> DataFrame:
    """(lang, gram, n) over all whole texts, with the 64 bits of each n-gram as a long; a null lang is a language of its own."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                texts = batch.column(1).filter(pa.array([x == lang for x in langs]))
                for _, data, bounds in blocks(texts, 1 << 22):
                    found, n = np.unique(grams(data, bounds, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(found)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return docs.select(F.col("lang").cast("string"), "text").mapInArrow(each, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(found: np.ndarray, counts: np.ndarray, order: int = 4) -> list[Order]:
    """The model of one language from its n-grams of the highest order, whose lower orders follow from them.

    Lower orders count in how many different contexts an n-gram ends. Discounts
    come from how many n-grams were seen once, twice, three and four times.
    """
    levels = []
    for k in range(order, 0, -1):
        levels.append((found, counts))
        found, counts = np.unique(found & ((1 << BITS * (k - 1)) - 1), return_counts=True)
    model: list[Order] = []
    for keys, n in reversed(levels):
        n1, n2, n3, n4 = (max(1, int((n == i).sum())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.9, 1.9, 2.9])
        discount = discounts[np.minimum(n, 3)]
        contexts, which = np.unique(keys >> BITS, return_inverse=True)
        total, spared = np.bincount(which, n), np.bincount(which, discount)
        lower = np.exp2(log_p(model, keys & ((1 << BITS * len(model)) - 1))) if model else np.full(len(keys), 2.0**-BITS)
        back = np.maximum(spared, 1e-9) / total
        model.append(Order(keys, np.log2((n - discount) / total[which] + back[which] * lower), contexts, np.log2(back)))
    return model


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_p(model: list[Order], codes: np.ndarray) -> np.ndarray:
    """log2 of each n-gram's last character given those before it; unseen n-grams back off to the next order."""
    if not model:
        return np.full(len(codes), -float(BITS))
    top = model[-1]
    at, known = _find(top.grams, codes)
    out = top.log_p[at]
    if not known.all():
        rest = codes[~known]
        context, seen = _find(top.contexts, rest >> BITS)
        out[~known] = np.where(seen, top.log_back[context], 0) + log_p(model[:-1], rest & ((1 << BITS * (len(model) - 1)) - 1))
    return out
