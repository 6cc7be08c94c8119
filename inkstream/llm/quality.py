"""Quality rules: word and line counts, and perplexity bands under a character model of each language.

A text is rejected if it is too short, repeats itself too much, or if its
perplexity under its language's own model is too high or too low. What counts
as too high or low follows from the language's texts: the middle of their
perplexities, how far they usually lie from it, and how much a text of that
length varies by chance. A model has never seen the texts that it judges: each
language's texts are split in two halves, most edited copies together, and each
half is judged by the other one's model. Every different text counts in the models
and in the bands, but its exact copies do not, so that a text that is copied often
does not become the measure of all others; every row is judged.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.llm import ngrams
from inkstream.llm.words import PAD, SPACES, blocks, likeness, mix, span_hashes, split_words, sums, valid_text
from inkstream.session import checkpoint_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
MODELS_AT_ONCE = 1 << 28  # bytes of models in memory together; a larger one is alone
#: The bands leave room for quotations in other languages; scrambled or random letters lie far outside.
WIDTH, NOISE = 16.0, 1.0


def repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a window of three words that its text has twice or more."""
    out = np.zeros(len(hashes), bool)
    if len(hashes) < 3:
        return out
    window = mix(mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]) + mix(rows[:-2].astype(np.uint64))
    inside = np.flatnonzero(rows[:-2] == rows[2:])
    order = inside[np.argsort(window[inside], kind="stable")]
    same = window[order[1:]] == window[order[:-1]]
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for n in range(3):
        out[found + n] = True
    return out


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def rule_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block, and its ``likeness``."""
    words = split_words(data, bounds)
    body, n = data[:-PAD], len(bounds) - 1
    solid = ~np.isin(body, list(SPACES))
    hashes = span_hashes(data, words.starts, words.ends)
    repeated = repeated_words(hashes, words.rows)
    texts = (body[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]))
    return [np.bincount(words.rows, minlength=n), sums(solid & (body & 0xC0 != 0x80), bounds), sums(SYMBOL[body], bounds),
            np.fromiter(map(duplicate_lines, texts), np.int64, n), np.bincount(words.rows[repeated], minlength=n),
            likeness(hashes, words.rows, n)]


def language(docs: DataFrame) -> Column:
    return F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("lang")


def half_of(lang: Column, alike: Column) -> Column:
    """A language's name and 0 or 1, which every copy of a text shares."""
    return F.concat(lang, F.pmod(alike, F.lit(2)).cast("string"))


def digest(text: bytes) -> bytes:
    """What only exact copies of a text share."""
    return blake2b(text, digest_size=16).digest()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(lang, text) of every different text of each language, once; ``lang`` names the half. Texts are packed on their way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in blocks(batch.column(1)):
                words = split_words(data, bounds)
                alike = likeness(span_hashes(data, words.starts, words.ends), words.rows, len(bounds) - 1)
                texts = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                packed = [pa.array([change(text) for text in texts], pa.binary()) for change in (digest, lambda text: zlib.compress(text, 1))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(alike), *packed], ["lang", "alike", "same", "packed"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(zlib.decompress, batch.column(1).to_pylist()), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["lang", "text"])

    marked = docs.select(language(docs), "text").mapInArrow(pack, "lang string, alike long, same binary, packed binary")
    once = marked.groupBy(half_of(F.col("lang"), F.col("alike")).alias("lang"), "same").agg(F.first("packed").alias("packed"))
    return once.select("lang", "packed").mapInArrow(unpack, "lang string, text string")


def models(docs: DataFrame) -> DataFrame:
    """(lang, model) of both halves of every language in ``docs``, fitted on all distinct texts; a null lang counts as an empty one."""

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        found = group["gram"].to_numpy().view(np.uint64)
        order = np.argsort(found)
        model = ngrams.fit(found[order], group["n"].to_numpy()[order])
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "model": [pickle.dumps([tuple(order) for order in model])]})

    return ngrams.count_grams(distinct_texts(docs)).groupBy("lang").applyInPandas(fit, "lang string, model binary")


def assess(docs: DataFrame, fitted: DataFrame, bands: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Counts, ``bits`` a character and their number for each document; with ``bands``, the rows of ``docs`` that pass instead.

    Languages are taken some at a time, each with one pass over its documents.
    """
    spark = docs.sparkSession
    langs = sorted(row.lang for row in docs.select(language(docs)).distinct().collect())
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "lang", "half", *COUNTS, "same", "base_failed", "n_grams", "bits"]
    schema = f"doc_id {doc_type}, lang string, half string, {', '.join(f'{c} long' for c in COUNTS)}, same binary, base_failed boolean, n_grams long, bits double"

    def over(some: list[str]) -> DataFrame:
        shared = spark.sparkContext.broadcast({row.lang: row.model for row in fitted.where(F.col("lang").isin([lang + half for lang in some for half in "01"])).collect()})

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = {lang: [ngrams.Order(*order) for order in pickle.loads(model)] for lang, model in shared.value.items()}
            for batch in batches:
                langs = np.array([lang or "" for lang in batch.column("lang").cast(pa.string()).to_pylist()], object)
                for lang in dict.fromkeys(langs.tolist()):
                    part = batch.filter(pa.array(langs == lang))
                    for first, data, bounds in blocks(part.column("text")):
                        counts = rule_counts(data, bounds)
                        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED * counts[0])
                        codes, ends = ngrams.grams(data, bounds, 4)
                        n, half = ends[1:] - ends[:-1], counts[5] & 1
                        log_p, judge = np.zeros(len(codes)), np.repeat(1 - half, n)
                        for other in (0, 1):
                            log_p[judge == other] = ngrams.log_p(known.get(f"{lang}{other}", []), codes[judge == other])
                        total = np.concatenate([[0], np.cumsum(-log_p)])
                        halves = [f"{lang}{side}" for side in half.tolist()]
                        bits = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(n, 1)
                        rows = part.slice(first, len(n))
                        if bands is None:
                            same = pa.array([digest(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([lang] * len(n), pa.string()), pa.array(halves, pa.string()), *map(pa.array, counts[:-1]), same, *map(pa.array, (failed, n, bits))], columns)
                        else:
                            middle, spread = np.array([bands.get(one, (0.0, 0.0)) for one in halves]).reshape(-1, 2).T
                            yield rows.filter(pa.array(~failed & (np.abs(bits - middle) <= WIDTH * np.sqrt(spread**2 + NOISE**2 / np.maximum(n, 1)))))

        part = docs.where(language(docs).isin(some))
        return part.mapInArrow(each, docs.schema) if bands is not None else part.select("doc_id", "lang", "text").mapInArrow(each, schema)

    sizes = {row.lang: row.size for row in fitted.groupBy(F.expr("left(lang, length(lang) - 1)").alias("lang")).agg(F.sum(F.octet_length("model")).alias("size")).collect()}
    groups: list[list[str]] = [[]]
    for lang in langs:
        if groups[-1] and sum(sizes.get(one, 0) for one in [*groups[-1], lang]) > MODELS_AT_ONCE:
            groups.append([])
        groups[-1].append(lang)
    return reduce(DataFrame.union, map(over, groups))


def language_bands(assessed: DataFrame) -> DataFrame:
    """(half, middle, spread): the median of ``bits`` over texts that pass the counts, and the median distance from it.

    Exact copies of a text count once. There are two rows for each language, few enough to send to every executor.
    """
    sound = assessed.where("not base_failed").groupBy("half", "same").agg(F.max("bits").alias("bits"))
    middle = sound.groupBy("half").agg(F.percentile_approx("bits", 0.5, 10_000).alias("middle"))
    away = sound.join(F.broadcast(middle), "half").withColumn("away", F.abs(F.col("bits") - F.col("middle")))
    return away.groupBy("half").agg(F.first("middle").alias("middle"), F.percentile_approx("away", 0.5, 10_000).alias("spread"))


def rate_documents(docs: DataFrame) -> DataFrame:
    """Every document's counts, ``bits`` a character under its language's model, and whether it is ``kept``.

    A null text counts as an empty one and fails, as does any text of under 50
    words. Bytes that are no valid UTF-8 count as replacement characters.
    Repeated rows are judged each.
    """
    docs = valid_text(docs)
    checkpoint_root(docs.sparkSession)
    assessed = assess(docs, models(docs).checkpoint()).checkpoint()
    allowed = F.lit(WIDTH) * F.sqrt(F.col("spread") ** 2 + F.lit(NOISE**2) / F.greatest("n_grams", F.lit(1)))
    within = F.abs(F.col("bits") - F.col("middle")) <= allowed
    return (assessed.join(F.broadcast(language_bands(assessed)), "half", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop("middle", "spread", "same", "half"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``rate_documents`` keeps, with all their columns; texts are read again, never shuffled."""
    docs = valid_text(docs)
    checkpoint_root(docs.sparkSession)
    fitted = models(docs).checkpoint()
    found = {row.half: (row.middle, row.spread) for row in language_bands(assess(docs, fitted).checkpoint()).collect()}
    return assess(docs, fitted, found)
