"""Scores whole documents with a causal self-attention model over subword ids, beside word counts.

The model's vocabulary is the first part of a public byte-level one: single
bytes and the most common merges. A word's probability is a mixture of two: its
share of all training words, and what the attention model gives its subwords in
their context. Texts are lower-cased in A-Z, and the end of a text is a word of
its own.

Word counts cover all training documents. Only the words that make up a fixed
share of them, of which there can be no more than one over that share, are sent
to every executor; the rest find their counts through a join, in which no word
is common enough to make a task slow.

The weights are warmed up on a bounded number of windows. From there, every
partition trains on all windows of its texts, and the results are averaged. One
training text in ``ASIDE`` is kept from the attention model; how much that model
counts in the mixture is what makes these texts most probable.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.llm import attention
from inkstream.llm.tokens import PATTERN, encode
from inkstream.llm.words import LOWER, blocks, mix, span_hashes, split_words, valid_text
from inkstream.session import checkpoint_root, run_folder

SUBWORDS = 512
ASIDE = 16
SHARES = (0.0, 0.01, 0.02, 0.05, *(n / 10 for n in range(1, 10)), 0.95, 0.99)  # of the attention model, to choose from
END = 0  # stands for the end of a text among word hashes
SPACE_BYTES = b" \t\n\v\f\r"


def subwords(path: str) -> tiktoken.Encoding:
    """The first ``SUBWORDS`` entries of the rank file ``path``, loaded once in each Python process."""
    loaded = tiktoken.__dict__.setdefault("loaded_subwords", {})
    if path not in loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, islice(lines, SUBWORDS))}
        loaded[path] = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return loaded[path]


class Slots(NamedTuple):
    """Places of the subwords in the model's classes. All subwords of a class begin a word, or none does; neighbours begin alike."""

    place: np.ndarray  # of each subword
    used: np.ndarray  # whether a place has one
    size: np.ndarray  # its bytes
    begins: np.ndarray  # whether a class begins words


def slots(path: str) -> Slots:
    vocabulary = subwords(path)
    tokens = [vocabulary.decode_single_token_bytes(i) for i in range(vocabulary.n_vocab)]
    inside = np.array([token[:1] not in SPACE_BYTES for token in tokens])
    first = -(-int((~inside).sum()) // attention.INNER) * attention.INNER
    order = sorted(range(len(tokens)), key=lambda i: (inside[i], tokens[i]))
    places = np.arange(len(tokens)) + np.where(inside[order], first - int((~inside).sum()), 0)
    place, width = np.zeros(len(tokens), np.int64), -(-(int(places[-1]) + 1) // attention.INNER) * attention.INNER
    place[order] = places
    used, size = np.zeros(width, bool), np.zeros(width, np.int64)
    used[place], size[place] = True, [len(token) for token in tokens]
    return Slots(place, used, size, np.arange(0, width, attention.INNER) < first)


def encoded(column: pa.Array, path: str) -> Iterator[tuple]:
    """(first text, data, text bounds, places of the subwords, bounds in these) for runs of whole texts in lower case."""
    vocabulary, place = subwords(path), slots(path).place
    for first, data, bounds in blocks(column):
        data = LOWER[data]
        body = data.tobytes()
        ids = [encode(vocabulary, body[a:b].decode()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield first, data, bounds, place[np.array([i for some in ids for i in some], np.int64)], np.cumsum([0, *map(len, ids)])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all whole texts; each text ends with the word ``END``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0), 1 << 23):
                data = LOWER[data]
                words = split_words(data, bounds)
                word, n = np.unique(span_hashes(data, words.starts, words.ends).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([END, *word]), pa.array([len(bounds) - 1, *n])], ["word", "n"])

    return docs.select("text").mapInArrow(each, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def all_windows(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple]:
    """Batches of up to 128 windows, spread over each run of texts."""
    start = len(slots(path).used)
    for batch in batches:
        for _, _, _, ids, bounds in encoded(batch.column(0), path):
            if len(ids):
                inputs, targets, weight, _ = attention.windows(ids, bounds, start)
                step = -(-len(inputs) // 128)
                for n in range(step):
                    some = slice(n, None, step)
                    yield inputs[some], targets[some], weight[some]


def fit(docs: DataFrame, path: str, warm_texts: int = 2000, warm_steps: int = 400) -> dict[str, np.ndarray]:
    """Weights trained on ``docs``: a start from up to ``warm_texts`` texts, then the average over all partitions."""
    context = docs.sparkSession.sparkContext
    sample = pa.RecordBatch.from_arrays([pa.array([row.text for row in docs.where("text != ''").select("text").limit(warm_texts).collect()], pa.string())], ["text"])
    batches = list(all_windows(iter([sample]), path))
    start = attention.start_weights(slots(path).used)
    if not batches:
        return start
    order = np.random.default_rng(5).integers(0, len(batches), warm_steps)
    shared = context.broadcast(attention.train(start, (batches[i] for i in order)))

    def each(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [0]

        def counted() -> Iterator[tuple]:
            for batch in all_windows(found, path):
                seen[0] += len(batch[0])
                yield batch

        weights = attention.train(shared.value, counted(), rate=0.002)
        flat = np.concatenate([value.ravel() for value in weights.values()]).astype(np.float64) * seen[0]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % 64]), pa.array([seen[0]]), pa.array([flat.tobytes()])], ["part", "n", "weights"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(one) for one in group["weights"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "n": [group["n"].sum()], "weights": [total.tobytes()]})

    schema = "part long, n long, weights binary"
    rows = docs.select("text").mapInArrow(each, schema).groupBy("part").applyInPandas(add, schema).collect()  # 64 rows at most
    flat = sum(np.frombuffer(row.weights) for row in rows) / max(1, sum(row.n for row in rows))
    out, at = {}, 0
    for name, value in shared.value.items():
        out[name], at = flat[at : at + value.size].reshape(value.shape).astype(np.float32), at + value.size
    return out


def word_scores(weights: dict, data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, id_bounds: np.ndarray, path: str) -> tuple:
    """(words, log10 probability of each under the attention model) for a run of texts.

    That of a word is the product over its subwords, given that a word begins,
    times the chance that the next one begins after them.
    """
    words = split_words(data, bounds)
    where = slots(path)
    own, begin = attention.score(weights, ids, id_bounds, where.begins)
    starts = np.cumsum([0, *where.size[ids]])[:-1]
    word = np.searchsorted(words.ends, starts, "right")  # white space belongs to the word after it
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(id_bounds))
    real = word < len(words.starts)
    real[real] &= words.rows[word[real]] == text[real]  # the rest is white space at the end of a text
    word, own, begin = word[real], own[real], begin[real]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    total = np.bincount(word, own, len(words.starts))
    opening = np.where(where.begins[ids[real][first] // attention.INNER], begin[first], 0)
    after = np.append(np.where(words.rows[1:] == words.rows[:-1], opening[1:], 0), 0) if len(first) else opening
    return words, total - opening + after


def attention_share(aside: DataFrame, counts: DataFrame, total: float, weights: dict, path: str) -> float:
    """The one of ``SHARES`` under which the texts ``aside`` are most probable; 0.1 if they have no words.

    Word counts are taken without those of ``aside``. Words are gathered by their
    probability under the attention model to a hundredth of its log10.
    """
    shared = aside.sparkSession.sparkContext.broadcast(weights)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds, ids, id_bounds in encoded(batch.column(0), path):
                words, lp = word_scores(shared.value, data, bounds, ids, id_bounds, path)
                hashes = span_hashes(data, words.starts, words.ends).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.rint(100 * lp).astype(np.int64))], ["word", "lp"])

    found = aside.select("text").mapInArrow(each, "word long, lp long").groupBy("word", "lp").agg(F.count("*").alias("times")).checkpoint()
    own = found.groupBy("word").agg(F.sum("times").alias("own"))
    left = total - (own.agg(F.sum("own")).first()[0] or 0)
    p = (F.col("n") - F.col("own") + 0.5) / F.lit(left)
    rows = found.join(own.join(counts, "word").select("word", p.alias("p")), "word")
    attended = F.pow(F.lit(10.0), F.col("lp") / 100)
    fits = rows.agg(*[F.sum(F.col("times") * F.log10((1 - share) * F.col("p") + share * attended + 1e-300)) for share in SHARES]).first()
    return 0.1 if fits[0] is None else SHARES[int(np.argmax(fits))]


def score_documents(docs: DataFrame, learn: Column, path: str, common: float = 1e-5) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Rows for which ``learn`` is true are the training documents. ``base_score``
    is the log10 probability of the words from their counts plus one half, and
    ``score`` mixes the attention model's into each word's probability, by the
    share that suits training texts set aside. ``path`` is a rank file that every executor can read. A
    null text is empty: its end alone is scored. Bytes that are no valid UTF-8
    count as replacement characters. Repeated rows count each.
    """
    docs, spark = valid_text(docs), docs.sparkSession
    checkpoint_root(spark)
    training = docs.where(learn)
    counts_path = run_folder(spark, "word-counts")
    word_counts(training).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    n_train, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_train + 0.5 * (distinct + 1)
    often = (F.col("n") >= common * n_train) | (F.col("word") == END)
    frequent = sorted(counts.where(often).collect())  # at most 1 / common words can be so frequent
    kept_aside = F.xxhash64("text") % ASIDE == 0
    weights = fit(training.where(~kept_aside), path)
    mixed = attention_share(training.where(kept_aside), counts, total, weights, path)
    shared = spark.sparkContext.broadcast((np.array([row.word for row in frequent], np.int64), np.array([row.n for row in frequent], np.int64), weights))
    kind = f"word long, row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, attention double, base double, score double, known long, tokens long"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, weights = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, data, bounds, ids, id_bounds in encoded(batch.column(1), path):
                texts = len(bounds) - 1
                words, lp = word_scores(weights, data, bounds, ids, id_bounds, path)
                hashes = span_hashes(data, words.starts, words.ends).view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                frequent = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                p = (n[at[frequent]] + 0.5) / total
                end = np.log10((n[known == END].sum() + 0.5) / total)
                of = words.rows[frequent]
                base = np.bincount(of, np.log10(p), texts) + end
                score = np.bincount(of, np.log10((1 - mixed) * p + mixed * 10.0 ** lp[frequent]), texts) + end
                rows = row + np.arange(texts)
                row += texts
                yield pa.RecordBatch.from_pydict({  # the text's own row, dealt anywhere, with all that is known of it here
                    "word": mix(rows.astype(np.uint64)).view(np.int64), "row": rows, "doc_id": batch.column(0).slice(first, texts), "attention": pa.nulls(texts, pa.float64()),
                    "base": base, "score": score, "known": np.bincount(of, minlength=texts) + int((known == END).any()), "tokens": np.bincount(words.rows, minlength=texts) + 1})
                rare = ~frequent
                k = int(rare.sum())
                yield pa.RecordBatch.from_pydict({
                    "word": hashes[rare], "row": rows[words.rows[rare]], "doc_id": pa.nulls(k, batch.column(0).type), "attention": lp[rare],
                    "base": pa.nulls(k, pa.float64()), "score": pa.nulls(k, pa.float64()), "known": pa.nulls(k, pa.int64()), "tokens": pa.nulls(k, pa.int64())})

    p = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total)
    attended = F.pow(F.lit(10.0), F.col("attention"))
    found = docs.select("doc_id", "text").mapInArrow(each, kind).join(counts.where(~often), "word", "left")
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum(F.coalesce("known", (F.coalesce("n", F.lit(0)) > 0).cast("long"))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), F.sum(F.coalesce("base", F.log10(p))).alias("base_score"),
        F.sum(F.coalesce("score", F.log10((1 - mixed) * p + mixed * attended))).alias("score")).drop("row")
