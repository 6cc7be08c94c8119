"""Removes personal data, and the terms that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
form. Other terms can reveal them: a name that stands beside one address again
and again. How much a term reveals is measured over the corpus as its pointwise
mutual information with the address, against the information that the address
itself carries: at 1, the term occurs nowhere else. Terms above a threshold are
generalised wherever they stand.

Each context of a term counts once, however many copies of it there are. Two
places are one context if the least hash of the words around them is the same,
or if they are the same mention in copies of one text. An edited copy differs
from the others in one of the two at most, unless it was edited in both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.llm.words import ALNUM, LOWER, PAD, blocks, likeness, span_hashes, split_words, sums, valid_text
from inkstream.operators.graph import connected_components
from inkstream.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which spares the search inside long runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every kind needs an @ or four digits, so that most texts need no search.
MARK = np.zeros(256, np.int64)
MARK[list(b"0123456789")] = 1
MARK[ord("@")] = 4
SPAN = "array<struct<kind:string,start:long,end:long>>"
AROUND = 8  # words on each side of a span


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long words are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by kind and then start."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def scan(column: pa.Array) -> Iterator[tuple]:
    """(first text, data, bounds, words, hashes, {text: spans}) for runs of whole texts."""
    for first, data, bounds in blocks(column):
        lower = LOWER[data]
        words = split_words(lower, bounds, ALNUM)
        marked = np.flatnonzero(sums(MARK[data[:-PAD]], bounds) >= 4)
        spans = {row: found for row in marked.tolist() if (found := personal_spans(data[bounds[row] : bounds[row + 1]].tobytes().decode()))}
        yield first, data, bounds, words, span_hashes(lower, words.starts, words.ends), spans


def characters(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """For each byte of a text, and its end, how many characters begin before it."""
    return np.concatenate([[0], np.cumsum(data[start:end] & 0xC0 != 0x80)])


def contexts(docs: DataFrame) -> DataFrame:
    """(entity, term, context, mention) for each word near a personal span.

    They are hashes of the span's text, of the word and of its surroundings, and
    one that the same mention of the entity has in copies of the text.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds, words, hashes, spans in scan(batch.column(0)):
                rows = []
                alike = likeness(hashes, words.rows, len(bounds) - 1) if spans else []
                for row, found in spans.items():
                    mentions: Counter[int] = Counter()
                    low, high = np.searchsorted(words.rows, [row, row + 1])
                    begins = characters(data, bounds[row], bounds[row + 1])
                    starts = begins[words.starts[low:high] - bounds[row]]
                    text = data[bounds[row] : bounds[row + 1]].tobytes().decode()
                    for _, a, b in found:
                        first, last = low + np.searchsorted(starts, [a, b])
                        near = np.concatenate([hashes[max(low, first - AROUND) : first], hashes[last : min(high, last + AROUND)]]).view(np.int64)
                        entity = hash_text(text[a:b].lower())
                        mentions[entity] += 1
                        mention = hash_text(f"{alike[row]} {mentions[entity]}")
                        for term in np.unique(near).tolist():
                            rows.append((entity, term, int(min(near[near != term], default=0)), mention))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["entity", "term", "context", "mention"])

    return docs.select("text").mapInArrow(each, "entity long, term long, context long, mention long")


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode() + bytes(PAD), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data) - PAD])).view(np.int64)[0])


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(term, n) over all words of ``docs`` for the sorted hashes ``terms``; term 0 counts every word."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value, 0
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                data = LOWER[data]
                words = split_words(data, bounds, ALNUM)
                hashes = span_hashes(data, words.starts, words.ends).view(np.int64)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                counts += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
                total += len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array([0, *wanted]), pa.array([total, *counts])], ["term", "n"])

    return docs.select("text").mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _in_blocks(terms: DataFrame, size: int) -> Iterator[np.ndarray]:
    held = []
    for row in terms.toLocalIterator():
        held.append(row.term)
        if len(held) == size:
            yield np.sort(np.array(held))
            held = []
    if held:
        yield np.sort(np.array(held))


def revealing_terms(docs: DataFrame, threshold: float = 0.9, least_contexts: int = 3, terms_at_once: int = 1_000_000) -> DataFrame:
    """(term, disclosure): hashes of words that reveal an entity, and the share of its information that they reveal.

    A pair counts from ``least_contexts`` different contexts on.
    """
    checkpoint_root(docs.sparkSession)
    pair = ["entity", "term"]
    near = contexts(docs).groupBy(*pair, "context", "mention").agg(F.count("*").alias("n")).checkpoint()
    for kind in ("context", "mention"):  # a pair has no more contexts than values of either kind
        enough = near.select(*pair, kind).distinct().groupBy(*pair).count().where(F.col("count") >= least_contexts)
        near = near.join(enough.select(*pair), pair, "left_semi")
    near = near.withColumn("id", F.xxhash64(F.lit("context"), *pair, "context")).checkpoint()
    parts = connected_components(near.select(F.col("id").alias("src"), F.xxhash64(F.lit("mention"), *pair, "mention").alias("dst")))
    pairs = (near.join(parts, "id").groupBy(*pair, "component").agg(F.sum("n").alias("n"))
             .groupBy(*pair).agg(F.count("*").alias("contexts"), F.sum("n").alias("together")).where(F.col("contexts") >= least_contexts).checkpoint())
    found = docs.sparkSession.createDataFrame([], "term long, disclosure double")
    for terms in _in_blocks(pairs.select("term").distinct(), terms_at_once):
        counts = term_counts(docs, terms).checkpoint()
        words = counts.where("term = 0").first().n
        # log P(entity | term) - log P(entity), over -log P(entity): 1 if the term stands nowhere else
        alone = -F.log(F.col("together") / F.lit(float(words)))
        reveals = (F.log(F.least(F.col("together") / F.col("n"), F.lit(1.0))) + alone) / alone
        found = found.union(pairs.join(counts.where("term != 0"), "term").groupBy("term").agg(F.max(reveals).alias("disclosure")).where(F.col("disclosure") >= threshold))
    return found


def find_personal_data(docs: DataFrame, sanitise: bool = False, threshold: float = 0.9, terms_at_once: int = 1_000_000) -> DataFrame:
    """(doc_id, spans) for every document, or with ``sanitise`` the rows of ``docs`` with the spans replaced by their kind.

    Spans are (kind, start, end) in characters: base kinds in the order of
    ``KINDS``, then revealing words as ``term`` where they touch no other span.
    A null text has no spans and stays null; bytes that are no valid UTF-8 count
    as replacement characters. With ``sanitise``, a column
    ``n_chars`` is brought up to date.
    """
    docs = valid_text(docs)
    context = docs.sparkSession.sparkContext
    blocks_of_terms = [context.broadcast(t) for t in _in_blocks(revealing_terms(docs, threshold, terms_at_once=terms_at_once).select("term"), terms_at_once)]
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def all_spans(column: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
        for _, data, bounds, words, hashes, spans in scan(column):
            told = np.zeros(len(hashes), bool)
            for shared in blocks_of_terms:
                terms = shared.value
                at = np.minimum(np.searchsorted(terms, hashes.view(np.int64)), len(terms) - 1)
                told |= terms[at] == hashes.view(np.int64)
            by_row: dict[int, list[int]] = {}
            for word in np.flatnonzero(told).tolist():
                by_row.setdefault(int(words.rows[word]), []).append(word)
            for row in range(len(bounds) - 1):
                base = spans.get(row, [])
                if row not in by_row:
                    yield base
                    continue
                begins = characters(data, bounds[row], bounds[row + 1])
                places = ((int(begins[words.starts[w] - bounds[row]]), int(begins[words.ends[w] - bounds[row]])) for w in by_row[row])
                yield base + [("term", a, b) for a, b in places if not any(a < y and x < b for _, x, y in base)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in all_spans(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, names = batch.column("text"), batch.schema.names
            texts = [replace(text.as_py(), spans) if spans else text.as_py() for text, spans in zip(column, all_spans(column))]
            batch = batch.set_column(names.index("text"), batch.schema.field("text"), pa.array(texts, column.type))
            if "n_chars" in names:
                sizes = pa.array([None if text is None else len(text) for text in texts], batch.schema.field("n_chars").type)
                batch = batch.set_column(names.index("n_chars"), batch.schema.field("n_chars"), sizes)
            yield batch

    if sanitise:
        return docs.mapInArrow(replaced, docs.schema)
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {doc_type}, spans {SPAN}")


def replace(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; where spans overlap, the one that starts first names them all."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])
