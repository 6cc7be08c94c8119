"""SHA-256 MinHash signatures, band buckets, near-duplicate pairs and story clusters.

Element ``i`` of a signature is the least SHA-256 hex digest of
``word + "_" + i`` over a text's distinct words; fixed-width hex sorts like
the 256-bit integer, so no big-number type is needed. Two texts share a band
bucket with probability J^w for band width w.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from inkstream.functions.text import col_of, word_set
from inkstream.session import checkpoint_root, ship_code

ship_code()


def _ranked_digests(words: list[str], i: int) -> tuple[np.ndarray, list[str]]:
    """The place of each word among the SHA-256 digests of ``word_i`` in order, and those digests."""
    end = f"_{i}".encode()
    digests = [sha256(word.encode() + end).hexdigest() for word in words]
    order = sorted(range(len(words)), key=digests.__getitem__)
    places = np.empty(len(words), np.int64)
    places[order] = np.arange(len(words))
    return places, [digests[n] for n in order]


def word_signatures(sets: pa.Array, num_hashes: int) -> pa.Array:
    """The signature of each list of words. Every distinct word is hashed once, however many lists hold it."""
    sizes = pc.fill_null(pc.list_value_length(sets), 0).to_numpy(zero_copy_only=False)
    words = pc.list_flatten(sets).dictionary_encode()
    filled = np.flatnonzero(sizes)
    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]]).astype(np.int64)
    found = np.empty((len(filled), num_hashes), object)
    for i in range(num_hashes if len(filled) else 0):
        places, digests = _ranked_digests(words.dictionary.to_pylist(), i)
        found[:, i] = [digests[n] for n in np.minimum.reduceat(places[words.indices.to_numpy()], starts)]
    out: list[list[str] | None] = [None if null else [] for null in sets.is_null().to_pylist()]
    for row, signature in zip(filled.tolist(), found.tolist()):
        out[row] = signature
    return pa.array(out, pa.list_(pa.string()))


def minhash_signature(words: str | Column, num_hashes: int = 10) -> Column:
    """Array of ``num_hashes`` least SHA-256 digests; [] for no words, null for null.

    Computed a batch of rows at a time: texts share most of their words, so this
    takes a small part of the hashing that an expression per row would do.
    """
    def signatures(sets: pa.Array) -> pa.Array:
        return word_signatures(sets, num_hashes)

    return F.arrow_udf(signatures, ArrayType(StringType()))(col_of(words))


def text_signature(text: str | Column, num_hashes: int = 10) -> Column:
    t = col_of(text)
    return F.when(t.isNotNull(), minhash_signature(word_set(t), num_hashes))


def band_buckets(signature: str | Column, num_hashes: int = 10, num_bands: int = 1) -> Column:
    """Array of band buckets: SHA-256 of each band's elements joined by ','.

    Band width is ``num_hashes // num_bands``; leftover elements are unused.
    """
    sig = col_of(signature)
    width = num_hashes // num_bands
    bands = [F.sha2(F.array_join(F.slice(sig, b * width + 1, width), ","), 256) for b in range(num_bands)]
    return F.when(sig.isNotNull(), F.array(*bands))


def explode_buckets(df: DataFrame, signature: str, keep, num_hashes: int = 10, num_bands: int = 1) -> DataFrame:
    """One row per record and band: ``band`` and ``bucket``."""
    return df.select(*keep, F.posexplode(band_buckets(signature, num_hashes, num_bands)).alias("band", "bucket")) \
             .withColumn("band", F.col("band").cast("int"))


def jaccard(a: str | Column, b: str | Column) -> Column:
    """Jaccard similarity of two distinct-word arrays."""
    x, y = col_of(a), col_of(b)
    shared = F.size(F.array_intersect(x, y))
    return shared / (F.size(x) + F.size(y) - shared)


def set_key(words: str | Column) -> Column:
    """A digest identifying a word set (order and repetition ignored)."""
    return F.sha2(F.array_join(F.array_sort(col_of(words)), " "), 256)


SHORTEST = 512  # bits of the shortest sketch
BITS_A_WORD = 8
MOVED_BITS_A_WORD = 4  # in sketches that are sent to their buckets: half the room, and few more pairs to verify
BLOCK = 65_536  # sets of one bucket that a task compares with as many others; sketches are sent once for each block
CHUNK = 2048  # sets compared in one matrix product
SMALL = 16  # buckets up to this size are compared pair by pair
SLOTS = 1 << 20  # most numbers that tell every task which sets are in a pair
WORD_SETS = 4096  # that a task keeps split while it verifies pairs


def parity_bits(words: str | Column, bits_a_word: int = BITS_A_WORD) -> Column:
    """Longs in which each word of a set flips one bit; there are at least ``bits_a_word`` for each, in a power of two.

    Two sets differ in at least as many words as these bits, so most unlike pairs
    are told apart without reading their words. Halves of a sketch joined by XOR
    are the sketch of half the length, so sketches of any two lengths compare.
    """
    def flipped(sets: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(sets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        lengths = np.maximum(SHORTEST, 1 << np.ceil(np.log2(np.maximum(sizes, 1) * bits_a_word)).astype(np.int64))
        ends = np.cumsum(lengths)
        words = pc.list_flatten(sets).dictionary_encode()
        codes = np.array([crc32(word.encode()) for word in words.dictionary.to_pylist()], np.int64)
        rows = np.repeat(np.arange(len(sets)), sizes)
        places, flips = np.unique((ends - lengths)[rows] + codes[words.indices.to_numpy()] % lengths[rows], return_counts=True)
        bits = np.zeros(lengths.sum(), bool)
        bits[places[flips % 2 == 1]] = True
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends // 64), pa.int32()), np.packbits(bits).view(np.int64))

    return F.arrow_udf(flipped, ArrayType(LongType()))(col_of(words))


class _Sketches:
    """Set sizes and parity bits of the rows of one batch, compared by row number."""

    def __init__(self, sizes: np.ndarray, bits: pa.ListArray, threshold: float):
        self.sizes, self.threshold = sizes, threshold
        self.longs = bits.flatten().to_numpy().view(np.uint64)
        self.lengths = bits.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.part = (1 - threshold) / (1 + threshold)  # of both sizes: the most words that only one of two alike sets has

    def folded(self, rows: np.ndarray, length: int) -> np.ndarray:
        """The sketches of these rows, shortened to ``length`` longs."""
        out = np.empty((len(rows), length), np.uint64)
        for own in np.unique(self.lengths[rows]):
            at = np.flatnonzero(self.lengths[rows] == own)
            full = self.longs[self.starts[rows[at]][:, None] + np.arange(own)]
            out[at] = np.bitwise_xor.reduce(full.reshape(len(at), own // length, length), axis=1)
        return out

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of rows, whether their sizes and whole sketches leave room for the threshold."""
        small, large = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        keep = small >= self.threshold * large - 1e-6
        shorter = np.minimum(self.lengths[a], self.lengths[b])
        for length in np.unique(shorter[keep]):
            at = np.flatnonzero(keep & (shorter == length))
            differing = np.bitwise_count(self.folded(a[at], length) ^ self.folded(b[at], length)).sum(axis=1, dtype=np.int64)
            keep[at] = differing <= (small + large)[at] * self.part + 1e-6
        return keep

    def _weighted(self, rows: np.ndarray, length: int, left: bool) -> np.ndarray:
        """Bits as numbers, with two more columns that make a product of rows positive if few enough bits differ."""
        bits = np.unpackbits(self.folded(rows, length).view(np.uint8), axis=1)
        spare = (bits.sum(axis=1, dtype=np.float32) - self.sizes[rows] * self.part) / 2
        ends = (-spare, np.ones(len(rows))) if left else (np.ones(len(rows)), -spare)
        return np.column_stack([bits, *ends]).astype(np.float32)

    def pairs(self, left: np.ndarray, right: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of alike rows, one from each side, or both from ``left``. Similar sizes meet a chunk at a time."""
        left = left[np.argsort(self.sizes[left], kind="stable")]
        other = left if right is None else right[np.argsort(self.sizes[right], kind="stable")]
        sizes = self.sizes[other]
        for i in range(0, len(left), CHUNK):
            a = left[i:i + CHUNK]
            first = i if right is None else np.searchsorted(sizes, self.sizes[a[0]] * self.threshold - 1e-6)
            last = np.searchsorted(sizes, self.sizes[a[-1]] / self.threshold + 1e-6, "right")
            for j in range(first, last, CHUNK):
                b = other[j:min(j + CHUNK, last)]
                enough = 1 << int(np.ceil(np.log2(max(SHORTEST, 2.5 * min(self.sizes[a[-1]], self.sizes[b[-1]])) / 64)))
                length = min(enough, self.lengths[a].min(), self.lengths[b].min())
                close = np.flatnonzero(self._weighted(a, length, True) @ self._weighted(b, length, False).T > -0.01)
                for k in range(0, len(close), 1 << 16):
                    x, y = np.divmod(close[k:k + (1 << 16)], len(b))
                    if right is None and i == j:
                        x, y = x[x < y], y[x < y]
                    keep = self.alike(a[x], b[y])
                    yield a[x[keep]], b[y[keep]]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, cut so that all rows of a key come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = pc.index(batch["key"], batch["key"][-1]).as_py()
        if held and (cut or held[-1]["key"][-1] != batch["key"][0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _alike_in_groups(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs (h1, h2) of ids whose sketches are alike, with their key, from rows (key, second, id, n, bits) sorted by key."""
    for table in _whole_groups(batches):
        key, second, ids = (table[name].to_numpy() for name in ("key", "second", "id"))
        sketches = _Sketches(table["n"].to_numpy().astype(np.int64), table["bits"].combine_chunks(), threshold)
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(np.append(starts, len(key)))
        few = np.repeat(counts <= SMALL, counts)
        found, size = [], 0
        for a, b in chain(_near_rows(key, few, sketches), *(
                _within(np.arange(start, start + count), second, sketches) for start, count in zip(starts[counts > SMALL], counts[counts > SMALL]))):
            found.append((np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), key[a]))
            size += len(a)
            if size > 1 << 20:
                yield _as_batch(found)
                found, size = [], 0
        if size:
            yield _as_batch(found)


def _near_rows(key: np.ndarray, few: np.ndarray, sketches: _Sketches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Alike rows of all small groups."""
    for step in range(1, min(SMALL, len(key))):
        a = np.flatnonzero(few[:-step] & (key[:-step] == key[step:]))
        keep = sketches.alike(a, a + step)
        yield a[keep], a[keep] + step


def _within(rows: np.ndarray, second: np.ndarray, sketches: _Sketches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Alike rows of one group: across its two blocks, or within its only one."""
    behind = second[rows]
    return sketches.pairs(rows[~behind], rows[behind] if behind.any() else None)


def _as_batch(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["h1", "h2", "key"])


def sketch(words: str | Column, bands: str | Column) -> list[Column]:
    """What a word set needs to find those like it: its size ``n``, short ``bits`` and the numbers of its ``buckets``."""
    buckets = F.transform(col_of(bands), lambda bucket, band: F.xxhash64(band, bucket))
    return [F.size(words).alias("n"), parity_bits(words, MOVED_BITS_A_WORD).alias("bits"), buckets.alias("buckets")]


def slot(*cols: str | Column) -> Column:
    """One of ``SLOTS`` numbers, for a first choice of rows that is small enough for every task."""
    return F.pmod(F.xxhash64(*cols), F.lit(SLOTS)).alias("slot")


def alike_sketches(sketches: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs (h1, h2) of ids in rows (id, n, bits, buckets) that may reach the Jaccard ``threshold``, with the ``key`` of a group that holds both.

    Texts in one language share their common words, so a few buckets hold a large
    part of all sets, and the words themselves hardly narrow the pairs down.
    Therefore sets meet in their buckets as short sketches (``parity_bits``), which
    NumPy compares by matrix products. A large bucket is split into blocks, and
    each pair of blocks is a group of its own, so no task holds more than two
    blocks. An id that comes more than once is compared once.
    """
    spark = sketches.sparkSession
    checkpoint_root(spark)
    bucket = F.explode("buckets").alias("bucket")
    large = (sketches.select(bucket).groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
             .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = (sketches.dropDuplicates(["id"]).select("id", "n", "bits", bucket).join(F.broadcast(large), "bucket", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod("id", "blocks").cast("int"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    grouped = placed.select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("key"),
                            (F.col("block") > F.col("other")).alias("second"), "id", "n", "bits")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _alike_in_groups(batches, threshold)

    # An explicit number of partitions keeps the comparisons spread: adaptive execution would merge these small ones.
    found = grouped.repartition(_spread_over(spark), "key").sortWithinPartitions("key").mapInArrow(alike, "h1 long, h2 long, key long")
    return found.groupBy("h1", "h2").agg(F.min("key").alias("key")).checkpoint()


def _spread_over(spark: SparkSession) -> int:
    return 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ends(pairs: DataFrame) -> DataFrame:
    """(id, key) of every set in ``pairs``, once for each group in which it meets another."""
    return pairs.select(F.explode(F.array("h1", "h2")).alias("id"), "key").distinct()


def _verified(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs that reach the threshold, from rows sorted by key: in each group its sets (h1, set_id, text), then its pairs (h1, h2)."""
    group, texts = None, {}

    @lru_cache(WORD_SETS)
    def words(of: int) -> frozenset[str]:
        return frozenset(texts[of][1].split(" "))

    for batch in batches:
        found = []
        for key, h1, h2, set_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            if key != group:
                group = key
                texts.clear()
                words.cache_clear()
            if h2 is None:
                texts[h1] = set_id, text
                continue
            a, b = words(h1), words(h2)
            shared = len(a & b)
            jaccard = shared / (len(a) + len(b) - shared)
            if jaccard >= threshold:
                found.append((*sorted((texts[h1][0], texts[h2][0])), jaccard))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["s1", "s2", "jaccard"])


def verified_pairs(pairs: DataFrame, texts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(s1, s2, jaccard) of the ``pairs`` from ``alike_sketches`` that reach the exact ``threshold``.

    ``texts`` (id, set_id, text) has the words of every paired set, joined by
    spaces; further and repeated rows do no harm. A text goes to the groups in
    which it has a partner, never along with each of its pairs.
    """
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _verified(batches, threshold)

    sets = texts.join(ends(pairs), "id").select("key", F.col("id").alias("h1"), F.lit(None).cast("long").alias("h2"), "set_id", "text")
    none = F.lit(None).cast("string")
    rows = sets.union(pairs.select("key", "h1", "h2", none, none)).repartition(_spread_over(pairs.sparkSession), "key")
    kind = texts.schema["set_id"].dataType.simpleString()
    return rows.sortWithinPartitions("key", F.col("h2").isNotNull(), "h1").mapInArrow(verified, f"s1 {kind}, s2 {kind}, jaccard double")


def similar_set_pairs(sets: DataFrame, threshold: float = 0.5, id_col: str = "set_id", words_col: str = "words",
                      bands_col: str = "bands") -> DataFrame:
    """Pairs of distinct word sets with Jaccard >= ``threshold`` that share a band bucket.

    Only pairs whose sketches leave room for the threshold are verified by their
    words, and the words of sets without such a pair are not moved. Words hold no spaces.
    """
    number = F.xxhash64(id_col).alias("id")
    pairs = alike_sketches(sets.select(number, *sketch(words_col, bands_col)), threshold)
    kept = sets.withColumn("slot", slot(number)).join(F.broadcast(ends(pairs).select(slot("id")).distinct()), "slot", "left_semi")
    return verified_pairs(pairs, kept.select(number, F.col(id_col).alias("set_id"), F.array_join(words_col, " ").alias("text")), threshold)
