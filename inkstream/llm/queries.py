"""Runnable jobs over the corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm import credentials, decontamination, dialogue_repair, packing, quality, repeats, sanitising, scoring, sharding, simhash, token_counts, warc
from inkstream.llm.digests import ordered_digests
from inkstream.session import run_folder
from inkstream.tables import read_table


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sizes, "doc_id", shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "home_shard")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives without repeated payloads, then read back."""
    path = run_folder(spark, "archives")
    warc.write_archives(warc.resolve_revisits(warc.page_records(read_table(spark, folder, "pages"))), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2,048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    rated = quality.rate_documents(read_table(spark, folder, "documents"))
    return rated.select("doc_id", *quality.COUNTS, "base_failed", "kept", "lang", "bits")


def quoted_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and how much of it."""
    return decontamination.quoted_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document: the number of spans of each of ``kinds``, a digest of those and a list of all."""
    def of(*some: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*some))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data by kind, and where it and the terms that reveal it stand."""
    return _span_report(sanitising.find_personal_data(read_table(spark, folder, "documents")), sanitising.KINDS)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's passwords, keys and tokens by kind, and where they stand."""
    return _span_report(credentials.find_credentials(read_table(spark, folder, "documents")), credentials.BASE_KINDS)


def recount_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, encoded_chars, n_chars) of documents with ``edits``, counted again only where they were edited."""
    counted = token_counts.build_trees(docs.select("doc_id", "text", "edits"), vocabulary_file())
    before = counted.withColumn("tokens_before", F.col("tokens")[1])
    after = token_counts.apply_edits(before, vocabulary_file())
    return after.select("doc_id", "tokens_before", F.col("tokens")[1].alias("tokens_after"), "encoded_chars", F.col("chars")[1].alias("n_chars"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its passages of 100 bytes or more that stand earlier."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under models that learn from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = scoring.score_documents(read_table(spark, folder, "documents"), ~held_out, vocabulary_file())
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation of ``conversations`` (conv_id): the faults of its ``turns``, what their repair costs, its edits and a digest of the result.

    Conversations without turns are sound and empty.
    """
    spark = turns.sparkSession
    path = run_folder(spark, "conversations")
    dialogue_repair.find_faults(turns).write.parquet(f"{path}/faults")
    faults = spark.read.parquet(f"{path}/faults")
    dialogue_repair.plan_repairs(faults).write.parquet(f"{path}/repairs")
    repairs = spark.read.parquet(f"{path}/repairs")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_number"), F.lit(0))
    counted = faults.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
                                            F.count_if("misplaced").alias("illegal"))
    lines = dialogue_repair.apply_repairs(faults, repairs).where("edit != 'D'").select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    found = (conversations.select("conv_id").distinct().join(counted, "conv_id", "left").join(repairs, "conv_id", "left")
             .join(ordered_digests(lines, "conv_id", "step", "line", "\n"), "conv_id", "left"))
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
