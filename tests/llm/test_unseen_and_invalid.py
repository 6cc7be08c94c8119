"""Junk that no model has seen, bytes that are no text, and the end-of-text token. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkstream.llm import credentials, packing, quality, sanitising, scoring, token_counts
from tests.llm.test_operators import VOCABULARY, sentence


@pytest.mark.parametrize("clean", [100, 1000])
def test_random_letters_fail_beside_clean_texts(spark, clean):
    rng = random.Random(clean)
    texts = [" ".join(sentence(rng) for _ in range(rng.randint(8, 30))) for _ in range(clean)]
    sizes = [100, 200, 500, 2000, 20_000]
    texts += [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in sizes]
    docs = spark.createDataFrame([(i, t, "de") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.rate_documents(docs).where("kept").collect()}
    assert len(kept & set(range(clean))) >= 0.98 * clean and not kept & set(range(clean, len(texts)))
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_one_invalid_text_changes_no_other_result(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(sentence(rng) for _ in range(9)) + f" a{i % 3}@mail.example.com", "en") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    bad = spark.range(1).select(F.lit(99).cast("long").alias("doc_id"), F.unhex(F.lit("4120ff42c3")).cast("string").alias("text"), F.lit("en").alias("lang"))
    learn = F.col("doc_id") % 5 != 4  # 99 is none of those

    def results(table):
        yield sanitising.find_personal_data(table)
        yield credentials.find_credentials(table)
        yield packing.pack(table, VOCABULARY).groupBy("doc_id").agg(F.first("doc_tokens").alias("n"))
        yield token_counts.build_trees(table, VOCABULARY).select("doc_id", F.col("tokens")[1].alias("n"))
        yield quality.rate_documents(table).select("doc_id", *quality.COUNTS, "base_failed")
        yield scoring.score_documents(table, learn, VOCABULARY).select("doc_id", "n_tokens", "n_known", "base_score")

    for alone, together in zip(results(docs), results(docs.union(bad))):
        found = {r.doc_id: r for r in together.collect()}
        assert found.pop(99) is not None
        assert found == {r.doc_id: r for r in alone.collect()}


def test_packed_ids_are_those_of_the_published_tokenizer(spark):
    texts = ["a<|endoftext|>b", "<|endoftext|>", "x <|endoftext|> <|endoftext|>  y", "<|endoftext", " a  b\n\n", "é<|endoftext|>\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.pack(docs.repartition(6), VOCABULARY).collect()}
    assert found == {i: [*published.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
