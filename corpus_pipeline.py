"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
before the next stage reads it. All but the last return rows of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstream.llm import decontamination, packing, quality, sanitising, simhash
from inkstream.llm.queries import vocabulary_file
from inkstream.session import run_folder
from inkstream.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return simhash.drop_near_duplicates(docs, width=3, bits=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.keep_clean(docs, read_table(spark, folder, "benchmark"))


def sanitised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data, and terms that reveal it, replaced."""
    return sanitising.find_personal_data(docs, sanitise=True)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2,048 tokens."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", sanitised_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``; each result is kept in the shared folder of the run."""
    docs, path = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
