"""Text features with MLlib: tokens, hashed term frequencies, TF-IDF and LSH.

Transformers are fitted once with a fixed seed and can be saved, so a stream
is transformed with the same model a table was.
"""

from __future__ import annotations

from pyspark.ml.feature import (BucketedRandomProjectionLSH, HashingTF, IDF, IDFModel, MinHashLSH,
                                Tokenizer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1024


def tokenize(df: DataFrame, col: str = "content", out: str = "words") -> DataFrame:
    """Lower-case and split at every single ASCII whitespace character.

    Leading and inner empty tokens stay, trailing ones are dropped. Null
    text gives a null token list.
    """
    present = df.where(F.col(col).isNotNull())
    absent = df.where(F.col(col).isNull()).withColumn(out, F.lit(None).cast("array<string>"))
    return Tokenizer(inputCol=col, outputCol=out).transform(present).unionByName(absent)


def hashed_tf(df: DataFrame, words: str = "words", out: str = "tf", num_features: int = NUM_FEATURES) -> DataFrame:
    """Term counts in a fixed-width vector indexed by MurmurHash3 (seed 42) of each term."""
    return HashingTF(inputCol=words, outputCol=out, numFeatures=num_features).transform(df)


def explode_nonzero(df: DataFrame, vec: str, keep, index_out: str = "term_index", value_out: str = "count") -> DataFrame:
    """One row per non-zero entry, read from the indices and values that a sparse vector stores."""
    stored = F.unwrap_udt(F.col(vec))
    places = F.coalesce(stored["indices"], F.transform(stored["values"], lambda _, i: i))
    rows = df.select(*keep, F.inline(F.arrays_zip(places, stored["values"])).alias(index_out, value_out))
    return rows.where(F.col(value_out) != 0)


def fit_idf(df: DataFrame, tf: str = "tf", out: str = "tfidf") -> IDFModel:
    """Fit IDF weights ln((N + 1) / (df + 1)) on a static table."""
    return IDF(inputCol=tf, outputCol=out).fit(df)


def has_terms(vec: str) -> Column:
    return F.exists(F.unwrap_udt(F.col(vec))["values"], lambda x: x != 0)


def minhash_lsh(df: DataFrame, vec: str = "tf", num_tables: int = 5, seed: int = 42, out: str = "hashes",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """MinHash values over the non-zero feature indices (Jaccard).

    An all-zero vector has no MinHash; those rows get null hashes instead of
    failing the job.
    """
    model = MinHashLSH(inputCol=vec, outputCol=out, numHashTables=num_tables, seed=seed).fit(df.limit(1))
    full = array_to_vector(F.array_repeat(F.lit(1.0), num_features))  # stands in for a vector without terms
    hashed = model.transform(df.withColumn("_terms", F.col(vec)).withColumn(vec, F.when(has_terms(vec), F.col(vec)).otherwise(full)))
    flat = F.when(has_terms("_terms"), F.transform(F.col(out), lambda v: vector_to_array(v)[0]))
    return hashed.select(*[F.col("_terms").alias(vec) if c == vec else c for c in df.columns], flat.alias(out))


def random_projection_lsh(df: DataFrame, vec: str = "tfidf", bucket_length: float = 2.0, num_tables: int = 3,
                          seed: int = 42, out: str = "buckets") -> DataFrame:
    """Bucket numbers floor(v·r / bucket_length) for random unit vectors r (Euclidean LSH)."""
    model = BucketedRandomProjectionLSH(inputCol=vec, outputCol=out, bucketLength=bucket_length,
                                        numHashTables=num_tables, seed=seed).fit(df.limit(1))
    flat = F.transform(F.col(out), lambda v: vector_to_array(v)[0])
    return model.transform(df).withColumn(out, flat)


def idf_weights(model: IDFModel) -> Column:
    """The fitted IDF weights as a constant array (one entry per feature)."""
    return F.array(*[F.lit(float(x)) for x in model.idf.toArray()])
