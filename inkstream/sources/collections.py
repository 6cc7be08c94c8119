"""Document-collection sources: Extended JSON exports or a live collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.json import is_object
from inkstream.operators.documents import object_id, parse_doc


def read_collection(spark: SparkSession, source: str, fmt: str = "text", **options: str) -> DataFrame:
    """Full scan of a collection: ``doc`` text plus ``oid`` and ``valid``.

    ``fmt="text"`` reads an export with one Extended JSON document per line;
    any other format (for example ``mongodb`` with the connector installed)
    is read with ``options`` and each row is rendered back to JSON text.
    """
    if fmt == "text":
        docs = spark.read.text(source).select(F.col("value").alias("doc"))
    else:
        r = spark.read.format(fmt)
        for k, v in options.items():
            r = r.option(k, v)
        raw = r.load(source) if source else r.load()
        docs = raw.select(F.to_json(F.struct("*")).alias("doc"))
    return docs.select(object_id(parse_doc("doc")).alias("oid"), F.coalesce(is_object("doc"), F.lit(False)).alias("valid"),
                       "doc")
