"""Sinks: topics, JSON-lines files, console, document collections and keyed tables.

Writes made from ``foreachBatch`` go to a folder named after the batch id and
overwrite it, so replaying a micro-batch after a failure rewrites the same
files instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.operators.documents import latest_by_key
from inkstream.sources.messages import kafka_options

BATCH_COLUMN = "batch_id"


def message_rows(df: DataFrame, topics: Sequence[str], value_fields: Sequence[str] | None = None,
                 key_col: str | None = None) -> DataFrame:
    """``topic``, ``key`` and JSON ``value`` rows, one per input row and topic (nulls written out)."""
    fields = list(value_fields or df.columns)
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    out = df.select(key.alias("key"), value.alias("value"))
    return out.withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))


def write_messages(df: DataFrame, topics: Sequence[str], key_col: str | None = None,
                   value_fields: Sequence[str] | None = None, bootstrap_servers: str | None = None,
                   path: str | None = None, **options: str) -> None:
    """Publish a table to one or more topics.

    With ``bootstrap_servers`` the rows go to Kafka; otherwise to ``path`` as
    Parquet files partitioned by topic (a recorded topic readable by
    ``read_message_files``).
    """
    rows = message_rows(df, topics, value_fields, key_col)
    if bootstrap_servers:
        w = rows.write.format("kafka")
        for k, v in {**kafka_options(bootstrap_servers), **options}.items():
            w = w.option(k, v)
        w.save()
    elif path:
        rows.write.mode("append").partitionBy("topic").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or path")


def batch_writer(path: str, fmt: str = "parquet", transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``.

    The batch folder is overwritten, so a replayed batch replaces its own
    output and never duplicates it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def topic_batch_writer(path: str, topics: Sequence[str], key_col: str | None = None,
                       value_fields: Sequence[str] | None = None, bootstrap_servers: str | None = None,
                       **options: str):
    """A ``foreachBatch`` function publishing each micro-batch to topics.

    Kafka delivery is at-least-once; the offline target is idempotent per batch.
    """
    if bootstrap_servers:
        def publish(batch: DataFrame, batch_id: int) -> None:
            write_messages(batch, topics, key_col, value_fields, bootstrap_servers=bootstrap_servers, **options)
        return publish
    return batch_writer(path, "parquet", lambda b: message_rows(b, topics, value_fields, key_col))


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Everything written by a batch writer (with its ``batch_id`` column)."""
    r = spark.read.format(fmt)
    if schema:
        r = r.schema(schema)
    return r.load(path)


def write_collection(batch: DataFrame, batch_id: int, target: str, **options: str) -> None:
    """Append one micro-batch of documents to a collection, once per batch id.

    With ``options['format'] == 'mongodb'`` the connector is used (its
    upsert on ``_id`` makes replays idempotent); offline the documents are
    JSON files readable by a collection scan.
    """
    fmt = options.pop("format", "json")
    if fmt == "json":
        batch.write.mode("overwrite").json(f"{target}/{BATCH_COLUMN}={batch_id}")
    else:
        w = batch.write.format(fmt).mode("append")
        for k, v in options.items():
            w = w.option(k, v)
        w.save()


def search_index_options(id_col: str, **options: str) -> dict[str, str]:
    """Connector options for writing whole documents under the id in ``id_col``."""
    return {"es.mapping.id": id_col, "es.write.operation": "index", **options}


def write_search_index(docs: DataFrame, index: str, id_col: str, **options: str) -> None:
    """Write documents to a live search index, each replacing the one with its id (needs the search engine's Spark connector)."""
    docs.write.format("org.elasticsearch.spark.sql").options(**search_index_options(id_col, **options)).mode("append").save(index)


def latest_rows(changes: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Compact a changelog: the latest row per key by ``order``."""
    order_cols = [c if isinstance(c, str) else c for c in order]
    return latest_by_key(changes, list(keys), order_cols)


def write_console(stream: DataFrame, mode: str = "append", checkpoint: str | None = None):
    """Print every micro-batch untruncated (for watching a job, not for delivery)."""
    w = stream.writeStream.format("console").option("truncate", "false").outputMode(mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


def for_each_batch(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
                   sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"):
    """Run a batch transform on each micro-batch and hand the result to ``sink`` with the batch id.

    Sinks that write under the batch id (``batch_writer``, ``write_collection``)
    make a replayed batch idempotent.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        sink(transform(batch), batch_id)

    return (stream.writeStream.outputMode(mode).foreachBatch(run)
                  .option("checkpointLocation", checkpoint).start())


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed folder (``batch_id=<n>`` holding Spark's success marker), ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        prefix = f"{BATCH_COLUMN}="
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)
