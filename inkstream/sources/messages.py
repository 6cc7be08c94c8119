"""Message-topic sources.

Live topics are read with Spark's Kafka source. Recorded topics (Parquet
files with the Kafka source's columns) are read with the file source, as a
table or as a stream, so every job runs unchanged offline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")


def kafka_options(bootstrap_servers: str, username: str | None = None, password: str | None = None,
                  mechanism: str = "PLAIN") -> dict[str, str]:
    """Connection options for a plain or SASL_SSL broker; credentials come from the caller."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        module = "org.apache.kafka.common.security.plain.PlainLoginModule"
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": mechanism,
            "kafka.sasl.jaas.config": f'{module} required username="{username}" password="{password}";',
        })
    return opts


def read_messages(spark: SparkSession, topics: Sequence[str], bootstrap_servers: str,
                  starting_offsets: str = "earliest", stream: bool = True, **options: str) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    r = reader.format("kafka").option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
    for k, v in {**kafka_options(bootstrap_servers), **options}.items():
        r = r.option(k, v)
    return r.load()


def stream_files(spark: SparkSession, path: str, schema: str | StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or a folder of them as a stream.

    Each new file is picked up once; the checkpoint of the consuming query
    records which files were processed.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    head, slash, tail = path.rstrip("/").rpartition("/")
    return r.parquet(f"{head}{slash}{{{tail}}}")  # a pattern may match a file, which a plain path may not name


def read_message_files(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Recorded topic messages as a stream, from a Parquet file or a folder of them."""
    df = stream_files(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    return df if not topics else df.where(F.col("topic").isin(*topics))


