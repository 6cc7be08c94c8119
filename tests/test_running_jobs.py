"""Jobs that keep running pick up what is recorded while they run."""

from pyspark.sql import functions as F

from inkstream import tables
from inkstream.plans import feeds, jobs, streams
from inkstream.sources.messages import read_message_files, stream_files


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_stored_headline_history_equals_the_whole_one(spark, sf001, tmp_path):
    responses = tables.read_table(spark, sf001, tables.FEED_RESPONSES)
    times = sorted(r.received_at for r in responses.select("received_at").collect())
    first, second = times[len(times) // 3], times[2 * len(times) // 3]
    at = F.col("received_at")
    run = f"{tmp_path}/run"

    def add(part):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/responses")

    add(responses.where(at < first))
    stream = stream_files(spark, f"{tmp_path}/responses", responses.schema)
    query = jobs.headline_history_job(stream, lambda: tables.read_table(spark, sf001, tables.FEED_REQUESTS), run, trigger_seconds=1)
    try:
        query.processAllAvailable()
        for part in (responses.where((at >= first) & (at < second)), responses.where(at >= second)):
            add(part)
            query.processAllAvailable()
    finally:
        query.stop()
    columns = ("url", "version", "title", "valid_from", "valid_to", "occurrences")
    assert rows(jobs.stored_history(spark, run), *columns) == rows(feeds.headline_history(spark, sf001), *columns)


def test_sample_and_buckets_follow_new_messages(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    messages = tables.topic_messages(spark, folder, tables.SEARCH_TOPIC)
    messages.where("offset % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/messages")

    def stream():
        return read_message_files(spark, f"{tmp_path}/messages")

    running = [streams.running_reservoir_job(stream(), f"{tmp_path}/sample", show=False, trigger_seconds=1), streams.lsh_bucket_job(stream(), f"{tmp_path}/lsh", trigger_seconds=1)]
    try:
        for query in running:
            query.processAllAvailable()
        messages.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(f"{tmp_path}/messages")
        for query in running:
            query.processAllAvailable()
            assert query.isActive
    finally:
        for query in running:
            query.stop()
    columns = ("partition", "offset", "band", "title", "bucket")
    assert rows(spark.read.parquet(f"{tmp_path}/lsh/buckets"), *columns) == rows(streams.lsh_bucket_stream(spark, folder), *columns)
    last = spark.read.parquet(f"{tmp_path}/sample/sample")
    last = last.where(F.col("batch_id") == last.select(F.max("batch_id")).scalar())
    assert rows(last, "partition", "offset") == rows(streams.running_reservoir_stream(spark, folder), "partition", "offset")
