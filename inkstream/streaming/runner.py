"""Starting streaming queries with checkpoints and running them to the end of their input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Process everything available, then stop.

    ``availableNow`` processes all input in rate-limited micro-batches and
    stops. Sources without that trigger (one-round-per-batch replays) run
    with a processing-time trigger until no new data arrives. A restart with
    the same checkpoint continues after the last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = w.trigger(processingTime="0 seconds").start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_job(writer: DataStreamWriter, checkpoint: str, trigger_seconds: int | None) -> StreamingQuery:
    """Start a job that looks for new input every ``trigger_seconds``; without it, run to the end of the input and stop."""
    if trigger_seconds is None:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=f"{trigger_seconds} seconds").start()
