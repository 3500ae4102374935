"""Running a stream to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and return once all input available now is processed.

    Without ``processing_time`` the stream runs with ``availableNow`` and
    stops by itself; with it, a processing-time trigger runs until the input
    is drained and the query is then stopped.  Either way progress is in the
    checkpoint, so the next start resumes where this one ended.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime=processing_time).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
