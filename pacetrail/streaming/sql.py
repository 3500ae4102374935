"""A caller's SQL over each micro-batch of decoded feed events."""

from __future__ import annotations

from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from pacetrail.operators.feed import rejected_messages, typed_messages
from pacetrail.sources.feed import spread_messages
from pacetrail.streaming.runner import run_available

# Columns of the micro-batch table: message identity, then the typed event.
STREAM_ACTIVITY_COLUMNS = [
    "topic", "feed_partition", "msg_offset", "user_id", "name", "time", "activity_group_id",
    "activity_type", "lat", "lon", "zip", "city",
]


def stream_activity_sql(messages: DataFrame, query: str, out_dir: str, quarantine_dir: str, checkpoint: str,
                        args: dict[str, Any] | None = None, processing_time: str = "5 seconds", view: str = "activity") -> None:
    """Every ``processing_time``, decode the new messages and run ``query`` over them as ``view``.

    Results go to ``out_dir``/batch_id=N and undecodable or invalid messages
    to ``quarantine_dir``/batch_id=N, both overwritten on a retry; bad
    messages never stop the stream.  Redeliveries are kept: the table holds
    what arrived.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected_messages(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
            typed_messages(batch).select(*STREAM_ACTIVITY_COLUMNS).createOrReplaceTempView(view)
            result = batch.sparkSession.sql(query, args=args or None)
            result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_available(messages.writeStream.foreachBatch(each_batch), checkpoint, processing_time)


def read_batches(spark, out_dir: str) -> DataFrame:
    """All micro-batch results written by :func:`stream_activity_sql`, without the batch column."""
    return spark.read.parquet(out_dir).drop("batch_id")
