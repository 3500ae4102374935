"""The serving job: published stats and users that follow the live feed until it is stopped.

Landed history is taken up first.  Each micro-batch of messages then renews the tables, which equal a full
recompute over history and feed together at every moment (see :mod:`pacetrail.plans.current_tables`).
Invalid messages are set aside.  Started again, the job goes on where it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacetrail.operators.feed import accepted, decoded_messages, refused
from pacetrail.plans.incremental import IncrementalRefresh
from pacetrail.sources.feed import spread_messages


def take_up_history(history: DataFrame, root: str) -> None:
    """Add landed history (rows as text) to the tables under ``root``; files taken up before are skipped."""
    IncrementalRefresh(history.sparkSession, root).run(history, f"{root}/quarantine/history")


def start_serving(messages: DataFrame, root: str, processing_time: str = "5 seconds") -> StreamingQuery:
    """Keep the tables under ``root`` current from a stream of feed messages; runs until the returned query is stopped."""
    tables = IncrementalRefresh(messages.sparkSession, root).tables

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Messages are decoded once; only the text of invalid ones is needed after that.
        decoded = decoded_messages(spread_messages(batch)).withColumn("value", F.when(~F.col("_ok"), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            refused(decoded).write.mode("overwrite").parquet(f"{root}/quarantine/feed/batch_id={batch_id}")
            tables.add(accepted(decoded), f"batch {batch_id}")
        finally:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/_checkpoint")
    return writer.trigger(processingTime=processing_time).start()
