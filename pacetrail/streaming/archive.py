"""Feed archive: land every message's raw text in the history and cached folders.

Each micro-batch keeps the earliest copy of a message and leaves out those that earlier
batches have landed, by looking them up in the ranges of offsets landed so far; so a message is
landed once, however late it or its copies arrive.  Batches are written to ``batch_id=N`` folders
before the stream commits its offsets, so a retried batch overwrites its own files, and a
failure stops the query instead of skipping ahead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacetrail.plans.ingestion import land_message_index, land_messages
from pacetrail.sources.feed import distinct_messages
from pacetrail.streaming.runner import run_available


#: Offsets are looked up by block of 2^16, and no range goes beyond its block.
BLOCK_BITS = 16


def _block() -> Column:
    return F.shiftright("msg_offset", BLOCK_BITS).alias("block")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of distinct messages as unbroken ranges: topic, feed_partition, block, first and last.

    A feed read in order gives a few ranges per batch, however many messages it has.
    """
    keys = ["topic", "feed_partition", "block"]
    numbered = messages.select("topic", "feed_partition", _block(), "msg_offset").withColumn(
        "run", F.col("msg_offset") - F.row_number().over(Window.partitionBy(*keys).orderBy("msg_offset")))
    return numbered.groupBy(*keys, "run").agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).drop("run")


def not_landed(batch: DataFrame, ranges: str, batch_id: int) -> DataFrame:
    """The messages of ``batch`` whose offsets no earlier batch has in the folder ``ranges``."""
    if batch_id == 0:
        return batch
    landed = batch.sparkSession.read.parquet(ranges).where(F.col("batch_id") < batch_id).alias("landed")
    message = batch.select("*", _block()).alias("message")
    same_block = [F.col(f"message.{c}") == F.col(f"landed.{c}") for c in ("topic", "feed_partition", "block")]
    inside = F.col("message.msg_offset").between(F.col("landed.first"), F.col("landed.last"))
    return message.join(landed, [*same_block, inside], "left_anti").drop("block")


def archive_feed(messages: DataFrame, root: str, checkpoint: str, processing_time: str | None = None) -> None:
    """Land the stream under ``root``/history and ``root``/cached; index it under ``root``/index and /ranges."""
    folders = [f"{root}/history", f"{root}/cached"]

    def land(batch: DataFrame, batch_id: int) -> None:
        distinct = distinct_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        new = not_landed(distinct, f"{root}/ranges", batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_messages(new, folders, batch_id)
            land_message_index(new, f"{root}/index", batch_id)
            offset_ranges(new).write.mode("overwrite").parquet(f"{root}/ranges/batch_id={batch_id}")
        finally:
            new.unpersist()
            distinct.unpersist()

    run_available(messages.writeStream.foreachBatch(land), checkpoint, processing_time)
