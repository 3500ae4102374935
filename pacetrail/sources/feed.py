"""The message feed: raw messages with their topic, partition and offset.

A message's identity is (topic, feed_partition, msg_offset); a redelivery
repeats a message exactly.  Readers work on Parquet snapshots of a consumed
feed, on folders of such files as a stream, or on a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.schemas import FEED_MESSAGE

IDENTITY = ["topic", "feed_partition", "msg_offset"]
FEED_COLUMNS = ["msg_offset", "topic", "feed_partition", "publish_ts", "value"]


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(FEED_MESSAGE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topics: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed straight from Kafka (needs the spark-sql-kafka package)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows as feed messages: the value as text, key ignored."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("topic"),
        F.col("partition").alias("feed_partition"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("value"),
    )


def spread_messages(messages: DataFrame) -> DataFrame:
    """Hash-distribute a batch of messages by identity when it has fewer partitions than cores.

    A micro-batch read from one file, or from a topic with few partitions,
    would otherwise be decoded by a few tasks.  Hashing on identity is
    deterministic, so a retried task sees the same messages.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores, *IDENTITY)
    return messages


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity; among differing copies the earliest publish_ts wins.

    A grouped min over (publish_ts, value) keeps the aggregation partial on
    the map side, so a much-redelivered message costs one row per task.
    """
    first = F.min(F.struct("publish_ts", "value")).alias("first")
    return messages.groupBy(*IDENTITY).agg(first).select(
        "msg_offset", "topic", "feed_partition", F.col("first.publish_ts").alias("publish_ts"), F.col("first.value").alias("value")
    )
