"""Ingestion jobs: wire-format history files, replays, feed landing and compaction."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.functions.wire import encode_event
from pacetrail.schemas import WIRE_FIELDS
from pacetrail.sources.feed import IDENTITY

# History files roll over at about this many bytes.
TARGET_FILE_BYTES = 120_000_000
# Events per file of users' history, about as many bytes.
ROWS_PER_FILE = 500_000
# Topic that replayed history is published to.
REPLAY_TOPIC = "activity_batch"


def write_user_history(rows: DataFrame, path: str, typed: bool = True) -> None:
    """Write events as JSON lines: many users per file, each user's lines together in time order.

    Ranges of (user_id, time) make up the files, so these are balanced even
    when one user dominates, and reading them in name order yields every
    user's lines contiguously and in time order.  There are more files, not
    larger ones, for more rows, so no task ever sorts more than about
    ``ROWS_PER_FILE``.  Columns missing from ``rows`` are written as absent fields.
    """
    cols = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in WIRE_FIELDS]
    # Counting, finding the ranges and writing all need the rows; they are computed once.
    wired = rows.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(wired.count() / ROWS_PER_FILE))
        ordered = wired.repartitionByRange(files, "user_id", "time").sortWithinPartitions("user_id", "time")
        ordered.select(encode_event(typed).alias("value")).write.mode("overwrite").text(path)
    finally:
        wired.unpersist()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a folder with the file each came from."""
    return spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"))


def write_compressed_lines(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with text lines, each task's in their order, in gzip files of about ``ROWS_PER_FILE``.

    Wire events shrink to about an eighth.  A compressed file is read by one task, hence the bound on its lines.
    """
    lines.write.mode("overwrite").option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE).text(path)


def replay_messages(history: DataFrame) -> DataFrame:
    """One message per landed row: the nine wire fields as JSON strings, text exactly as landed.

    No shuffle is involved, so each task sends its file's rows in order.
    """
    return history.select(encode_event(typed=False).alias("value"))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = REPLAY_TOPIC) -> None:
    """Send each row's value to a Kafka topic without a key (needs the spark-sql-kafka package)."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def land_messages(messages: DataFrame, folders: list[str], batch_id: int) -> None:
    """Land each message's raw value as one text line under every folder, in gzip files in ``batch_id=N``.

    A retried batch overwrites its own files, so nothing lands twice.  Text
    files cannot hold a null line, so a null value lands as an empty line.
    """
    lines = messages.select(F.coalesce(F.col("value"), F.lit("")).alias("value"))
    for folder in folders:
        write_compressed_lines(lines, f"{folder}/batch_id={batch_id}")


def land_message_index(messages: DataFrame, folder: str, batch_id: int) -> None:
    """Record the identity and value of each landed message, as Parquet, in ``batch_id=N``.

    Messages are much alike, so zstd takes less than half the room of Parquet's usual compression.
    """
    messages.select(*IDENTITY, "value").write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/batch_id={batch_id}")


def compact_lines(spark: SparkSession, source: str | list[str], target: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite text lines into max(1, ceil(B / target_bytes)) files; returns the file count.

    B is the total of (UTF-8 length + 1) over lines, from one aggregation.
    The source files are only read; the new files go to ``target``.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select("value")
    total = lines.agg(F.sum(F.octet_length("value") + 1).alias("b")).first()["b"] or 0
    files = max(1, math.ceil(total / target_bytes))
    lines.repartition(files).write.mode("overwrite").text(target)
    return files
