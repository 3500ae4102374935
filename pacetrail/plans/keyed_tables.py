"""Keyed tables published as snapshots: directory, locations, stats, sessions and facts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.sources.sinks import empty_table, latest_version, publish_snapshot, upsert


def upsert_snapshot(updates: DataFrame, table_dir: str, key: list[str], schema: T.StructType,
                    partition_by: str | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Upsert ``updates`` by ``key`` into the table's newest snapshot and publish the result.

    Reading the old snapshot and writing a new folder means a job never
    overwrites what it reads, and a rerun with the same updates publishes an
    identical table.  Returns the published table.
    """
    spark = updates.sparkSession
    latest = latest_version(spark, table_dir)
    if latest is None:
        old = empty_table(spark, schema)
    else:
        old = spark.read.schema(schema).parquet(latest[1]).select(*schema.fieldNames())
    # The updates are written, and looked up to find the old rows that stay; they are computed once.
    updates = updates.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = publish_snapshot(upsert(old, updates, key), table_dir, partition_by, sort_by, after=-1 if latest is None else latest[0])
    finally:
        updates.unpersist()
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


# Seconds per day, for filing facts under the UTC day of their event time.
DAY_SECONDS = 86400


def append_new_facts(facts: DataFrame, table_dir: str, schema: T.StructType, key: str, batch_id: int) -> DataFrame:
    """Append the facts whose ``key`` is not yet stored, into ``batch_id=N``; returns the table.

    Facts are filed under ``event_day`` folders (UTC day of their ``time``),
    and the ``key`` must determine that time, so the anti-join reads only
    the days this batch's events fall on: a live micro-batch spans a day or
    two however large the table grows.  The batch's own folder is skipped,
    so a retried batch rewrites exactly what its first attempt wrote:
    replays and retries add no rows.
    """
    spark = facts.sparkSession
    dated = facts.select(*schema.fieldNames()).withColumn("event_day", F.floor(F.col("time") / DAY_SECONDS))
    existing = read_partitioned(spark, table_dir, schema)
    if existing is not None:
        days = [r[0] for r in dated.select("event_day").distinct().collect()]
        earlier = existing.where((F.col("batch_id") != batch_id) & F.col("event_day").isin(days)).select(key, "event_day")
        dated = dated.join(earlier, [key, "event_day"], "left_anti")
    dated.write.mode("overwrite").partitionBy("event_day").parquet(f"{table_dir}/batch_id={batch_id}")
    return read_partitioned(spark, table_dir, schema).select(*schema.fieldNames())


def read_partitioned(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame | None:
    """A table written in ``batch_id=N/event_day=D`` folders, with both as columns; None when absent."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("event_day", T.LongType())])
    try:
        return spark.read.schema(full).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
