"""Event-level operators: validation, redelivery accounting and the event fact table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.functions.ids import event_id
from pacetrail.functions.validation import is_valid_event, typed_columns
from pacetrail.schemas import WIRE_FIELDS

# The columns kept in the event fact table, in table order.
MASTER_COLUMNS = ["activity_id", "activity_type", "user_id", "name", "time", "lat", "lon", "zip"]

# So many records are grouped by one task.
ROWS_PER_TASK = 500_000


def typed_events(history: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Valid landed rows converted to typed events; repeats kept, landed_file kept.

    Text fields are untouched; time and group id become bigint and lat, lon
    double.  Invalid rows are left out (see :func:`rejected_events`).  With
    ``keep_invalid`` they stay, for jobs that need both kinds from one reading:
    the column ``invalid`` then holds such a row as it landed, and is null for events.
    """
    extra = ["landed_file"] if "landed_file" in history.columns else []
    if keep_invalid:
        landed = F.when(~is_valid_event(), F.struct(*history.columns)).alias("invalid")
        return history.select(*typed_columns(validated=True), *extra, landed)
    return history.where(is_valid_event()).select(*typed_columns(validated=True), *extra)


def rejected_events(history: DataFrame) -> DataFrame:
    """Landed rows that fail validation, unchanged; with typed_events every row is accounted for."""
    return history.where(~is_valid_event())


def tasks_for(history: DataFrame) -> int:
    """How many tasks the landed rows need for none to hold more than about ``ROWS_PER_TASK``; Parquet tables know their count."""
    return max(history.sparkSession.sparkContext.defaultParallelism, math.ceil(history.count() / ROWS_PER_TASK))


def dedupe_records(history: DataFrame) -> DataFrame:
    """One row per distinct wire record (nine fields, null equal to null).

    ``copies`` counts the rows holding it and ``first_file`` is the smallest
    landed_file among them.  Compressed files hold very many rows, too many to
    group where they are read, so rows are dealt out first, by record and
    place of reading.  A record repeated a billion times thus meets few rows per
    task in the second step, and more rows make more tasks, not larger ones.
    """
    tasks = tasks_for(history)
    read = history.withColumn("_read_by", F.spark_partition_id())
    parts = read.repartition(tasks, *WIRE_FIELDS, "_read_by").groupBy(*WIRE_FIELDS, "_read_by").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_file").alias("first_file"))
    return parts.repartition(tasks, *WIRE_FIELDS).groupBy(*WIRE_FIELDS).agg(
        F.sum("copies").alias("copies"), F.min("first_file").alias("first_file"))


def file_quality(history: DataFrame) -> DataFrame:
    """Per landed file: rows, valid rows, rejected rows and rows repeating an earlier record.

    A record is new in the first file (text order) that holds it; every
    other copy, in that file or a later one, is a repeat.  So
    repeat_count = row_count - (records whose first file is this file).
    """
    counts = history.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(is_valid_event(), 1)).alias("valid_count"),
    )
    firsts = (
        dedupe_records(history)
        .groupBy(F.col("first_file").alias("landed_file"))
        .agg(F.count(F.lit(1)).alias("new_count"))
    )
    return counts.join(firsts, "landed_file", "left").select(
        "landed_file",
        "row_count",
        "valid_count",
        (F.col("row_count") - F.col("valid_count")).alias("rejected_count"),
        (F.col("row_count") - F.coalesce(F.col("new_count"), F.lit(0))).alias("repeat_count"),
    )


def activity_master(events: DataFrame) -> DataFrame:
    """The event fact table: one row per distinct (type, user, name, time, lat, lon, zip).

    ``activity_id`` is a UUID-shaped digest of those seven values, so the same
    event from history or from the feed always gets the same id.
    """
    keys = ["activity_type", "user_id", "name", "time", "lat", "lon", "zip"]
    return events.select(*keys).distinct().select(event_id().alias("activity_id"), *keys)
