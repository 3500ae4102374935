"""Summaries of each user's hours, from which sessions are measured without reading the events again.

An hour's summary holds its sessions' first and last times, and what its edges tell about the runs that
cross them.  An event changes the summary of its own hour alone, however late it arrives; the session ids
that events without one take from their run are filled when the hours are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.operators.runs import HOUR
from pacetrail.operators.sessions import TIMELINE
from pacetrail.schemas import D, L, S, struct

SESSION_KEY = ["user_id", "zip", "lat", "lon", "activity_type", "activity_group_id"]

#: One row per user, hour and session; a null activity_group_id stands for the run under way when the hour began.
HOUR_SUMMARY: T.StructType = struct(
    ("user_id", S), ("hour", L), ("zip", S), ("lat", D), ("lon", D), ("activity_type", S), ("activity_group_id", L),
    ("session_start", L), ("session_end", L), ("first_kind", S), ("first_time", L), ("last_kind", S), ("last_start", L),
)


def hour_of(time: str = "time") -> F.Column:
    return F.floor(F.col(time) / HOUR)


def summarise_hours(events: DataFrame) -> DataFrame:
    """The summaries of all hours of ``events`` (typed events); repeated events change nothing."""
    hours = Window.partitionBy("user_id", "hour")
    timeline = hours.orderBy(*TIMELINE)
    before = F.lag("activity_type").over(timeline)
    marked = events.withColumn("hour", hour_of()).withColumn("_start", F.when(before != F.col("activity_type"), F.col("time")))
    run = F.max("_start").over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gid = F.col("activity_group_id")
    spot = F.struct("time", "activity_type")
    rows = marked.select(
        "hour", *SESSION_KEY[:-1], F.when(gid.isNull() | (gid == 0), run).otherwise(gid).alias("activity_group_id"), "time",
        F.min(spot).over(hours).alias("_first"), F.max(spot).over(hours).alias("_last"), F.max("_start").over(hours).alias("last_start"))
    edges = [F.col("_first.activity_type").alias("first_kind"), F.col("_first.time").alias("first_time"), F.col("_last.activity_type").alias("last_kind")]
    grouped = rows.groupBy("hour", *SESSION_KEY, *edges, "last_start").agg(F.min("time").alias("session_start"), F.max("time").alias("session_end"))
    return grouped.select(*HOUR_SUMMARY.fieldNames())


def hour_spans(events: DataFrame) -> DataFrame:
    """The events of each user and hour, with those that differ only in time as one row with their ``first`` and ``last`` time."""
    alike = ["user_id", "zip", "lat", "lon", "activity_type", "activity_group_id"]
    return events.groupBy(hour_of().alias("hour"), *alike).agg(F.min("time").alias("first"), F.max("time").alias("last"))


def interleaved_hours(spans: DataFrame) -> DataFrame:
    """(user_id, hour) of the hours in which a user's activities overlap in time, so that each may have several runs."""
    kinds = spans.groupBy("user_id", "hour", "activity_type").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = Window.partitionBy("user_id", "hour").orderBy("first", "activity_type").rowsBetween(Window.unboundedPreceding, -1)
    return kinds.withColumn("_until", F.max("last").over(before)).where(F.col("_until") >= F.col("first")).select("user_id", "hour").distinct()


def span_ends(spans: DataFrame) -> DataFrame:
    """The first and last event of each span.

    Where activities don't overlap, each is one run, and these events have the same summary as all events of the hour.
    """
    return spans.withColumn("time", F.explode(F.array_distinct(F.array("first", "last")))).drop("hour", "first", "last")


def summarised_sessions(summaries: DataFrame) -> DataFrame:
    """Sessions with their duration and last time, as measured from all events with their session ids filled.

    The run under way when an hour began is found from the user's earlier hours.  All steps keep a
    user's summaries together, so they are moved once.
    """
    earlier = Window.partitionBy("user_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    before = F.last("last_kind").over(earlier)
    own = F.when(before.isNull() | (before != F.col("first_kind")), F.col("first_time"))
    marked = summaries.withColumn("_own", own).withColumn("_end", F.coalesce("last_start", "_own"))
    start = F.coalesce("_own", F.last("_end", ignorenulls=True).over(earlier))
    whole = marked.withColumn("_start", start).withColumn("activity_group_id", F.coalesce("activity_group_id", "_start"))
    return whole.groupBy(*SESSION_KEY).agg(
        F.try_subtract(F.max("session_end"), F.min("session_start")).alias("duration"), F.max("session_end").alias("last_time"))
