"""Sessions: runs of one activity per user, and how long each lasted.

A session's id is the epoch second its activity began.  Devices usually
send it; when it is 0 or missing, :func:`assign_sessions` fills it with the
first time of the run the event belongs to.  Duration is last sample minus
first sample, so a one-sample session lasts 0 and still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.operators.runs import fill_runs

# Per-user timeline order: time, then activity, then group id (nulls first).
TIMELINE = ["time", "activity_type", "activity_group_id"]


def assign_sessions(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Fill group ids that are 0 or null with the first time of the event's run.

    Runs follow each user's timeline; time gaps, midnight or a move never
    start a run.  Ids the device sent are kept, even when they disagree with
    their neighbours.  One output row per input row.  Timelines are scanned by
    ``tasks`` tasks where the caller knows how many the events need.
    """
    runs = fill_runs(events, "user_id", TIMELINE, "activity_type", "run_start", tasks=tasks)
    gid = F.col("activity_group_id")
    filled = F.when(gid.isNull() | (gid == 0), F.col("run_start")).otherwise(gid)
    return runs.withColumn("activity_group_id", filled).drop("run_start")


def session_durations(events: DataFrame, by_position: bool = True) -> DataFrame:
    """One row per session with its duration and last sample time.

    With ``by_position`` the key is (user_id, zip, lat, lon, activity_type,
    group id), so moving splits a session.  Without it the key drops the
    position and the session carries the coordinates of its latest sample
    (ties to the larger lat, then lon).  A null group id counts as 0.
    Max and min are algebraic, so each task pre-aggregates its rows.
    """
    gid = F.coalesce(F.col("activity_group_id"), F.lit(0)).alias("activity_group_id")
    duration = F.try_subtract(F.max("time"), F.min("time")).alias("duration")
    if by_position:
        keys = ["user_id", "zip", "lat", "lon", "activity_type", gid]
        return events.groupBy(*keys).agg(duration, F.max("time").alias("last_time"))
    keys = ["user_id", "zip", "activity_type", gid]
    latest = F.max(F.struct("time", "lat", "lon")).alias("_latest")
    return events.groupBy(*keys).agg(duration, latest).select(
        "user_id", "zip", "activity_type", "activity_group_id", "duration",
        F.col("_latest.time").alias("last_time"), F.col("_latest.lat").alias("lat"), F.col("_latest.lon").alias("lon"),
    )
