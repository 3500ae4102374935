"""Activity statistics: total and mean session seconds, and the tables served from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def activity_stats(sessions: DataFrame, by_position: bool = True) -> DataFrame:
    """Total (as double) and mean session duration per user, zip, [position,] activity.

    ``last_time`` is the latest sample over those sessions.  Without
    ``by_position`` the row carries the coordinates of its latest sample.
    """
    total = F.try_sum("duration").cast("double").alias("sum")
    mean = F.avg("duration").alias("avg")
    if by_position:
        keys = ["user_id", "zip", "lat", "lon", "activity_type"]
        return sessions.groupBy(*keys).agg(total, mean, F.max("last_time").alias("last_time"))
    keys = ["user_id", "zip", "activity_type"]
    latest = F.max(F.struct("last_time", "lat", "lon")).alias("_latest")
    return sessions.groupBy(*keys).agg(total, mean, latest).select(
        *keys, "sum", "avg", F.col("_latest.last_time").alias("last_time"),
        F.col("_latest.lat").alias("lat"), F.col("_latest.lon").alias("lon"),
    )


def serve_stats(stats: DataFrame) -> DataFrame:
    """One stats row per (activity_type, zip, user_id), the serving table's key.

    A user seen at several positions in one zip keeps the position whose
    latest sample is newest (ties to the larger lat, then lon), with that
    position's sum and avg.
    """
    best = F.max(F.struct("last_time", "lat", "lon", "sum", "avg")).alias("_best")
    return stats.groupBy("activity_type", "zip", "user_id").agg(best).select(
        "activity_type", "zip", "user_id",
        *[F.col(f"_best.{c}").alias(c) for c in ("lat", "lon", "sum", "avg")],
    )


def latest_sessions(sessions: DataFrame, keep_group_id: bool = False) -> DataFrame:
    """Per (activity_type, zip, user_id) the session with the newest last sample.

    Ties go to the larger group id.  The duration becomes a 32-bit integer,
    as the per-session serving table stores it, or null where it doesn't fit.  Expects sessions keyed
    without position (they carry lat and lon).  ``keep_group_id`` also
    returns the chosen session's id, which lets a live table merge new
    session states into its stored choice.
    """
    best = F.max(F.struct("last_time", "activity_group_id", "duration", "lat", "lon")).alias("_best")
    extra = [F.col("_best.activity_group_id").alias("activity_group_id")] if keep_group_id else []
    return sessions.groupBy("activity_type", "zip", "user_id").agg(best).select(
        "activity_type", "zip", "user_id",
        F.col("_best.duration").try_cast("int").alias("duration"),
        F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("lon"),
        F.col("_best.last_time").alias("last_time"),
        *extra,
    )


def matched_user_counts(served: DataFrame) -> DataFrame:
    """Users with a stats row per (zip, activity_type), to size area markers."""
    return served.groupBy("zip", "activity_type").agg(F.count_distinct("user_id").alias("users"))


def area_user_sketches(events: DataFrame, lg_size: int = 14) -> DataFrame:
    """One sketch of the users per UTC day, zip and activity, from which distinct users can be estimated.

    Sketches of small groups take a few bytes, others at most 2^``lg_size``, with a standard
    error of about 0.8 %.  They merge without counting anyone twice, so sketches of late or
    repeated events can simply be added to those of the same day.
    """
    day = (F.col("time") - F.pmod("time", F.lit(86400))).alias("day_start")
    return events.groupBy(day, "zip", "activity_type").agg(F.hll_sketch_agg("user_id", lg_size).alias("users"))


def users_per_area(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per (zip, activity_type) over all days of ``sketches``; filter it for fewer."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate")
    return sketches.groupBy("zip", "activity_type").agg(estimate)


def daily_averages(sessions: DataFrame) -> DataFrame:
    """Per day, zip and activity the number of people and sessions, and the mean seconds a person spent.

    A session belongs to the UTC day in which it began, also when it runs past midnight.
    """
    began = F.col("last_time") - F.col("duration")
    day = (began - F.pmod(began, F.lit(86400))).alias("day_start")
    counts = sessions.groupBy(day, "zip", "activity_type").agg(
        F.count_distinct("user_id").alias("users"), F.count("*").alias("sessions"), F.sum("duration").alias("_seconds"))
    return counts.select("day_start", "zip", "activity_type", "users", "sessions", (F.col("_seconds") / F.col("users")).alias("avg_seconds"))
