"""The user directory: one row per user from their latest valid event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ["user_id", "name", "zip", "lat", "lon"]


def user_directory(events: DataFrame) -> DataFrame:
    """Name, zip and position of each user's event with the greatest time.

    Ties go to the greatest name, then zip, lat, lon.  Events are first reduced
    to the last time of each distinct identity.  That takes a small hash table per
    task, whereas the greatest struct is found by sorting; a user with a
    billion events shuffles a few rows per task.
    """
    events = events.groupBy(*USER_COLUMNS).agg(F.max("time").alias("time"))
    latest = F.max(F.struct("time", "name", "zip", "lat", "lon")).alias("_latest")
    return events.groupBy("user_id").agg(latest).select(
        "user_id", *[F.col(f"_latest.{c}").alias(c) for c in ("name", "zip", "lat", "lon")]
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """Every distinct (user_id, name, zip, lat, lon) seen; movers and renamed users repeat."""
    return events.select(*USER_COLUMNS).distinct()


def get_user(directory: DataFrame, user_id: str) -> DataFrame:
    """The directory row of one user, bound as a literal; empty when unknown."""
    return directory.where(F.col("user_id") == F.lit(user_id))


def list_users_page(directory: DataFrame, limit: int | None = 2000) -> DataFrame:
    """The ``limit`` directory rows with the smallest user_id (a top-k, planned as such).

    With ``limit`` None the whole directory is returned, unordered.
    """
    if limit is None:
        return directory
    return directory.orderBy("user_id").limit(limit)
