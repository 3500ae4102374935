"""Stored user sketches: estimate the people per area over any days without reading their events again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacetrail.operators.stats import area_user_sketches, users_per_area

SKETCHES = "day_start long, zip string, activity_type string, users binary, batch string"


def add_area_sketches(events: DataFrame, table: str, batch: str) -> None:
    """Add the users of newly landed events to ``table``.

    ``batch`` names these events, for instance by day or landing hour; adding a batch again
    replaces it.  Events of days that the table already has are fine, as sketches merge.
    """
    area_user_sketches(events).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def read_area_users(spark: SparkSession, table: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Estimated users per (zip, activity_type); the days are epoch seconds of their midnights, both included."""
    sketches = spark.read.schema(SKETCHES).parquet(table)
    if first_day is not None:
        sketches = sketches.where(sketches.day_start >= first_day)
    if last_day is not None:
        sketches = sketches.where(sketches.day_start <= last_day)
    return users_per_area(sketches)
