"""Lookups in the stats table as it was last published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.operators.matching import answering_tasks, join_areas, requester_areas
from pacetrail.schemas import STATS
from pacetrail.sources.sinks import read_snapshot

#: With no more different zips than this among the requests, the table is read for these alone.
MAX_LISTED_ZIPS = 1000


def published_stats_lookup(requests: DataFrame, directory: DataFrame, table_dir: str) -> DataFrame:
    """For each request the published rows of its requester's zip and its activity, exactly as published.

    The newest complete version is read; one still being written is not seen.  The table is sorted by
    activity and zip, so a few requests read only the parts of its files that hold what they ask for; many
    need most of it anyway.
    """
    asked = requester_areas(requests, directory).where("activity_type is not null").select("request_id", "activity_type", F.col("area_zip").alias("zip"))
    published = read_snapshot(requests.sparkSession, table_dir, STATS)
    zips = [r["zip"] for r in asked.select("zip").distinct().limit(MAX_LISTED_ZIPS + 1).collect()]
    if len(zips) <= MAX_LISTED_ZIPS:
        published = published.where(F.col("zip").isin(zips))
    return join_areas(asked, published, ["zip", "activity_type"], answering_tasks(requests)).select("request_id", "user_id", "zip", "activity_type", "lat", "lon", "sum", "avg")
