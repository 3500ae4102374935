"""Published stats and user tables that are kept current as events arrive, in whatever order.

New events are filed by day.  Of the stored events, only those in the same hours of the same users are read
again, to renew the summaries of these hours; the stats of the users concerned then follow from their
summaries.  Most hours are summarised from the first and last events of their activities; only where
activities overlap, or where an hour has stored events, is every event looked at.  The tables always equal a full recompute over all events so far, and a version that was cut
short is repeated without a trace.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.operators.run_summaries import (
    HOUR_SUMMARY, hour_of, hour_spans, interleaved_hours, span_ends, summarise_hours, summarised_sessions)
from pacetrail.operators.directory import USER_COLUMNS
from pacetrail.operators.runs import HOUR
from pacetrail.operators.stats import activity_stats, serve_stats
from pacetrail.plans.keyed_tables import upsert_snapshot
from pacetrail.schemas import STATS, D, L, S, struct
from pacetrail.sources.day_files import DayFiles, day_of
from pacetrail.sources.sinks import read_log, read_snapshot

#: What the summaries need of an event.
STORED_EVENT = struct(("user_id", S), ("time", L), ("activity_group_id", L), ("activity_type", S), ("lat", D), ("lon", D), ("zip", S))
#: A user's latest event; its time decides whether a later batch has a newer one.
LATEST_USER = struct(("user_id", S), ("time", L), ("name", S), ("zip", S), ("lat", D), ("lon", D))
#: Which input each version of the tables took up.
VERSIONS = struct(("version", L), ("input", S))
STATS_KEY = ["activity_type", "zip", "user_id"]
#: A day's events are merged into one folder when they lie in more than this many.
MAX_PIECES = 32
#: Up to so many hours of users are sent to every task, instead of moving all events to them.
MAX_SENT = 1_000_000


def time_bounds(first_hour: int, last_hour: int) -> tuple[int, int]:
    """Epoch seconds that surely enclose some hours, also where times are too large for exact division."""
    slack = HOUR + (max(abs(first_hour), abs(last_hour)) * HOUR >> 48)
    return max(first_hour * HOUR - slack, -(1 << 63)), min(last_hour * HOUR + HOUR + slack, (1 << 63) - 1)


class CurrentTables:
    """The stats and user tables under one folder, and what is needed to keep them current.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stats_dir, self.users_dir = f"{self.root}/activity_avg", f"{self.root}/user"
        self.events = DayFiles(spark, f"{self.root}/events", STORED_EVENT)
        self.summaries = DayFiles(spark, f"{self.root}/hours", HOUR_SUMMARY)

    def stats(self) -> DataFrame:
        """The stats table as last published."""
        return read_snapshot(self.spark, self.stats_dir, STATS)

    def users(self) -> DataFrame:
        """The user directory as last published."""
        return read_snapshot(self.spark, self.users_dir, LATEST_USER).drop("time")

    def _version_of(self, name: str) -> int:
        """The next version, or the last one again if the same input is repeated."""
        folder = f"{self.root}/_versions"
        last = read_log(self.spark, folder, VERSIONS).agg(F.max(F.struct("version", "input"))).first()[0]
        if last is not None and last["input"] == name:
            return last["version"]
        version = 0 if last is None else last["version"] + 1
        self.spark.createDataFrame([(version, name)], VERSIONS).coalesce(1).write.mode("append").parquet(folder)
        return version

    def add(self, events: DataFrame, name: str) -> None:
        """Take up typed ``events``, an input of the given name.  Inputs cut short are repeated under their name.

        The events are read several times, so they should be persisted or cheap to read.
        """
        # Counting reads all events at once, where a search for the first one would read them part by part.
        if events.count():
            version = self._version_of(name)
            self._add_users(events)
            self._renew_summaries(events.select(*STORED_EVENT.fieldNames()), version)
            self._publish_stats(events.select("user_id").distinct(), version)

    def _add_users(self, events: DataFrame) -> None:
        latest = F.max(F.struct("time", "name", "zip", "lat", "lon")).alias("latest")
        # The last time of each identity is found first, without sorting the events.
        seen = events.groupBy(*USER_COLUMNS).agg(F.max("time").alias("time"))
        new = seen.groupBy("user_id").agg(latest).select("user_id", "latest.*")
        old = read_snapshot(self.spark, self.users_dir, LATEST_USER).join(new.select("user_id"), "user_id", "left_semi")
        merged = old.unionByName(new).groupBy("user_id").agg(latest).select("user_id", "latest.*")
        upsert_snapshot(merged, self.users_dir, ["user_id"], LATEST_USER, sort_by=["user_id"])

    def _renew_summaries(self, new: DataFrame, version: int) -> None:
        spans = hour_spans(new).persist(StorageLevel.MEMORY_AND_DISK)
        touched = spans.select("user_id", "hour").distinct()
        ranges = touched.groupBy(day_of(F.col("hour")).alias("day")).agg(F.min("hour").alias("first"), F.max("hour").alias("last")).collect()
        days = [r["day"] for r in ranges]
        low, high = time_bounds(min(r["first"] for r in ranges), max(r["last"] for r in ranges))
        pieces = self.events.pieces(version, days)
        stored = self.events.read(pieces)
        summaries = self.summaries.read(self.summaries.pieces(version, days))
        again = summaries.select("user_id", "hour").distinct().join(touched, ["user_id", "hour"], "left_semi")
        every = again.union(interleaved_hours(spans)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        closely = F.broadcast(every) if every.count() <= MAX_SENT else every
        # The bounds skip files and row groups of other hours; the join then picks the users' own hours.
        near = stored.where(F.col("time").between(low, high)).unionByName(new).withColumn("hour", hour_of())
        looked_at = near.join(closely, ["user_id", "hour"], "left_semi").drop("hour").distinct()
        renewed = summarise_hours(looked_at.unionByName(span_ends(spans.join(closely, ["user_id", "hour"], "left_anti"))))
        others = summaries.join(touched, ["user_id", "hour"], "left_anti")
        # Cutting into ranges takes a pass over a sample first; it must not compute the summaries twice.
        current = others.unionByName(renewed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.summaries.write(current, day_of(F.col("hour")), days, version, whole=True, sort_by=["user_id", "hour"])
        finally:
            for rows in (current, every, spans):
                rows.unpersist()
        # Beyond some pieces, the days are written anew as a whole.
        whole = len(pieces) > MAX_PIECES * len(days)
        self.events.write(stored.unionByName(new) if whole else new, day_of(hour_of()), days, version, whole=whole or not pieces, sort_by=["time"])

    def _publish_stats(self, users: DataFrame, version: int) -> None:
        summaries = self.summaries.read(self.summaries.pieces(version + 1)).join(users, "user_id", "left_semi")
        upsert_snapshot(serve_stats(activity_stats(summarised_sessions(summaries))), self.stats_dir, STATS_KEY, STATS,
                        partition_by="activity_type", sort_by=["zip", "user_id"])
