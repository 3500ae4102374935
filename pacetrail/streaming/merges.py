"""Live tables kept by merging each micro-batch into stored snapshots.

No session or user is held in streaming state.  Each micro-batch is reduced
to per-key partials (first and last time, latest position), and merged into
the stored table with min, max and max-of-struct, which are idempotent and
order-free: a retried batch, a redelivered message or an event arriving
hours late all leave the same result as one pass over every event.  Only
keys touched by the batch are recomputed, then upserted by key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.functions.ids import event_id
from pacetrail.operators.events import MASTER_COLUMNS
from pacetrail.operators.feed import typed_messages
from pacetrail.operators.stats import latest_sessions
from pacetrail.plans.keyed_tables import append_new_facts, upsert_snapshot
from pacetrail.sources.sinks import read_snapshot
from pacetrail.sources.feed import spread_messages
from pacetrail.streaming.runner import run_available

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


POSITION_SESSION = _schema(("user_id", S), ("zip", S), ("lat", D), ("lon", D), ("activity_type", S),
                           ("activity_group_id", L), ("first_time", L), ("last_time", L))
AREA_SESSION = _schema(("user_id", S), ("zip", S), ("activity_type", S), ("activity_group_id", L),
                       ("first_time", L), ("last_time", L), ("lat", D), ("lon", D), ("latest_time", L))
LIVE_STATS = _schema(("user_id", S), ("zip", S), ("lat", D), ("lon", D), ("activity_type", S), ("sum", D), ("avg", D))
LATEST_SESSION = _schema(("activity_type", S), ("zip", S), ("user_id", S), ("duration", T.IntegerType()),
                         ("lat", D), ("lon", D), ("last_time", L))
# As stored: with the chosen session's id, so later batches can merge into the choice.
LATEST_SESSION_STORED = _schema(*[(f.name, f.dataType) for f in LATEST_SESSION.fields], ("activity_group_id", L))
LIVE_USERS = _schema(("user_id", S), ("time", L), ("name", S), ("zip", S), ("lat", D), ("lon", D))
MASTER = _schema(("activity_id", S), ("activity_type", S), ("user_id", S), ("name", S), ("time", L),
                 ("lat", D), ("lon", D), ("zip", S))

POSITION_KEY = ["user_id", "zip", "lat", "lon", "activity_type", "activity_group_id"]
AREA_KEY = ["user_id", "zip", "activity_type", "activity_group_id"]


def _with_gid(events: DataFrame) -> DataFrame:
    return events.withColumn("activity_group_id", F.coalesce(F.col("activity_group_id"), F.lit(0).cast("bigint")))


def merge_sessions(events: DataFrame, store: str, by_position: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch's events into the session store.

    Returns the published store, the keys of the sessions the batch touched,
    and those sessions' merged states.
    """
    spark = events.sparkSession
    events = _with_gid(events)
    if by_position:
        key, schema = POSITION_KEY, POSITION_SESSION
        partial = events.groupBy(*key).agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        combine = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
        finish = []
    else:
        key, schema = AREA_KEY, AREA_SESSION
        partial = events.groupBy(*key).agg(
            F.min("time").alias("first_time"), F.max("time").alias("last_time"),
            F.max(F.struct(F.col("time").alias("latest_time"), "lat", "lon")).alias("_p"),
        ).select(*key, "first_time", "last_time", "_p.lat", "_p.lon", "_p.latest_time")
        combine = [F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                   F.max(F.struct("latest_time", "lat", "lon")).alias("_p")]
        finish = [F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"), F.col("_p.latest_time").alias("latest_time")]
    old = read_snapshot(spark, store, schema)
    touched = partial.select(*key).distinct()
    merged = old.join(touched, key, "left_semi").unionByName(partial.select(*schema.fieldNames())).groupBy(*key).agg(*combine)
    if finish:
        merged = merged.select(*key, "first_time", "last_time", *finish)
    table = upsert_snapshot(merged, store, key, schema)
    return table, touched, merged


def update_session_serving(events: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Keep the latest session per (activity_type, zip, user_id) current; returns the table.

    Session states only grow when merged (later last sample, earlier first
    sample), so for each touched key the new choice is the best of the stored
    choice and the sessions this batch changed; untouched sessions can never
    beat the stored choice.  No full read of the session store is needed.
    """
    spark = events.sparkSession
    _, touched, merged = merge_sessions(events, f"{root}/sessions", by_position=False)
    table = f"{root}/activity_by_user"
    keys = touched.select("activity_type", "zip", "user_id").distinct()
    cols = [*AREA_KEY, "duration", "last_time", "lat", "lon"]
    changed = merged.select(*AREA_KEY, F.try_subtract("last_time", "first_time").alias("duration"), "last_time", "lat", "lon")
    stored = read_snapshot(spark, table, LATEST_SESSION_STORED).join(keys, ["activity_type", "zip", "user_id"], "left_semi")
    candidates = changed.unionByName(stored.select(*cols).withColumn("duration", F.col("duration").cast("bigint")))
    best = latest_sessions(candidates, keep_group_id=True)
    return upsert_snapshot(best, table, ["activity_type", "zip", "user_id"], LATEST_SESSION_STORED)


def update_live_stats(events: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Keep total and mean session seconds per user, zip, position and activity current."""
    sessions, touched, _ = merge_sessions(events, f"{root}/sessions", by_position=True)
    stat_key = ["user_id", "zip", "lat", "lon", "activity_type"]
    keys = touched.select(*stat_key).distinct()
    affected = sessions.join(keys, stat_key, "left_semi")
    duration = F.try_subtract("last_time", "first_time")
    fresh = affected.groupBy(*stat_key).agg(F.try_sum(duration).cast("double").alias("sum"), F.avg(duration).alias("avg"))
    return upsert_snapshot(fresh, f"{root}/activity_avg", stat_key, LIVE_STATS)


def update_live_users(events: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Keep each user's latest name, zip and position; an older event never overwrites a newer one."""
    spark = events.sparkSession
    table = f"{root}/user"
    latest = F.max(F.struct("time", "name", "zip", "lat", "lon")).alias("_l")
    batch = events.groupBy("user_id").agg(latest).select("user_id", "_l.*")
    old = read_snapshot(spark, table, LIVE_USERS).join(batch.select("user_id"), "user_id", "left_semi")
    merged = old.unionByName(batch).groupBy("user_id").agg(latest).select("user_id", "_l.*")
    return upsert_snapshot(merged, table, ["user_id"], LIVE_USERS, sort_by=["user_id"])


def append_live_facts(events: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Append each event not yet in the fact table, keyed by its deterministic id."""
    facts = events.select(*MASTER_COLUMNS[1:]).distinct().select(event_id().alias("activity_id"), *MASTER_COLUMNS[1:])
    return append_new_facts(facts, f"{root}/activity_master", MASTER, "activity_id", batch_id)


def run_merges(messages: DataFrame, root: str, checkpoint: str, update, processing_time: str | None = None) -> None:
    """Run ``update(valid_events, root, batch_id)`` on each micro-batch of messages."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_messages(spread_messages(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            update(typed, root, batch_id)
        finally:
            typed.unpersist()

    run_available(messages.writeStream.foreachBatch(each_batch), checkpoint, processing_time)
