"""Session ids on the live feed, carried per user across micro-batches.

Each user's state is the greatest event time seen, the activity of the
current run and the run's first time.  Within a micro-batch a user's events
are taken in arrival order (publish time, then topic, partition, offset).
An event older than the greatest time already seen for its user is late: it
keeps the group id it arrived with and neither starts nor ends a run.  For
on-time events a run starts wherever the activity changes, and a group id
of 0 or null becomes the run's first time.

A user's messages are cut into hours of arrival, which are scanned apart and joined by
their edges, so a backlog of one busy device is spread over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacetrail.operators.feed import typed_messages
from pacetrail.operators.runs import first_run_starts
from pacetrail.schemas import L, S, struct
from pacetrail.sources.feed import IDENTITY, distinct_messages
from pacetrail.streaming.archive import not_landed, offset_ranges
from pacetrail.streaming.runner import run_available

STATE = struct(("user_id", S), ("max_time", L), ("run_type", S), ("run_start", L))
ARRIVAL = ["publish_ts", "topic", "feed_partition", "msg_offset"]
ARRIVAL_SECONDS = 3600
#: The state of all users is written whole in every so many batches; between them, only that of the users met.
WHOLE_EVERY = 32


def label_arrivals(events: DataFrame, state: DataFrame) -> DataFrame:
    """``events`` of one batch with ``late`` and ``run_start`` (null for late ones), given the users' ``state`` before it."""
    cut = events.withColumn("hour", F.floor(F.unix_seconds("publish_ts") / ARRIVAL_SECONDS))
    arrival = Window.partitionBy("user_id", "hour").orderBy(*ARRIVAL)
    earlier = arrival.rowsBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    # The state takes part as an hour before all others.
    before = state.select("user_id", F.lit(None).cast("long").alias("hour"), F.col("max_time").alias("top"))
    tops = cut.groupBy("user_id", "hour").agg(F.max("time").alias("top")).unionByName(before).select("user_id", "hour", F.max("top").over(hours).alias("seen"))
    met = cut.withColumn("_seen", F.max("time").over(earlier)).join(tops.where("hour is not null"), ["user_id", "hour"])
    flagged = met.withColumn("late", F.coalesce(F.col("time") < F.greatest("_seen", "seen"), F.lit(False))).drop("_seen", "seen")

    on_time = flagged.where(~F.col("late"))
    last_kind = F.lag("activity_type").over(arrival)
    marked = on_time.withColumn("_start", F.when(last_kind != F.col("activity_type"), F.col("time")))
    scanned = marked.withColumn("_run", F.max("_start").over(arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spot = F.struct(*ARRIVAL, "time", "activity_type")
    edges = scanned.groupBy("user_id", "hour").agg(F.min(spot).alias("a"), F.max(spot).alias("z"), F.max("_start").alias("last_start")).select(
        "user_id", "hour", F.col("a.activity_type").alias("first_kind"), F.col("a.time").alias("first_time"), F.col("z.activity_type").alias("last_kind"), "last_start")
    carried = state.where("run_type is not null").select(
        "user_id", F.lit(None).cast("long").alias("hour"), F.col("run_type").alias("first_kind"), F.col("run_start").alias("first_time"),
        F.col("run_type").alias("last_kind"), F.lit(None).cast("long").alias("last_start"))
    heads = first_run_starts(edges.unionByName(carried), "user_id", "hour").where("hour is not null")
    labelled = scanned.join(heads, ["user_id", "hour"]).withColumn("run_start", F.coalesce("_run", "start")).drop("_start", "_run", "start")
    return labelled.unionByName(flagged.where("late"), allowMissingColumns=True).drop("hour")


def state_after(labelled: DataFrame, state: DataFrame) -> DataFrame:
    """The state of the users in ``labelled``, which had ``state`` before."""
    spot = F.when(~F.col("late"), F.struct(*ARRIVAL, "activity_type", "run_start"))
    new = labelled.groupBy("user_id").agg(F.max("time").alias("top"), F.max(spot).alias("last"))
    return new.join(state, "user_id", "left").select(
        "user_id", F.greatest("top", "max_time").alias("max_time"), F.coalesce("last.activity_type", "run_type").alias("run_type"),
        F.coalesce("last.run_start", "run_start").alias("run_start"))


def _state_before(spark, folder: str, batch_id: int) -> DataFrame:
    """The newest state of every user as of the batches before this one."""
    if batch_id == 0:
        return spark.createDataFrame([], STATE)
    first = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
    pieces = spark.read.schema(STATE).parquet(*[f"{folder}/batch_id={b}" for b in range(first, batch_id)])
    numbered = pieces.withColumn("_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)", 1).cast("long"))
    newest = F.max_by(F.struct("max_time", "run_type", "run_start"), "_batch").alias("s")
    return numbered.groupBy("user_id").agg(newest).select("user_id", "s.*")


def stream_assign_sessions(messages: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run session assignment over the available feed: labelled events go to ``out_dir``/batch_id=N.

    The users' state and the ranges of offsets met so far lie beside the checkpoint.  Messages in these ranges
    are copies, however late they come.  A batch that is repeated starts from the same state and replaces what it wrote.
    """
    states, ranges = f"{checkpoint.rstrip('/')}-users", f"{checkpoint.rstrip('/')}-ranges"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _state_before(spark, states, batch_id)
        new = not_landed(distinct_messages(batch), ranges, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        # Labelling reads the events several times; they are decoded once.
        events = typed_messages(new).select(*ARRIVAL, "user_id", "time", "activity_type", "activity_group_id").persist(StorageLevel.MEMORY_AND_DISK)
        labelled = label_arrivals(events, state).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            offset_ranges(new).write.mode("overwrite").parquet(f"{ranges}/batch_id={batch_id}")
            gid = F.col("activity_group_id")
            filled = F.when(~F.col("late") & (gid.isNull() | (gid == 0)), F.col("run_start")).otherwise(gid)
            labelled.select(*IDENTITY, "user_id", "time", "activity_type", filled.alias("activity_group_id"), "late").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
            after = state_after(labelled, state)
            if batch_id % WHOLE_EVERY == 0:
                after = after.unionByName(state.join(after.select("user_id"), "user_id", "left_anti"))
            after.write.mode("overwrite").parquet(f"{states}/batch_id={batch_id}")
        finally:
            labelled.unpersist()
            events.unpersist()
            new.unpersist()

    run_available(messages.writeStream.foreachBatch(each_batch), checkpoint)
