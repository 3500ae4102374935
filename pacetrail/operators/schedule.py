"""Planned schedules turned into a five-minute activity timeline.

Each enrolled user gets one tick every 300 seconds from midnight UTC, 288 a
day.  A tick takes the planned activity covering it (both interval ends
included): WALKING beats CYCLING beats RUNNING, and within one activity the
later start wins; its group id is that start.  Uncovered ticks are IDLE with
group id 0.  Outside the day's awake window a tick becomes SLEEPING but
keeps its group id; days without an awake window never sleep.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.operators.runs import fill_runs

TICK_SECONDS = 300
TICKS_PER_DAY = 288
# Priority of planned activities when intervals overlap, highest wins.
PRIORITY = {"WALKING": 3, "CYCLING": 2, "RUNNING": 1}
# More ticks are spread over more tasks, not over larger ones.
TICKS_PER_TASK = 500_000


def _whole_day() -> tuple[F.Column, F.Column]:
    """The first and the last tick of a day."""
    return F.lit(0).cast("bigint"), F.lit(TICKS_PER_DAY - 1).cast("bigint")


def _midnight(day: F.Column) -> F.Column:
    return F.unix_date(day).cast("bigint") * 86400


def _ticks(midnight: F.Column, first: F.Column, last: F.Column) -> F.Column:
    """Tick times midnight + 300k for k in [first, last] clamped to the day; empty if first > last."""
    lo = F.greatest(first, F.lit(0))
    hi = F.least(last, F.lit(TICKS_PER_DAY - 1))
    steps = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(steps, lambda k: midnight + k * TICK_SECONDS)


def enrolled_days(enrollments: DataFrame) -> DataFrame:
    """(user_id, day) for each day of each enrollment; a null day or last_day before first_day makes none."""
    spans = enrollments.where(F.col("first_day").isNotNull() & F.col("last_day").isNotNull() & (F.col("first_day") <= F.col("last_day")))
    return spans.select("user_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))


def tick_tasks(enrollments: DataFrame) -> int:
    """Into how many tasks the ticks of all enrollments are dealt: the usual number, or more if they would be too large."""
    days = enrolled_days(enrollments).count()
    return max(int(enrollments.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(days * TICKS_PER_DAY / TICKS_PER_TASK))


def expand_time_grid(enrollments: DataFrame) -> DataFrame:
    """Ticks (user_id, day, time) over each enrollment's inclusive date range.

    Days are exploded first and redistributed on (user_id, day), so one very
    long enrollment is spread over many tasks before its ticks are made.
    """
    days = enrolled_days(enrollments).repartition("user_id", "day")
    return days.select("user_id", "day", F.explode(_ticks(_midnight(F.col("day")), *_whole_day())).alias("time"))


def label_planned_ticks(enrollments: DataFrame, awake: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every tick of the grid with its activity_type and activity_group_id.

    Days, intervals and sleep spans are brought together by user and day as
    spans of ticks.  Only then does each explode the ticks it covers, and a
    grouped aggregation per tick combines them, so no tick is ever shuffled
    or paired with intervals that do not cover it.
    """
    m = _midnight(F.col("day"))
    no_plan = F.lit(None).cast("struct<p:int,start:bigint,kind:string>")
    span = lambda rows, first, last, grid=0, plan=no_plan, asleep=0: rows.select(
        "user_id", "day", first.alias("_from"), last.alias("_to"), F.lit(grid).alias("_grid"), plan.alias("_plan"), F.lit(asleep).alias("_asleep"))
    priority = F.coalesce(F.create_map(*[x for k, v in PRIORITY.items() for x in (F.lit(k), F.lit(v))])[F.col("activity_type")], F.lit(0))
    first = F.ceil((F.col("start_time") - m) / TICK_SECONDS).cast("bigint")
    last = F.floor((F.col("end_time") - m) / TICK_SECONDS).cast("bigint")
    plan = F.struct(priority.cast("int").alias("p"), F.col("start_time").alias("start"), F.col("activity_type").alias("kind"))
    wake = F.ceil((F.col("wakeup") - m) / TICK_SECONDS).cast("bigint")
    sleep = F.floor((F.col("sleep") - m) / TICK_SECONDS).cast("bigint")
    spans = span(enrolled_days(enrollments), *_whole_day(), grid=1).unionByName(span(intervals.distinct(), first, last, plan=plan))
    spans = spans.unionByName(span(awake, _whole_day()[0], wake - 1, asleep=1)).unionByName(span(awake, sleep + 1, _whole_day()[1], asleep=1))
    # A given number of partitions is kept; others would be merged for their small size, before each day becomes 288 ticks.
    ticks = spans.repartition(tick_tasks(enrollments), "user_id", "day").withColumn("time", F.explode(_ticks(m, F.col("_from"), F.col("_to"))))
    merged = ticks.groupBy("user_id", "day", "time").agg(
        F.max("_grid").alias("_grid"), F.max("_plan").alias("_plan"), F.max("_asleep").alias("_asleep")
    )
    kind = F.when(F.col("_asleep") == 1, F.lit("SLEEPING")).otherwise(F.coalesce(F.col("_plan.kind"), F.lit("IDLE")))
    return merged.where(F.col("_grid") == 1).select(
        "user_id", "day", "time", kind.alias("activity_type"), F.coalesce(F.col("_plan.start"), F.lit(0).cast("bigint")).alias("activity_group_id")
    )


def history_from_plans(enrollments: DataFrame, awake: DataFrame, intervals: DataFrame) -> DataFrame:
    """Labelled ticks with session ids: per user in time order, group id 0 becomes its run's first time."""
    labelled = label_planned_ticks(enrollments, awake, intervals)
    runs = fill_runs(labelled, "user_id", ["time"], "activity_type", "run_start", tasks=tick_tasks(enrollments))
    gid = F.when(F.col("activity_group_id") == 0, F.col("run_start")).otherwise(F.col("activity_group_id"))
    return runs.select("user_id", "time", "activity_type", gid.alias("activity_group_id"))
