"""Who is doing the requested activity right now?  Matches as of the moment of each request.

A message counts from when it was published, but not before its own time.  A user's state at a moment is
their counting message with the greatest time.  Each message is turned into the interval in which it is its
user's state, so requests meet only users who are active in the asked area at that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A state is fresh until this long after its message's time, that second included.
FRESH_SECONDS = 300
MICROS = 1_000_000
HOUR = 3600
HOUR_MICROS = HOUR * MICROS
#: Times are cut to this many seconds around 1970, far beyond any request, so that they fit as microseconds.
FAR = 10**12

STATE = ["time", "activity_type", "zip", "name", "lat", "lon"]


def _cut(time: str) -> Column:
    return F.greatest(F.lit(-FAR), F.least(F.lit(FAR), F.col(time)))


def _counts_from() -> Column:
    """The microsecond since 1970 from which a message counts."""
    return F.greatest(F.unix_micros("publish_ts"), _cut("time") * MICROS)


def distinct_states(messages: DataFrame) -> DataFrame:
    """user_id, ``state`` (a struct that sorts by time, then by the rest) and ``since``, once per content.

    Several steps start from these states.  Spark decodes and groups the messages once for all of them as long
    as no step filters the states by user or content, as such a filter would move in front of the grouping.
    Users are therefore known to be present from here on, which joins would otherwise check for themselves.
    """
    return messages.where("user_id IS NOT NULL").groupBy("user_id", F.struct(*STATE).alias("state")).agg(F.min(_counts_from()).alias("since"))


def states_at(states: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (user_id, at and others) with the user's state then; those before any state are left out.

    A user's timeline is cut into hours.  The greatest state of each earlier hour is carried over to the
    moments of an hour, so no user has to fit into one task.
    """
    others = [c for c in moments.columns if c not in ("user_id", "at")]
    asked = moments.select("user_id", "at", F.lit(None).cast(states.schema["state"].dataType).alias("state"), F.struct(F.lit(True).alias("asked"), *others).alias("moment"))
    both = states.select("user_id", F.col("since").alias("at"), "state").unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    own = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("user_id", "hour").agg(F.max("state").alias("state")).select("user_id", "hour", F.max("state").over(before).alias("carried"))
    met = both.withColumn("state", F.max("state").over(own)).where("moment is not null").join(carried, ["user_id", "hour"])
    return met.select("user_id", "at", *(F.col("moment")[c].alias(c) for c in others), F.greatest("state", "carried").alias("state")).where("state is not null")


def fresh_intervals(states: DataFrame) -> DataFrame:
    """user_id, state, and the microseconds ``since`` (included) and ``until`` (excluded) between which it is fresh and the latest.

    Only a state of at most FRESH_SECONDS later can end it sooner.  So each hour of a user is looked at by itself,
    together with the states that come so soon after it.
    """
    time = _cut("state.time")
    own = F.floor(time / HOUR)
    shown = states.withColumn("hour", F.explode(F.array_distinct(F.array(own, F.floor((time - FRESH_SECONDS) / HOUR)))))
    later = Window.partitionBy("user_id", "hour").orderBy(F.desc("state")).rowsBetween(Window.unboundedPreceding, -1)
    ends = shown.withColumn("replaced", F.min("since").over(later)).where((F.col("hour") == own) & F.col("state.time").between(-FAR, FAR))
    stale = (time + FRESH_SECONDS) * MICROS + 1
    return ends.select("user_id", "state", "since", F.least(stale, "replaced").alias("until")).where("since < until")


def active_now_matches(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """request_id, user_id and the state of every user who does the request's activity in the requester's zip at that moment.

    The requester's zip is that of their state, however old it is; their own match must be fresh like
    anyone's.  ``messages`` are typed feed messages; redeliveries change nothing.
    """
    states = distinct_states(messages)
    asked = requests.where("activity_type is not null").select(
        F.col("requester_id").alias("user_id"), F.unix_micros("requested_at").alias("at"), "request_id", "activity_type")
    stretch = lambda at: F.floor(at / (FRESH_SECONDS * MICROS))
    # Of a requester only the zip is asked, which these fields decide; the others need not be moved.
    located = states.select("user_id", "since", F.struct("state.time", "state.activity_type", "state.zip").alias("state"))
    placed = states_at(located, asked).select("request_id", "activity_type", "at", F.col("state.zip").alias("zip"), stretch(F.col("at")).alias("stretch"))
    spans = fresh_intervals(states).select(
        "user_id", "state", "since", "until", F.col("state.zip").alias("zip"), F.col("state.activity_type").alias("activity_type"),
        F.explode(F.sequence(stretch(F.col("since")), stretch(F.col("until") - 1))).alias("stretch"))
    met = placed.join(spans, ["zip", "activity_type", "stretch"]).where((F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")))
    return met.select("request_id", "user_id", *(F.col(f"state.{c}").alias(c) for c in ("name", "zip", "lat", "lon", "time")))
