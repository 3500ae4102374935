"""Training partners: who most often does the same activity in the same zip at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIVITIES = ["WALKING", "RUNNING", "CYCLING"]
SLOT_SECONDS = 300
#: Slots that one row covers, one bit each.
WORD = 64
#: People of one place and stretch of time that are compared in one go.
BLOCK = 512


def presence(events: DataFrame) -> DataFrame:
    """user_id, activity_type, zip, ``stretch`` of 64 five-minute slots, and ``slots``: a bit for each in which the user was there."""
    slot = F.floor(F.col("time") / SLOT_SECONDS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(WORD)).cast("int"))
    there = events.where(F.col("activity_type").isin(ACTIVITIES))
    return there.groupBy("user_id", "activity_type", "zip", F.floor(slot / WORD).alias("stretch")).agg(F.bit_or(bit).alias("slots"))


def shared_slots(present: DataFrame) -> DataFrame:
    """activity_type, user_id, partner_id and shared_slots of every two users who met, the smaller id first.

    Rows of one place and stretch are compared in blocks, each pair of blocks on its own, so a
    crowded place is work for many tasks.  Counts are added up before they are shuffled.
    """
    place = ["activity_type", "zip", "stretch"]
    crowds = present.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    sized = present.join(crowds, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = sized.withColumn("block", F.pmod(F.xxhash64("user_id"), F.col("blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = own.select(*place, F.col("block").alias("a"), each.alias("b"), "user_id", "slots")
    right = own.select(*place, each.alias("a"), F.col("block").alias("b"), F.col("user_id").alias("partner_id"), F.col("slots").alias("others"))
    both = F.col("slots").bitwiseAND(F.col("others"))
    met = left.join(right, [*place, "a", "b"]).where((F.col("user_id") < F.col("partner_id")) & (both != 0))
    # A slot counts once, also for two who were in several zips within it.
    pair = ["activity_type", "user_id", "partner_id"]
    return met.groupBy(*pair, "stretch").agg(F.bit_or(both).alias("slots")).groupBy(*pair).agg(F.sum(F.bit_count("slots")).alias("shared_slots"))


def training_partners(events: DataFrame, limit: int = 10) -> DataFrame:
    """Per user and activity the ``limit`` people with the most shared slots; ties go to the smaller id."""
    pairs = shared_slots(presence(events))
    turned = [F.struct(F.col(a).alias("user_id"), F.col(b).alias("partner_id")) for a, b in (("user_id", "partner_id"), ("partner_id", "user_id"))]
    both = pairs.select("activity_type", "shared_slots", F.explode(F.array(*turned)).alias("pair")).select("pair.*", "activity_type", "shared_slots")
    position = F.row_number().over(Window.partitionBy("user_id", "activity_type").orderBy(F.desc("shared_slots"), "partner_id"))
    best = both.withColumn("position", position).where(F.col("position") <= limit)
    return best.select("user_id", "activity_type", "partner_id", "shared_slots", "position")
