"""Stat cards: whole minutes of walking, running and cycling in the user's own zip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The activities shown on a card, in card order, and their column prefixes.
CARD_ACTIVITIES = [("WALKING", "walking"), ("RUNNING", "running"), ("CYCLING", "cycling")]

CARD_COLUMNS = ["user_id", "name"] + [f"{p}_{m}_min" for _, p in CARD_ACTIVITIES for m in ("avg", "total")]


def user_stat_cards(directory: DataFrame, served: DataFrame) -> DataFrame:
    """One card per directory user; a missing activity is null, never 0.

    Stats are pivoted over the three fixed activities (so the pivot needs no
    extra pass to find its values) and left-joined on (user_id, zip).
    """
    shown = served.where(F.col("activity_type").isin([a for a, _ in CARD_ACTIVITIES]))
    aggs = []
    for activity, prefix in CARD_ACTIVITIES:
        pick = F.col("activity_type") == F.lit(activity)
        aggs.append(F.max(F.when(pick, F.floor(F.col("avg") / 60))).cast("bigint").alias(f"{prefix}_avg_min"))
        aggs.append(F.max(F.when(pick, F.floor(F.col("sum") / 60))).cast("bigint").alias(f"{prefix}_total_min"))
    per_user = shown.groupBy("user_id", "zip").agg(*aggs)
    cards = directory.select("user_id", "name", "zip").join(per_user, ["user_id", "zip"], "left")
    return cards.select(*CARD_COLUMNS)


def with_cards(directory: DataFrame, cards: DataFrame) -> DataFrame:
    """The directory with each user's card.  Matches found in it bring the cards along, however many requests a user matches."""
    return directory.join(cards.drop("name"), "user_id", "inner")


def request_stat_cards(matches: DataFrame) -> DataFrame:
    """The card of each matched user, per request, from matches found in a directory :func:`with_cards`."""
    return matches.select("request_id", *CARD_COLUMNS)
