"""Timelines are cut into time buckets, and the answer stays the same."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pacetrail.operators.runs import fill_runs
from pacetrail.operators.schedule import label_planned_ticks
from pacetrail.plans.published_lookup import published_stats_lookup
from pacetrail.schemas import STATS
from pacetrail.sources.sinks import publish_snapshot


def timeline(spark, seed: int):
    """Made-up events: one hot user with most rows, ties on time, nulls and zeros in group ids."""
    rnd = random.Random(seed)
    rows = []
    for user, n in [("hot", 3000), ("warm", 200), ("cold", 3)]:
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 5, 300, 7200])
            kind = rnd.choice(["IDLE", "IDLE", "RUNNING", "WALKING"])
            gid = rnd.choice([None, 0, 0, t])
            rows.append((user, t, gid, kind))
    return spark.createDataFrame(rows, "user_id string, time bigint, activity_group_id bigint, activity_type string")


ORDER = ["time", "activity_type", "activity_group_id"]


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_runs_equal_one_scan(spark, seed):
    rows = timeline(spark, seed)
    expected, last = [], {}
    for r in sorted(rows.collect(), key=lambda r: (r["user_id"], r["time"], r["activity_type"], r["activity_group_id"] or -1)):
        kind, start = last.get(r["user_id"], (None, None))
        start = start if kind == r["activity_type"] else r["time"]
        last[r["user_id"]] = r["activity_type"], start
        expected.append((*r, start))
    for seconds in (1, 50, 3600, 10**12):
        got = fill_runs(rows, "user_id", ORDER, "activity_type", bucket_seconds=seconds)
        assert sorted(map(tuple, got.select(*rows.columns, "run_start").collect()), key=str) == sorted(expected, key=str)


def test_one_user_is_spread_whatever_the_layout(spark):
    """Rows that already lie together by user, with one far-off time among them, still use many tasks."""
    rows = timeline(spark, 3).where("user_id = 'hot'")
    far = rows.limit(1).withColumn("time", F.lit(1_700_000_000_000))
    together = rows.unionByName(far).repartition(8, "user_id").cache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = fill_runs(together, "user_id", ORDER, "activity_type").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        together.unpersist()
    assert len(got) > 4 and max(r["count"] for r in got) < 1500


def rows_per_task(result) -> list[int]:
    return [r["count"] for r in result.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]


@pytest.fixture()
def large_tables(spark):
    """Joins as between tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def popular_area(spark):
    """Made-up requests, users and stats, all of one zip and activity: requests, directory, served stats."""
    users = spark.createDataFrame([(f"{i:08d}", "Ann", "01234", 1.0, 2.0) for i in range(40)], "user_id string, name string, zip string, lat double, lon double")
    asked = spark.createDataFrame([(i, f"{i % 40:08d}", "WALKING") for i in range(6000)], "request_id bigint, requester_id string, activity_type string")
    served = spark.createDataFrame([("WALKING", "01234", f"{i:08d}", 1.0, 2.0, 60.0, 6.0) for i in range(40)], STATS)
    return asked, users, served


def test_published_rows_of_a_popular_area_are_joined_by_many_tasks(spark, large_tables, scratch):
    asked, users, served = popular_area(spark)
    publish_snapshot(served, scratch, partition_by="activity_type", sort_by=["zip", "user_id"])
    found = published_stats_lookup(asked, users, scratch)
    assert found.select("request_id", "user_id").distinct().count() == found.count() == 6000 * 40
    assert max(rows_per_task(found)) < 6000 * 40 * 0.6


def test_ticks_of_one_user_are_labelled_by_many_tasks(spark):
    days = spark.sql("select 'a' as user_id, date'2026-03-01' as first_day, date'2026-06-08' as last_day")
    awake = spark.createDataFrame([], "user_id string, day date, wakeup bigint, sleep bigint")
    intervals = spark.createDataFrame([], "user_id string, day date, activity_type string, start_time bigint, end_time bigint")
    made = rows_per_task(label_planned_ticks(days, awake, intervals))
    assert sum(made) == 100 * 288 and max(made) < 100 * 288 / 2
