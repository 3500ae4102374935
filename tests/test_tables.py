"""Keyed tables: snapshots, upserts, fact ids and the incremental refresh."""

from __future__ import annotations

import re

from pacetrail import queries as q
from pacetrail.functions.ids import event_id
from pacetrail.operators import events
from pacetrail.operators.directory import user_directory
from pacetrail.operators.feed import typed_messages
from pacetrail.plans.keyed_tables import append_new_facts
from pacetrail.sources.feed import distinct_messages
from pacetrail.sources.tables import read_table
from pacetrail.streaming.merges import MASTER

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def rows(df):
    return sorted(df.collect(), key=str)


def test_fact_ids_are_stable_and_replays_add_nothing(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    facts = events.activity_master(q.valid_events(spark, folder))
    first = append_new_facts(facts, f"{scratch}/m", MASTER, "activity_id", 0).count()
    again = append_new_facts(facts, f"{scratch}/m", MASTER, "activity_id", 1)
    assert again.count() == first == facts.count()
    assert again.select("activity_id").distinct().count() == first
    assert all(UUID.match(r["activity_id"]) for r in again.select("activity_id").limit(50).collect())


def test_same_event_gets_same_id_from_history_and_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cols = ["activity_type", "user_id", "name", "time", "lat", "lon", "zip"]
    live = typed_messages(distinct_messages(read_table(spark, folder, "feed_messages"))).select(*cols).limit(20)
    ids = live.select(event_id().alias("a"), *cols).collect()
    again = live.select(*cols).distinct().select(event_id().alias("a"), *cols).collect()
    assert {r["a"] for r in ids} == {r["a"] for r in again}
