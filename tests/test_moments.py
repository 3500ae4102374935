"""Matches as of a moment, and training partners, against brute force.  All rows are made up for the test."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from pacetrail import queries as q
from pacetrail.operators import partners
from pacetrail.operators.active_now import active_now_matches
from pacetrail.plans.published_lookup import published_stats_lookup
from pacetrail.schemas import MATCH_REQUESTS, STATS, TYPED_EVENT, USERS
from pacetrail.sources.sinks import publish_snapshot

START = 1_775_000_000


def moment(seconds):
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)


def test_active_now(spark):
    rng = random.Random(5)
    messages = []
    for _ in range(2500):
        time = START + rng.choice([rng.randrange(20_000), 300 * rng.randrange(60)])
        published = time + rng.choice([0, 0.5, 1, 30, 299, 300, 301, 4000, -5])
        messages.append((rng.choice("abcdef"), rng.choice("xy"), time, None, rng.choice(["RUNNING", "WALKING"]), float(rng.randrange(2)), 0.0, rng.choice("12"), None, moment(published)))
    # Around full hours, states end others across the edge.
    edges = [START - START % 3600 + 3600 * hour + beside for hour in range(1, 6) for beside in (-301, -300, -1, 0, 299, 300)]
    messages += [(rng.choice("ab"), "x", time, None, "RUNNING", 0.0, 0.0, rng.choice("12"), None, moment(time + rng.choice([0, 2, 3700]))) for time in edges for _ in range(2)]
    messages += [("old", "x", -(1 << 63), None, "RUNNING", 0.0, 0.0, "1", None, moment(START)), ("new", "x", (1 << 63) - 1, None, "RUNNING", 0.0, 0.0, "1", None, moment(START))]
    requests = [(i, moment(START + rng.choice([rng.randrange(21_000), 300 * rng.randrange(70), rng.random() * 20_000])), rng.choice(["a", "b", "old", "new", "nobody"]),
                 rng.choice(["RUNNING", "WALKING", "running", None]), None, None, None, None) for i in range(300)]
    requests += [(300 + i, moment(time + i % 3), "ab"[i % 2], "RUNNING", None, None, None, None) for i, time in enumerate(edges)]
    want = set()
    for request_id, at, requester, asked, *_ in requests:
        state = {}
        for user, name, time, _, kind, lat, lon, zip_code, _, published in messages:
            if published <= at and time <= at.timestamp():
                state[user] = max(state.get(user, (-(1 << 63),)), (time, kind, zip_code, name, lat, lon))
        if requester in state:
            want |= {(request_id, user, s[3], s[2], s[4], s[5], s[0]) for user, s in state.items()
                     if s[2] == state[requester][2] and s[1] == asked and s[0] >= at.timestamp() - 300}
    schema = TYPED_EVENT.simpleString()[7:-1] + ",publish_ts:timestamp"
    frame = spark.createDataFrame(messages + messages[:50], f"struct<{schema}>")
    found = [tuple(r) for r in active_now_matches(spark.createDataFrame(requests, MATCH_REQUESTS), frame).collect()]
    assert len(found) == len(want) > 50 and set(found) == want


def test_messages_are_decoded_once_for_all_steps(spark, data_dir):
    found = q.active_now_matches(spark, f"{data_dir}/sf0.01")
    # Without broadcasts, every step moves its rows, as with large tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert found.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("from_json") == 1 and final.count("ReusedExchange") == 2


def test_training_partners_of_a_crowd(spark, monkeypatch):
    monkeypatch.setattr(partners, "BLOCK", 16)
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(90)}", "RUNNING", rng.choice([0, 299, 300, -1, 20_000]), rng.choice("12")) for _ in range(1200)]
    rows += [(f"u{rng.randrange(90)}", rng.choice(["WALKING", "RUNNING", "IDLE"]), rng.randrange(-40_000, 40_000), "3") for _ in range(2000)]
    there, shared = defaultdict(set), defaultdict(set)
    for user, kind, time, place in rows:
        there[kind, place, time // 300].add(user)
    for (kind, _, slot), users in there.items():
        if kind != "IDLE":
            for a in users:
                for b in users - {a}:
                    shared[a, kind, b].add(slot)
    best = defaultdict(list)
    for (a, kind, b), slots in shared.items():
        best[a, kind].append((-len(slots), b))
    want = {(a, kind, b, -n, i) for (a, kind), found in best.items() for i, (n, b) in enumerate(sorted(found)[:10], 1)}
    events = spark.createDataFrame([(u, "n", t, None, k, 0.0, 0.0, z, None) for u, k, t, z in rows], TYPED_EVENT)
    assert Counter(map(tuple, partners.training_partners(events).collect())) == Counter(want)


def test_lookup_reads_the_last_complete_version(spark, scratch):
    row = lambda total: spark.createDataFrame([("RUNNING", "0123", "b", 1.0, None, total, None)], STATS)
    table = f"{scratch}/stats"
    publish_snapshot(row(1.0), table, "activity_type", ["zip"])
    publish_snapshot(row(2.0), table, "activity_type", ["zip"])
    row(3.0).write.parquet(f"{table}/v{2:08d}")  # written, but not committed
    requests = spark.createDataFrame([(i, None, "a", kind, None, None, None, None) for i, kind in enumerate(["RUNNING", "RUNNING", "running", None])], MATCH_REQUESTS)
    users = spark.createDataFrame([("a", "n", "0123", 0.0, 0.0)], USERS)
    found = published_stats_lookup(requests, users, table)
    assert sorted(map(tuple, found.collect())) == [(i, "b", "0123", "RUNNING", 1.0, None, 2.0, None) for i in (0, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(zip,0123)" in plan or "In(zip, [0123])" in plan
