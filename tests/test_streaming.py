"""Streams over several micro-batches, stopped and restarted, equal one pass over all messages."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacetrail import query_sql as sql
from pacetrail.schemas import FEED_MESSAGE
from pacetrail.sources.feed import IDENTITY, read_feed_stream
from pacetrail.sources.sinks import read_snapshot
from pacetrail.streaming import merges, sessions
from pacetrail.streaming.archive import archive_feed
from pacetrail.streaming.sessions import stream_assign_sessions
from pacetrail.streaming.sql import read_batches, stream_activity_sql
from tests.helpers import assert_same_rows, duck_for

PARTS = 4


def stage(feed: pd.DataFrame, folder: str, parts: range) -> None:
    """Write the feed, in arrival order, as numbered files with increasing modification times."""
    ordered = feed.sort_values(["publish_ts", "topic", "feed_partition", "msg_offset"], kind="stable")
    size = -(-len(ordered) // PARTS)
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in parts:
        path = f"{folder}/part-{i:03d}.parquet"
        chunk = ordered.iloc[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)
        os.utime(path, (base + i, base + i))


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def feed(odd):
    frame = pq.read_table(f"{odd}/feed_messages.parquet").to_pandas()
    return frame[FEED_MESSAGE.fieldNames()]


@pytest.fixture(scope="module")
def duck(odd):
    return duck_for(odd)


def run_twice(spark, feed, folder, start):
    """Stage half the files, run, stage the rest, run again from the same checkpoint."""
    stage(feed, folder, range(0, PARTS // 2))
    start(read_feed_stream(spark, folder, max_files_per_trigger=1))
    stage(feed, folder, range(PARTS // 2, PARTS))
    start(read_feed_stream(spark, folder, max_files_per_trigger=1))


@pytest.mark.parametrize("whole_every", [1, 3, 32])
def test_session_ids_carry_across_batches(spark, scratch, feed, duck, monkeypatch, whole_every):
    monkeypatch.setattr(sessions, "WHOLE_EVERY", whole_every)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_twice(spark, feed, f"{scratch}/in", lambda s: stream_assign_sessions(s, out, ckpt))
    assert_same_rows(read_batches(spark, out).toPandas(), duck.execute(sql.LIVE_SESSION_IDS_SQL).df())
    assert not os.path.exists(f"{ckpt}/state"), "messages are remembered by ranges of offsets, not one by one"


def test_large_session_ids_stay_exact(spark):
    """Made-up arrivals of one user: an id above 2^53 beside missing ones, in an hour of its own each."""
    moment = lambda hour: f"timestamp'2026-03-02 {hour:02d}:00:00'"
    rows = " union all ".join(
        f"select 'activity_stream' topic, 0 feed_partition, {i}L msg_offset, {moment(i)} publish_ts, 'u' user_id, {time}L time, '{kind}' activity_type, {gid} activity_group_id"
        for i, (time, kind, gid) in enumerate([(10, "IDLE", "null"), (20, "IDLE", "9007199254740993L"), (15, "RUNNING", "null"), (30, "IDLE", "0L"), (40, "WALKING", "null")]))
    state = spark.createDataFrame([("u", 9, "IDLE", 5)], sessions.STATE)
    labelled = sessions.label_arrivals(spark.sql(rows), state)
    found = labelled.orderBy("msg_offset").select("activity_group_id", "run_start", "late").collect()
    assert found == [(None, 5, False), (9007199254740993, 5, False), (None, None, True), (0, 5, False), (None, 40, False)]
    assert sessions.state_after(labelled, state).collect() == [("u", 40, "WALKING", 40)]
    assert "Python" not in labelled._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("update,table,schema,statement", [
    (merges.update_session_serving, "activity_by_user", merges.LATEST_SESSION, sql.LIVE_LATEST_SESSIONS_SQL),
    (merges.update_live_stats, "activity_avg", merges.LIVE_STATS, sql.LIVE_STATS_SQL),
    (merges.update_live_users, "user", merges.LIVE_USERS, sql.LIVE_USERS_SQL),
])
def test_merged_tables_equal_one_pass(spark, scratch, feed, duck, update, table, schema, statement):
    root, ckpt = f"{scratch}/root", f"{scratch}/ckpt"
    run_twice(spark, feed, f"{scratch}/in", lambda s: merges.run_merges(s, root, ckpt, update))
    got = read_snapshot(spark, f"{root}/{table}", schema)
    if "time" in got.columns and table == "user":
        got = got.drop("time")
    assert_same_rows(got.toPandas(), duck.execute(statement).df())


def test_fact_table_once_per_event(spark, scratch, feed, duck):
    root, ckpt = f"{scratch}/root", f"{scratch}/ckpt"
    run_twice(spark, feed, f"{scratch}/in", lambda s: merges.run_merges(s, root, ckpt, merges.append_live_facts))
    facts = spark.read.parquet(f"{root}/activity_master")
    cols = ["activity_type", "user_id", "name", "time", "lat", "lon", "zip"]
    want = duck.execute("WITH " + sql.LIVE_EVENTS + " SELECT DISTINCT " + ", ".join(cols) + " FROM live").df()
    assert_same_rows(facts.select(*cols).toPandas(), want)
    assert facts.select("activity_id").distinct().count() == facts.count()


def test_archive_lands_each_message_once(spark, scratch, feed, duck):
    root, ckpt = f"{scratch}/root", f"{scratch}/ckpt"
    run_twice(spark, feed, f"{scratch}/in", lambda s: archive_feed(s, root, ckpt))
    index = spark.read.parquet(f"{root}/index").select(*IDENTITY, "value")
    assert_same_rows(index.toPandas(), duck.execute(sql.DISTINCT_FEED_MESSAGES_SQL).df())
    expected = sorted(v if v is not None else "" for v in duck.execute(sql.DISTINCT_FEED_MESSAGES_SQL).df()["value"])
    for folder in ("history", "cached"):
        lines = sorted(r["value"] for r in spark.read.text(f"{root}/{folder}").select("value").collect())
        assert lines == expected


def test_sql_per_batch_keeps_redeliveries(spark, scratch, feed, duck):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_twice(spark, feed, f"{scratch}/in",
              lambda s: stream_activity_sql(s, "SELECT * FROM activity", out, f"{scratch}/q", ckpt, processing_time="1 second"))
    assert_same_rows(read_batches(spark, out).toPandas(), duck.execute(sql.STREAM_ACTIVITY_ROWS_SQL).df())
    assert spark.read.parquet(f"{scratch}/q").count() > 0
