"""The history reader takes every format the jobs write, and SQL arguments stay values."""

from __future__ import annotations

from pacetrail.operators import events
from pacetrail.operators.feed import typed_messages
from pacetrail.operators.sql import activity_sql
from pacetrail.plans import ingestion
from pacetrail.sources.feed import distinct_messages
from pacetrail.sources.history import read_history_files
from pacetrail.sources.tables import read_table

WIRE_TYPED = ["user_id", "name", "time", "activity_group_id", "activity_type", "lat", "lon", "zip", "city"]


def test_archived_and_compacted_lines_read_as_history(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    messages = distinct_messages(read_table(spark, folder, "feed_messages"))
    ingestion.land_messages(messages, [f"{scratch}/history"], 0)
    ingestion.compact_lines(spark, f"{scratch}/history", f"{scratch}/compacted", target_bytes=1_000_000)
    want = typed_messages(messages).select(*WIRE_TYPED)
    for landed in (f"{scratch}/history", f"{scratch}/compacted"):
        got = events.typed_events(read_history_files(spark, landed)).select(*WIRE_TYPED)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        raw = read_history_files(spark, landed)
        assert raw.count() == messages.count()
        assert events.rejected_events(raw).count() == messages.count() - want.count()


def test_sql_arguments_are_bound_not_pasted(spark, data_dir):
    typed = events.typed_events(read_table(spark, f"{data_dir}/sf0.001", "wear_events"))
    query = "SELECT count(*) AS n FROM activity WHERE activity_type = :kind"
    runs = activity_sql(typed, query, {"kind": "RUNNING"}).first()["n"]
    assert runs == typed.where("activity_type = 'RUNNING'").count()
    # Made-up hostile text: bound as a value it matches nothing and changes nothing.
    hostile = "RUNNING' OR '1'='1"
    assert activity_sql(typed, query, {"kind": hostile}).first()["n"] == 0
