"""More rows make more tasks and files, not larger ones."""

from __future__ import annotations

import glob

from pacetrail.operators import events, schedule, sessions
from pacetrail.plans import ingestion
from pacetrail.schemas import WIRE_FIELDS


def test_history_files_hold_a_given_number_of_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingestion, "ROWS_PER_FILE", 50)
    rows = spark.range(2000).selectExpr("cast(id % 7 as string) user_id", "id time")
    ingestion.write_user_history(rows, str(tmp_path / "out"))
    files = sorted(glob.glob(f"{tmp_path}/out/part-*"))
    lines = [open(f, encoding="utf-8").read().splitlines() for f in files]
    assert len(files) > 20 and max(map(len, lines)) < 200 and sum(map(len, lines)) == 2000
    users = [line.split('"user_id":"')[1][0] for own in lines for line in own]
    assert users == sorted(users)


def test_long_enrollments_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(schedule, "TICKS_PER_TASK", 288)
    enrollments = spark.sql("SELECT 'a' user_id, date'2020-01-01' first_day, date'2020-02-09' last_day")
    assert schedule.tick_tasks(enrollments) == 40


def test_records_are_grouped_in_tasks_of_a_given_size(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 50)
    text = [f"cast(id % 1000 as string) {name}" for name in WIRE_FIELDS]
    found = events.dedupe_records(spark.range(2000).selectExpr(*text, "cast(id as string) landed_file"))
    assert found.rdd.getNumPartitions() == 40
    assert {(r["copies"], r["first_file"]) for r in found.collect()} == {(2, min(str(n), str(n + 1000))) for n in range(1000)}


def test_timelines_are_scanned_in_tasks_of_a_given_size(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("cast(id % 7 as string) user_id", "id * 600 time", "'IDLE' activity_type", "0L activity_group_id")
    filled = sessions.assign_sessions(rows, events.tasks_for(rows))
    assert filled.rdd.getNumPartitions() == 40
    assert {(r["user_id"], r["activity_group_id"]) for r in filled.collect()} == {(str(n), n * 600) for n in range(7)}
