"""Small hand-built cases with known answers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pacetrail.functions.validation import is_valid_event
from pacetrail.operators import directory, events, feed, schedule, sessions, stats
from pacetrail.schemas import AWAKE_WINDOWS, ENROLLMENTS, FEED_MESSAGE, HISTORY, PLANNED_INTERVALS

# (user_id, time, group id, activity, zip, lat): a duplicate, text-vs-number
# ordering, one-sample sessions, an interrupted run and a user who moves.
SESSION_ROWS = [
    ("00000001", "900", "850", "RUNNING", "01234", "36.5"),
    ("00000001", "1200", "850", "RUNNING", "01234", "36.5"),
    ("00000001", "1200", "850", "RUNNING", "01234", "36.5"),
    ("00000001", "1500", "1450", "WALKING", "01234", "36.5"),
    ("00000001", "1800", "850", "RUNNING", "01234", "36.5"),
    ("00000001", "9000", "9000", "RUNNING", "01234", "36.5"),
    ("00000002", "900", "900", "RUNNING", "01234", "36.5"),
    ("00000002", "1200", "900", "RUNNING", "01234", "36.5"),
    ("00000002", "1500", "900", "RUNNING", "01234", "36.75"),
    ("00000003", "900", "900", "RUNNING", "93645", "37.0"),
    ("00000003", "1500", "900", "RUNNING", "93645", "37.0"),
]


def history_rows(spark, rows):
    full = [(u, f"User {u[-1]}", t, g, a, lat, "-119.5", z, "Alder", "f1") for u, t, g, a, z, lat in rows]
    return spark.createDataFrame(full, HISTORY)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_stats_by_position(spark):
    typed = events.typed_events(history_rows(spark, SESSION_ROWS))
    got = stats.activity_stats(sessions.session_durations(sessions.assign_sessions(typed)))
    assert as_set(got, "user_id", "zip", "lat", "activity_type", "sum", "avg") == {
        ("00000001", "01234", 36.5, "RUNNING", 900.0, 450.0),
        ("00000001", "01234", 36.5, "WALKING", 0.0, 0.0),
        ("00000002", "01234", 36.5, "RUNNING", 300.0, 300.0),
        ("00000002", "01234", 36.75, "RUNNING", 0.0, 0.0),
        ("00000003", "93645", 37.0, "RUNNING", 600.0, 600.0),
    }


def test_moving_user_one_session_without_position(spark):
    typed = events.typed_events(history_rows(spark, SESSION_ROWS))
    got = stats.activity_stats(sessions.session_durations(typed, by_position=False), by_position=False)
    row = [r for r in got.collect() if r["user_id"] == "00000002"]
    assert len(row) == 1 and row[0]["sum"] == 600.0 and row[0]["lat"] == 36.75


def test_directory_keeps_latest_position_and_distinct_users_keeps_both(spark):
    typed = events.typed_events(history_rows(spark, SESSION_ROWS))
    users = {r["user_id"]: r for r in directory.user_directory(typed).collect()}
    assert users["00000002"]["lat"] == 36.75 and users["00000001"]["zip"] == "01234"
    moved = [r for r in directory.distinct_users(typed).collect() if r["user_id"] == "00000002"]
    assert len(moved) == 2


def test_labels_follow_priority_sleep_and_runs(spark):
    day = datetime.date(1970, 1, 1)
    enrol = spark.createDataFrame([("u1", day, day)], ENROLLMENTS)
    awake = spark.createDataFrame([("u1", day, 300, 2100)], AWAKE_WINDOWS)
    plans = spark.createDataFrame(
        [("u1", day, "RUNNING", 550, 2400), ("u1", day, "CYCLING", 900, 1200), ("u1", day, "WALKING", 1200, 1500),
         ("u1", day, "WALKING", 1200, 1500)],
        PLANNED_INTERVALS,
    )
    got = {r["time"]: (r["activity_type"], r["activity_group_id"])
           for r in schedule.history_from_plans(enrol, awake, plans).where("time <= 2700").collect()}
    assert got == {
        0: ("SLEEPING", 0), 300: ("IDLE", 300), 600: ("RUNNING", 550), 900: ("CYCLING", 900),
        1200: ("WALKING", 1200), 1500: ("WALKING", 1200), 1800: ("RUNNING", 550), 2100: ("RUNNING", 550),
        2400: ("SLEEPING", 550), 2700: ("SLEEPING", 2400),
    }
    labels = schedule.label_planned_ticks(enrol, awake, plans)
    assert labels.count() == 288
    assert labels.where("time = 2700").first()["activity_group_id"] == 0


def test_grid_skips_reversed_and_null_ranges(spark):
    d1, d2 = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)
    enrol = spark.createDataFrame([("a", d1, d2), ("b", d2, d1), ("c", None, d2)], ENROLLMENTS)
    grid = schedule.expand_time_grid(enrol)
    assert grid.count() == 576 and as_set(grid, "user_id") == {("a",)}
    assert grid.agg(F.min("time")).first()[0] == 1772409600


def test_wire_variants_decode_to_the_same_event(spark):
    ts = datetime.datetime(2026, 3, 2)
    quoted = '{"user_id": "00000001", "name": "Ari", "time": "1704067200", "activity_group_id": "1704067200", "activity_type": "RUNNING", "lat": "36.5", "lon": "-119.5", "zip": "01234", "city": "Alder"}'
    bare = '{"user_id": "00000001", "name": "Ari", "time": 1704067200, "activity_group_id": 1704067200, "activity_type": "RUNNING", "lat": 36.5, "lon": -119.5, "zip": "01234", "city": "Alder"}'
    no_city = '{"user_id": "00000001", "name": "Ari", "time": "1704067200", "activity_type": "RUNNING", "lat": "36.5", "lon": "-119.5", "zip": "01234"}'
    escaped = '{"user_id": "00000001", "name": "A\\"ri \\u00e9", "time": "1704067200", "activity_type": "RUNNING", "lat": "36.5", "lon": "-119.5", "zip": "01234"}'
    bad = [
        quoted.replace('"1704067200", "activity_group_id"', '"soon", "activity_group_id"'),
        quoted.replace('"user_id": "00000001", ', ""),
        quoted[:60],
        quoted + " trailing",
        quoted + quoted,
        quoted + ", " + quoted,
        quoted + "], [" + quoted,
        quoted.replace('"', "'"),
        bare.replace("36.5", "NaN"),
        "",
        None,
    ]
    msgs = [(i, "t", 0, ts, v) for i, v in enumerate([quoted, bare, no_city, escaped] + bad)]
    frame = spark.createDataFrame(msgs, FEED_MESSAGE)
    good = {r["msg_offset"]: r for r in feed.typed_messages(frame).collect()}
    assert sorted(good) == [0, 1, 2, 3]
    assert good[0].asDict() | {"msg_offset": 0} == good[1].asDict() | {"msg_offset": 0}
    assert good[0]["zip"] == "01234" and good[0]["user_id"] == "00000001"
    assert good[2]["city"] is None and good[2]["activity_group_id"] is None
    assert good[3]["name"] == 'A"ri é'
    assert sorted(r["msg_offset"] for r in feed.rejected_messages(frame).collect()) == list(range(4, len(msgs)))


def test_validation_edges(spark):
    base = ["00000001", " Name ", "100", None, "IDLE", "36.5", "-119.5", "01234", None, "f"]

    def row(**changes):
        values = dict(zip(HISTORY.fieldNames(), base))
        values.update(changes)
        return tuple(values[n] for n in HISTORY.fieldNames())

    cases = {
        "plain": (row(), True),
        "negative time": (row(time="-5"), True),
        "leading zeros": (row(time="007"), True),
        "signed lat": (row(lat="+36.5"), True),
        "space in time": (row(time=" 100"), False),
        "plus time": (row(time="+100"), False),
        "overflow": (row(time="9223372036854775808"), False),
        "max long": (row(time="9223372036854775807"), True),
        "exponent": (row(time="1.77e9"), False),
        "newline": (row(time="100\n"), False),
        "comma lat": (row(lat="36,5"), False),
        "bare point": (row(lat="5."), False),
        "leading point": (row(lat=".5"), False),
        "exponent lat": (row(lat="1e2"), False),
        "empty lat": (row(lat=""), False),
        "bad group id": (row(activity_group_id="x"), False),
        "null name": (row(name=None), False),
        "any activity text": (row(activity_type=" swimming"), True),
    }
    frame = spark.createDataFrame([(k,) + v[0] for k, v in cases.items()], "case string, " + HISTORY.simpleString()[7:-1].replace(":", " "))
    valid = {r["case"] for r in frame.where(is_valid_event()).collect()}
    assert valid == {k for k, v in cases.items() if v[1]}
    kept = events.typed_events(frame.drop("case")).where("time = 100").first()
    assert kept["name"] == " Name " and kept["user_id"] == "00000001" and kept["zip"] == "01234"
