"""Hour summaries and the tables kept current from them, against a recompute over all events.  All events are made up for the test."""

from __future__ import annotations

import random

from pacetrail.operators.directory import user_directory
from pacetrail.operators.events import typed_events
from pacetrail.operators.run_summaries import summarise_hours, summarised_sessions
from pacetrail.operators.sessions import assign_sessions, session_durations
from pacetrail.plans.current_tables import CurrentTables, time_bounds
from pacetrail.schemas import TYPED_EVENT, WIRE_FIELDS
from tests.helpers import assert_same_rows

COLUMNS = ["user_id", "name", "time", "activity_group_id", "activity_type", "lat", "lon", "zip", "city"]


def made_up(rng, size, days=3):
    rows = []
    for _ in range(size):
        user, start = rng.randrange(6), rng.choice([None, 0, 0, rng.randrange(days) * 86400])
        time = rng.choice([rng.randrange(days * 86400), rng.randrange(days * 24) * 3600, rng.randrange(days * 24) * 3600 - 1])
        kind = rng.choice(["WALKING", "RUNNING"]) if rng.random() < 0.3 else "SLEEPING"
        rows.append((f"{user:08d}", f"n{rng.randrange(2)}", time, start, kind, float(rng.randrange(2)), 1.0, f"0{user % 2}", None))
    return rows + [("far", "x", t, None, "IDLE", 0.0, 0.0, "z", None) for t in (-(1 << 63), -1, (1 << 63) - 1)]


def test_summaries_give_the_sessions_of_all_events(spark):
    events = spark.createDataFrame(made_up(random.Random(1), 1500), TYPED_EVENT)
    want = session_durations(assign_sessions(events)).drop("activity_group_id").toPandas()
    assert_same_rows(summarised_sessions(summarise_hours(events)).drop("activity_group_id").toPandas(), want)


def test_events_of_other_days_are_not_read(spark, scratch, monkeypatch):
    events = spark.createDataFrame(made_up(random.Random(3), 400), TYPED_EVENT).where("time between 0 and 259199")
    tables = CurrentTables(spark, scratch)
    tables.add(events, "first")
    read = []
    monkeypatch.setattr(type(tables.events), "read", lambda self, pieces, old=type(tables.events).read: read.append((self.root, pieces)) or old(self, pieces))
    tables.add(events.where("time between 90000 and 93600"), "second")
    assert [pieces for root, pieces in read if root == tables.events.root] == [[(1, 0)]]


def landed_rows(spark, files, read=None):
    """Ten rows per file, of which one is invalid and one lacks its session id; ``read`` counts how often rows are read."""
    fields = lambda file, i: {"user_id": f"{i % 3}", "name": "n", "time": "soon" if i == 4 else str(file * 600 + i * 60), "activity_group_id": None if i == 5 else "0",
                              "activity_type": "IDLE", "lat": "1", "lon": "2.5", "zip": "01", "city": None, "landed_file": f"{file:03d}"}
    rows = [tuple(fields(file, i)[c] for c in [*WIRE_FIELDS, "landed_file"]) for file in files for i in range(10)]
    schema = ",".join(f"{c} string" for c in [*WIRE_FIELDS, "landed_file"])

    def counted(row):
        if read is not None:
            read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 10).map(counted), schema)


def test_time_bounds_enclose_the_hours():
    for time in (-(1 << 63), -3601, -1, 0, 3599, 10**15, (1 << 63) - 1):
        low, high = time_bounds(int(time // 3600), int(time // 3600))
        assert low <= time <= high
