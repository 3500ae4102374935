"""Queries without one fixed answer, checked by their defining properties on the odd tables."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from pacetrail import queries as q
from pacetrail import query_sql as sql
from pacetrail.operators import events
from pacetrail.sources.history import read_history_files
from pacetrail.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_for

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def duck(odd):
    return duck_for(odd)


def test_approximate_users_within_bound(spark, odd, duck):
    got = {(r["zip"], r["activity_type"]): r["users_estimate"] for r in q.approx_users_per_area_activity(spark, odd).collect()}
    exact = duck.execute("WITH " + sql.VALID_EVENTS + " SELECT zip, activity_type, count(DISTINCT user_id) AS e FROM typed GROUP BY ALL").fetchall()
    assert set(got) == {(z, a) for z, a, _ in exact}
    for z, a, e in exact:
        assert abs(got[(z, a)] - e) <= max(1, 0.05 * e)


def test_scatter_stays_in_radius_is_stable_and_seeded(spark, odd):
    one = q.scatter_user_locations(spark, odd)
    again = q.scatter_user_locations(spark, odd)
    other = q.scatter_user_locations(spark, odd, seed=1)
    centres = q.users_with_location(spark, odd).select("user_id", "centre_lat", "centre_lon")
    joined = one.join(centres, "user_id").collect()
    assert joined
    for r in joined:
        dy = (r["lat"] - r["centre_lat"]) * 111300.0
        dx = (r["lon"] - r["centre_lon"]) * 111300.0 * math.cos(math.radians(r["centre_lat"]))
        assert math.hypot(dx, dy) <= 3000.0 + 1e-6
    assert sorted(one.collect()) == sorted(again.collect())
    assert sorted(one.collect()) != sorted(other.collect())
    spread = [math.hypot((r["lat"] - r["centre_lat"]) * 111300.0, 0) for r in joined]
    assert max(spread) > 300.0


def test_marker_clusters_count_every_user_at_every_zoom(spark, odd):
    clusters = q.marker_clusters_by_zoom(spark, odd)
    users = q.user_directory_of(spark, odd).count()
    per_zoom = {r["zoom"]: r["n"] for r in clusters.groupBy("zoom").agg(F.sum("users").alias("n")).collect()}
    assert sorted(per_zoom) == list(range(19)) and set(per_zoom.values()) == {users}
    counts = [r["c"] for r in clusters.groupBy("zoom").agg(F.count("*").alias("c")).orderBy("zoom").collect()]
    assert counts == sorted(counts)


def test_fact_table_ids(spark, odd, duck):
    facts = q.activity_master(spark, odd)
    cols = ["activity_type", "user_id", "name", "time", "lat", "lon", "zip"]
    assert_same_rows(facts.select(*cols).toPandas(), duck.execute(sql.EVENT_FACTS_WITHOUT_ID_SQL).df())
    assert facts.select("activity_id").distinct().count() == facts.count()
    assert all(UUID.match(r["activity_id"]) for r in facts.select("activity_id").collect())


def test_exported_history_reads_back(spark, odd):
    lines = q.export_user_history(spark, odd)
    typed = q.typed_history_events(spark, odd).drop("landed_file")
    assert lines.count() == typed.count()
    folder = lines.inputFiles()[0].rsplit("/", 1)[0]
    back = events.typed_events(read_history_files(spark, folder)).drop("landed_file")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_replay_sends_every_row(spark, odd):
    sent = q.history_replay(spark, odd)
    landed = read_table(spark, odd, "wear_events")
    assert sent.count() == landed.count()
    wire = [c for c in landed.columns if c != "landed_file"]
    back = read_history_files(spark, sent.inputFiles()[0].rsplit("/", 1)[0]).select(*wire)
    assert back.exceptAll(landed.select(*wire)).count() == 0


def test_compaction_keeps_lines(spark, odd, duck):
    out = q.history_compaction(spark, odd)
    want = sorted(v if v is not None else "" for v in duck.execute(sql.DISTINCT_FEED_MESSAGES_SQL).df()["value"])
    assert sorted(r["value"] for r in out.select("value").collect()) == want
    assert out.select("file").distinct().count() == 1
