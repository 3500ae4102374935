"""Results that are summed up in steps equal those computed in one go."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from pacetrail.operators.places import marker_clusters_by_zoom
from pacetrail.plans.area_sketches import add_area_sketches, read_area_users
from pacetrail.streaming.archive import not_landed, offset_ranges

DAY = 86400


def test_marker_clusters_equal_those_of_each_zoom(spark):
    rng = random.Random(3)
    places = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(200)]
    places += [(40 + rng.gauss(0, 0.001), -74 + rng.gauss(0, 0.001)) for _ in range(200)] + [(0.0, 0.0), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0)]
    want = defaultdict(list)
    for lat, lon in places:
        bounded = math.radians(max(min(lat, 85.0511287798), -85.0511287798))
        y = (1 - math.log(math.tan(bounded) + 1 / math.cos(bounded)) / math.pi) / 2
        for zoom in range(19):
            want[zoom, math.floor((lon + 180) / 360 * 256 * 2**zoom / 80), math.floor(y * 256 * 2**zoom / 80)].append((lat, lon))
    found = marker_clusters_by_zoom(spark.createDataFrame(places, "lat double, lon double")).collect()
    assert {(r["zoom"], r["cell_x"], r["cell_y"]): (r["users"], r["lat"], r["lon"]) for r in found} == {
        cell: (len(at), pytest.approx(sum(a for a, _ in at) / len(at)), pytest.approx(sum(o for _, o in at) / len(at))) for cell, at in want.items()}


def test_users_per_area_from_stored_days(spark, scratch):
    rng = random.Random(4)
    events = [(str(rng.randrange(3000)), day * DAY + rng.randrange(DAY), rng.choice(["00501", "10001"]), "RUNNING") for day in range(4) for _ in range(3000)]
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, time long, zip string, activity_type string")
    table = f"{scratch}/sketches"
    for day in range(4):  # each batch also has late and repeated events of the days before
        add_area_sketches(frame([e for e in events if e[1] // DAY == day or (e[1] // DAY < day and e[1] % 7 == 0)]), table, f"day-{day}")
    add_area_sketches(frame([e for e in events if e[1] // DAY == 3]), table, "day-3")

    def check(found, rows):
        exact = defaultdict(set)
        for user, _, zip_code, activity in rows:
            exact[zip_code, activity].add(user)
        assert {(r["zip"], r["activity_type"]): r["users_estimate"] for r in found.collect()} == {
            key: pytest.approx(len(users), rel=0.05, abs=1) for key, users in exact.items()}

    check(read_area_users(spark, table), events)
    check(read_area_users(spark, table, DAY, 2 * DAY), [e for e in events if e[1] // DAY in (1, 2)])


def test_landed_offsets_are_kept_as_ranges(spark, scratch):
    schema = "topic string, feed_partition int, msg_offset long"
    dense = [("live", p, o) for p in range(2) for o in range(60000, 70000)]
    sparse = [("live", 2, o) for o in range(0, 300, 3)] + [("old", 0, 5)]
    offset_ranges(spark.createDataFrame(dense, schema)).write.parquet(f"{scratch}/ranges/batch_id=0")
    offset_ranges(spark.createDataFrame(sparse, schema)).write.parquet(f"{scratch}/ranges/batch_id=1")
    assert spark.read.parquet(f"{scratch}/ranges/batch_id=0").count() == 4  # two per partition, as blocks of offsets end at 65,536
    new = [("live", 0, 59999), ("live", 1, 70000), ("live", 2, 4), ("old", 0, 4), ("old", 1, 5)]
    batch = spark.createDataFrame(new + dense[::1000] + sparse, schema)
    assert sorted(tuple(r) for r in not_landed(batch, f"{scratch}/ranges", 2).collect()) == sorted(new)
    assert not_landed(batch, f"{scratch}/ranges", 1).count() == len(new) + len(sparse)
