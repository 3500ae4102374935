"""Nearest centres over the whole globe, against comparing every pair."""

from __future__ import annotations

import math
import random

import pytest

from pacetrail.operators.nearest_zip import locate_events, nearest_zips

LOCATIONS = "zip string, lat double, lon double, city string"


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return 2 * 111300 * math.degrees(math.asin(math.sqrt(min(h, 1))))


def test_nearest_zips_equal_brute_force(spark):
    rng = random.Random(7)
    centres = [(f"{i:05}", rng.uniform(-90, 90), rng.uniform(-180, 180), "far") for i in range(60)]
    centres += [(f"1{i:04}", 40 + rng.gauss(0, 0.2), -74 + rng.gauss(0, 0.2), "near") for i in range(200)]
    centres += [("20000", 10.0, 179.9, "east"), ("20001", 89.9, 0.0, "pole"), ("20003", 5.0, 5.0, "b"), ("20002", 5.0, 5.0, "a"), ("00000x", None, 1.0, "none")]
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)] + [(40 + rng.gauss(0, 0.3), -74 + rng.gauss(0, 0.3)) for _ in range(150)]
    places += [(10.0, -179.9), (89.9, 180.0), (5.0, 5.0), (5.0, 5.0)]
    found = nearest_zips(spark.createDataFrame(places, "lat double, lon double"), spark.createDataFrame(centres, LOCATIONS)).collect()
    assert len(found) == len(set(places))
    for r in found:
        distance, zip_code, city = min((metres(r["lat"], r["lon"], lat, lon), z, c) for z, lat, lon, c in centres if lat is not None)
        assert (r["zip"], r["city"], r["distance_m"]) == (zip_code, city, pytest.approx(distance, abs=1e-3))


def test_events_without_zip_or_locations(spark):
    names = "user_id name time activity_group_id activity_type lat lon zip city".split()
    rows = [("1", "A", "5", "0", "IDLE", "1.5", "2.5", z, None) for z in (None, "", "00501")] + [("1", "A", "soon", "0", "IDLE", "1.5", "2.5", None, None)]
    history = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    out = locate_events(history, spark.createDataFrame([], LOCATIONS)).collect()
    assert sorted(((r["sent_zip"], r["zip"], r["distance_m"]) for r in out), key=str) == [("", None, None), ("00501", None, None), (None, None, None)]
