"""Hard negatives against scoring every anchor with every row, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacetrail.llm import hard_negatives as mining


def expected(rows):
    """The same by brute force over (vec_id, label, embedding)."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, other)), i) for i, (_, other) in usable.items() if i != a)
        for ps, p in [(s, i) for s, i in scores if usable[i][0] == label][:5]:
            hard = [(s, i) for s, i in scores if usable[i][0] != label and 30 * -ps <= 100 * -s <= 90 * -ps][:10]
            found |= {(a, p, rank, i, -ps, -s) for rank, (s, i) in enumerate(hard, 1)}
    return found


def made_up(rng, size):
    """Crowds, loose vectors, copies, zeros and rows that take no part."""
    centres = rng.normal(size=(5, 6))
    rows = []
    for i in range(size):
        v = (centres[rng.integers(5)] + rng.normal(size=6) * rng.choice([0.02, 0.5, 2])) * rng.choice([0.1, 1, 30])
        rows.append((i, int(rng.integers(4)), v.tolist()))
    copies = [(size + i, i % 4, rows[i % 7][2]) for i in range(60)]
    odd = [[0.0] * 6, [0.001] * 6, [], [1.0, 2.0], None, [1.0, None], [math.nan] * 6, [math.inf] + [0.0] * 5]
    return [*rows, *copies, *((size + 100 + i, 1, v) for i, v in enumerate(odd)), (size + 200, None, [1.0] * 6), (None, 1, [1.0] * 6)]


@pytest.mark.parametrize(("size", "group_rows", "strip"), [(700, 64, 16), (300, 4096, 512)])
def test_equals_scoring_everything(spark, monkeypatch, size, group_rows, strip):
    monkeypatch.setattr(mining, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(mining, "STRIP", strip)
    rows = made_up(np.random.default_rng(size), size)
    table = spark.createDataFrame([(*r, 0, "clash") for r in rows], "vec_id long, label int, embedding array<double>, norm int, group string").repartition(6)
    found = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.normal(size=(300, 5)) * rng.choice([1, 50, 4000], size=(300, 1)))
    vectors[:100] = np.floor(vectors[0] * rng.uniform(0, 3, size=(100, 1)))
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors / np.maximum(norms, 1)[:, None]
    angles = np.arccos(np.clip(units @ units[[0, 150, 250]].T / np.linalg.norm(units[[0, 150, 250]], axis=1), -1, 1))
    lower, upper = mining.score_bounds(angles, norms, angles, angles, norms, norms)
    scores = vectors @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper - lower)[:100, :100].max() < scores.max() / 100
