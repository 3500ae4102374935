"""SimHash components against a plain comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from pacetrail.llm import simhash


def brute_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: np.ndarray, names: list[int], distance: int) -> list[int]:
    """The least name reachable over links of at most ``distance`` bits, by repeated comparison of all pairs."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    least = np.array(names)
    while True:
        lower = np.where(near, least[None, :], least.max()).min(axis=1)
        if (lower == least).all():
            return least.tolist()
        least = lower


def crowd(size: int, flips: int, seed: int) -> np.ndarray:
    """Random fingerprints, half of them a few flipped bits away from one centre."""
    rng = np.random.default_rng(seed)
    far = rng.integers(0, 2**63, size // 2, dtype=np.uint64)
    bits = np.uint64(1) << rng.integers(0, 64, (size - size // 2, flips)).astype(np.uint64)
    return np.unique(np.concatenate([far, far[0] ^ np.bitwise_xor.reduce(bits, axis=1)]))


@pytest.mark.parametrize(("flips", "distance"), [(1, 2), (3, 2), (6, 1), (4, 3)])
def test_trees_find_all_links(spark, monkeypatch, flips, distance):
    """Many small shards: every component is whole, although its members lie in several."""
    monkeypatch.setattr(simhash, "SHARD_SIZE", 256)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 32)
    prints = crowd(3000, flips, seed=flips)
    rows = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, id long")
    edges = simhash.link_fingerprints(rows, distance)
    found = {r["node"]: r["component"] for r in simhash.connected_components(edges).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == components(prints, list(range(len(prints))), distance)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowds_that_no_vantage_point_divides(distance):
    prints = crowd(600, 4, seed=9)
    a, b = next(simhash._link_dense(prints, np.arange(len(prints)), distance))
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= distance).all()
    least = np.arange(len(prints))
    for _ in range(len(prints)):
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
    assert least.tolist() == components(prints, list(range(len(prints))), distance)


def test_components_of_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Stone", "river", "CLOUD", "été", "lamp", "日本", "paper"], k=rng.randrange(1, 300))) for _ in range(60)]
    texts += [texts[0], texts[0].lower(), texts[1] + " lamp", None, "", " \t\n", "one", "one two", "ONE two three", "a\x0bb\x0cc\rd", "nb\xa0sp", "x " * 70000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, texts[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, shard string").repartition(5)
    found = simhash.simhash_components(docs).collect()
    assert len(found) == len(rows)
    prints = np.array([brute_fingerprint(t) for t in texts], dtype=np.uint64)
    want = {(i, f"{int(p):016x}", c) for i, (p, c) in enumerate(zip(prints, components(prints, list(range(len(texts))), 2)))}
    assert {tuple(r) for r in found} == want | {(None, f"{int(prints[0]):016x}", 0)}
    assert simhash.simhash_components(docs.limit(0)).count() == 0
