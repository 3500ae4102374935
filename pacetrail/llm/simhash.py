"""Near copies by SimHash fingerprints, compared exactly through vantage-point trees.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a text's
shingles, so texts that share most shingles differ in few bits.  Fingerprints within
``distance`` bits are linked, and linked groups are joined to components.

To find the links, fingerprints are dealt to shards by a tree: each node has a vantage point
and a radius, and sends a fingerprint inside when it lies within the radius, else outside.  Two
linked fingerprints are at most ``distance`` apart in their distance to any vantage point, so
those outside by no more than that are sent inside as well; every linked pair then meets in a
shard.  Shards are split further in the same way until they are small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.components import connected_components
from pacetrail.llm.text import stored

SHINGLE_WORDS = 3
SEED = 42
#: Shingles whose bits are counted at a time.
SLICE = 65536
#: Fingerprints meant for a shard, and how many of them the tree is fitted on.
SHARD_SIZE = 32768
SAMPLE_PER_SHARD = 32
#: The tree is fitted on no more fingerprints than this, whatever the number of documents.
SAMPLE_LIMIT = 1_000_000
#: Fingerprints compared directly, each with each.
LEAF_SIZE = 512
#: Vantage points tried for a split, and fingerprints that they are judged by.
VANTAGE_TRIES = 12
JUDGED = 4096
#: Parts into which the documents of each fingerprint are dealt for the last join.
SALTS = 32


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; 0 for a text without words.

    A to Z count as lower case.  Shingles are runs of three words joined by blanks; a shorter
    text is one shingle.  A bit is set where more than half of the shingles' hashes set it.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    runs = zip(*(words[i:] for i in range(width)))
    counts = np.zeros(64, dtype=np.int64)
    while part := list(islice(runs, SLICE)):
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in part])
        counts += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(words) - width + 1).view(">u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every document; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text or b"") for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, fingerprint long")


def best_split(prints: np.ndarray, distance: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that cut ``prints`` in two parts of little overlap, or None if none helps."""
    rng = np.random.default_rng(len(prints))
    judged = prints if len(prints) <= JUDGED else rng.choice(prints, JUDGED, replace=False)
    best, least = None, 0.95 * len(judged) ** 1.5
    for vantage in rng.choice(judged, min(VANTAGE_TRIES, len(judged)), replace=False):
        within = np.cumsum(np.bincount(np.bitwise_count(judged ^ vantage), minlength=65 + distance))
        inside, outside = within[distance : 65 + distance], len(judged) - within[:65]
        work = np.where((outside > 0) & (inside < len(judged)), inside ** 1.5 + outside ** 1.5, np.inf)
        if work.min() < least:
            best, least = (vantage, int(work.argmin())), work.min()
    return best


def fit_tree(sample: np.ndarray, distance: int, leaf_size: int) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage, radius, inside, outside) of a tree that cuts the sample into parts of about ``leaf_size``.

    A child of -1 - k is shard k; the last node is the root.  Without nodes there is one shard.
    """
    nodes, shards = [], 0

    def grow(part: np.ndarray) -> int:
        nonlocal shards
        split = best_split(part, distance) if len(part) > leaf_size else None
        if split is None:
            shards += 1
            return -shards
        away = np.bitwise_count(part ^ split[0])
        inside, outside = grow(part[away <= split[1]]), grow(part[away > split[1]])
        nodes.append((int(split[0]), split[1], inside, outside))
        return len(nodes) - 1

    grow(sample)
    return nodes


def route(prints: np.ndarray, nodes: list[tuple[int, int, int, int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and the shards that each goes to; near a boundary these are several."""
    if not nodes:
        return np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
    found, todo = [], [(len(nodes) - 1, np.arange(len(prints)))]
    while todo:
        node, at = todo.pop()
        if node < 0:
            found.append((at, np.full(len(at), -1 - node)))
        elif len(at):
            vantage, radius, inside, outside = nodes[node]
            away = np.bitwise_count(prints[at] ^ np.uint64(vantage))
            todo += [(inside, at[away <= radius + distance]), (outside, at[away > radius])]
    return np.concatenate([a for a, _ in found]), np.concatenate([s for _, s in found])


def _link_each(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Compare each with each; every member is linked to the least id of its group."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    if near.sum() == len(ids):
        return
    least = ids
    while True:
        lower = np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    moved = least != ids
    yield np.stack([ids[moved], least[moved]])


def _link_dense(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links within a crowd that no vantage point divides, without comparing each with each.

    Two fingerprints are within ``distance`` if some value lies between them: at most half of the
    distance, rounded down, from one and the rest from the other.  So all that are near a value
    are linked to the one nearest to it, where that is within the smaller half.
    """
    flips = np.zeros(1, dtype=np.uint64)
    for _ in range((distance + 1) // 2):
        flips = np.unique(flips[:, None] ^ np.r_[np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    between = (flips[:, None] ^ prints).reshape(-1)
    away = np.repeat(np.bitwise_count(flips), len(prints))
    owner = np.tile(ids, len(flips))
    order = np.lexsort((away, between))
    between, away, owner = between[order], away[order], owner[order]
    first = np.r_[True, between[1:] != between[:-1]]
    nearest = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    linked = ~first & (away[nearest] <= distance // 2)
    yield np.unique(np.stack([owner[linked], owner[nearest[linked]]]), axis=1)


def near_links(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Pairs of ids, two rows each, that connect all fingerprints within ``distance`` of each other."""
    todo = [(prints, ids)]
    while todo:
        prints, ids = todo.pop()
        if len(prints) <= LEAF_SIZE:
            yield from _link_each(prints, ids, distance)
            continue
        split = best_split(prints, distance)
        if split is None:
            yield from _link_dense(prints, ids, distance)
            continue
        away = np.bitwise_count(prints ^ split[0])
        for part in (away <= split[1] + distance, away > split[1]):
            todo.append((prints[part], ids[part]))


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (a, b) that connect all rows of ``prints`` (distinct fingerprint, id) within ``distance`` bits."""
    total = prints.count()
    sampled = min(SAMPLE_LIMIT, total // SHARD_SIZE * SAMPLE_PER_SHARD)
    chosen = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(total, 1))) < sampled).select("fingerprint")
    sample = np.array([r[0] for r in chosen.collect()] if sampled else [], dtype=np.int64).view(np.uint64)
    nodes = fit_tree(np.sort(sample), distance, max(SAMPLE_PER_SHARD, len(sample) * SHARD_SIZE // max(total, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shard = route(batch.column("fingerprint").to_numpy().view(np.uint64), nodes, distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), batch.column("fingerprint").take(pa.array(at)), batch.column("id").take(pa.array(at))],
                names=["shard", "fingerprint", "id"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        links = list(near_links(part["fingerprint"].to_numpy().view(np.uint64), part["id"].to_numpy(), distance))
        return pd.DataFrame(np.concatenate(links, axis=1).T if links else np.empty((0, 2), dtype=np.int64), columns=["a", "b"])

    dealt = prints.select("fingerprint", "id").mapInArrow(deal, "shard long, fingerprint long, id long")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def simhash_components(docs: DataFrame, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    docs needs doc_id and text; other columns are ignored.  component_id is the smallest doc_id
    that links of at most ``distance`` bits lead to, the document's own included.  Texts without words
    (null, empty, blank) have fingerprint zero and are linked like any others.  Repeated rows come
    back as often as they came; a row without a doc_id is never a component's name, so it may have none.
    No documents give no rows.
    """
    own = stored(fingerprints(docs), "simhash")
    prints = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    joined = connected_components(link_fingerprints(prints.where("id is not null"), distance))
    named = prints.join(joined, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    # Copies of one text share a fingerprint, so its documents are dealt over several tasks.
    salted = named.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)), F.lit(0)).cast("int").alias("salt")
    return own.select("*", salt).join(salted, ["fingerprint", "salt"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
