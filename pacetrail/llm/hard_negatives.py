"""Hard negatives: for each anchor and positive, the best-scoring rows of another label within a score window.

Scores are inner products of integer vectors.  Every vector is stored with its norm and its angles to a
few reference directions.  By the triangle inequality, the angle between two vectors lies between the
difference and the sum of their angles to any direction; its cosine times the norms bounds the score.
Rows are stored in groups of one label and alike in angle, so that an anchor is sent only to the groups
whose bounds meet what it seeks, and is scored there only against the strips of rows that may hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacetrail.llm.text import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scores stay exact and sortable while norms are below this.
MAX_NORM = float(1 << 25)
#: Reference directions, and rows they are chosen from.
DIRECTIONS = 16
DIRECTION_SAMPLE = 1024
#: Rows a group has; with more than MAX_GROUPS groups, they hold more rows instead, so that the table of
#: the groups' bounds, which every task gets, stays below 2 MB.
GROUP_ROWS = 4096
MAX_GROUPS = 4096
#: Rows bounded and scored together, and anchors scored at a time.
STRIP = 512
ANCHORS = 1024
#: One row in this many is searched first, to learn which scores can still be among the best.
PILOT = 32
#: Allowance for rounding in angles, far above their error.
SLACK = 1e-6
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector (scaled integers as doubles, all of one length) of the rows that take part.

    Rows with a null id, label, vector or component, with a component that is not finite, or with a norm of
    MAX_NORM or more take no part.  Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    rows = rows.withColumn("norm", norm).where(F.col("norm") < MAX_NORM)
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors amid the crowds of a fixed sample, which make the bounds there tight."""
    chosen = rows.where("norm > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTION_SAMPLE).select("vector", "norm").collect()
    if not chosen:
        return np.zeros((1, 0))
    units = np.array([r["vector"] for r in chosen]) / np.array([[r["norm"]] for r in chosen])
    near, alone, picked = units @ units.T > 0.9, np.ones(len(units), dtype=bool), []
    for _ in range(min(DIRECTIONS, len(units))):
        picked.append(int((near & alone).sum(axis=1).argmax()))
        alone &= ~near[picked[-1]]
    return units[picked]


def with_angles(rows: DataFrame, refs: np.ndarray) -> DataFrame:
    """``rows`` with their angles to the directions; those of a zero vector mean nothing, and its scores are 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = batch.column("norm").to_numpy()
            units = _matrix(batch.column("vector")) / np.maximum(norms, 1.0)[:, None] if refs.size else np.zeros((len(norms), 0))
            angles = np.arccos(np.clip(units @ refs.T, -1, 1))
            lists = pa.ListArray.from_arrays(np.arange(len(norms) + 1, dtype=np.int32) * len(refs), pa.array(angles.reshape(-1)))
            yield batch.append_column("angles", lists)

    return rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, norm double, angles array<double>")


def in_groups(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to groups of about equal size, in each of which labels and angles are alike; written once."""
    groups = max(1, min(MAX_GROUPS, -(-rows.count() // GROUP_ROWS)))
    nearest = F.array_position("angles", F.array_min("angles"))
    spot = F.struct(F.col("label").alias("of"), nearest.alias("to"), F.array_min("angles").alias("by"))
    dealt = rows.withColumn("spot", spot).repartitionByRange(groups, "spot", "vec_id")
    return stored(dealt.withColumn("group", F.spark_partition_id().cast("long")), "vector-groups")


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the scores of vectors (rows) with sets of others (columns), given the sets' ranges of angles and norms."""
    nearest = np.zeros((len(norms), len(least)))
    farthest = np.full(nearest.shape, np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        nearest = np.maximum(nearest, np.maximum(own - high[:, k], low[:, k] - own))
        farthest = np.minimum(farthest, np.minimum(own + high[:, k], 2 * np.pi - own - low[:, k]))
    top, bottom = np.cos(np.maximum(nearest - SLACK, 0)), np.cos(np.minimum(farthest + SLACK, np.pi))
    slack = 1 + SLACK * norms[:, None] * most
    lower = norms[:, None] * np.where(bottom < 0, most, least) * bottom - slack
    return lower, norms[:, None] * np.where(top > 0, most, least) * top + slack


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per anchor and window the least score sought, the greatest id that may have it, and the greatest score.

    Missing windows are empty.
    """
    lists = [(batch.column(name).to_pylist(), fill) for name, fill in (("low", 1), ("until", 0), ("high", 0))]
    width = max(map(len, lists[0][0]), default=0)
    return tuple(np.array([own + [fill] * (width - len(own)) for own in part], dtype=np.int64).reshape(-1, width) for part, fill in lists)


def _sent(anchors: DataFrame, groups: DataFrame, same_label: bool) -> DataFrame:
    """``anchors`` once for each group that may hold what they seek."""
    count = len(anchors.select("angles").first()[0]) if not anchors.isEmpty() else 0
    ends = [f(F.get("angles", F.lit(k))).alias(f"{name}{k}") for f, name in ((F.min, "low"), (F.max, "high")) for k in range(count)]
    table = groups.groupBy("group").agg(F.min("norm").alias("least"), F.max("norm").alias("most"), F.min("label").alias("first"), F.max("label").alias("last"), *ends).toPandas()
    ranges = [table[[f"{name}{k}" for k in range(count)]].to_numpy() for name in ("low", "high")]
    least, most, first, last, names = (table[c].to_numpy() for c in ("least", "most", "first", "last", "group"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ANCHORS):
                batch = whole.slice(at, ANCHORS)
                lower, upper = score_bounds(_matrix(batch.column("angles")), batch.column("norm").to_numpy(), *ranges, least, most)
                label = batch.column("label").to_numpy()[:, None]
                meets = (label >= first) & (label <= last) if same_label else (label != first) | (label != last)
                low, _, high = _windows(batch)
                wanted = np.zeros(meets.shape, dtype=bool)
                for w in range(low.shape[1]):
                    wanted |= (upper >= low[:, w, None]) & (lower <= high[:, w, None]) & (low[:, w] <= high[:, w])[:, None]
                row, group = np.nonzero(meets & wanted)
                yield batch.take(pa.array(row)).append_column("group", pa.array(names[group], pa.int64()))

    return anchors.mapInArrow(send, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", group long")


class Group:
    """The rows of one group, ready to be scored strip by strip."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        self.ids, self.labels, self.norms = (table.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
        self.vectors, self.angles = _matrix(table.column("vector")), _matrix(table.column("angles"))
        strips = np.arange(0, len(self.ids), STRIP)
        self.strips = [slice(at, at + STRIP) for at in strips]
        self.ranges = [f.reduceat(a, strips) for a, f in ((self.angles, np.minimum), (self.angles, np.maximum), (self.norms, np.minimum), (self.norms, np.maximum))]

    def best(self, batch: pa.RecordBatch, same_label: bool, count: int) -> pa.RecordBatch:
        """The first ``count`` rows per anchor and window, by score and then id."""
        ids, labels, norms = (batch.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
        vectors = _matrix(batch.column("vector"))
        low, until, high = _windows(batch)
        lower, upper = score_bounds(_matrix(batch.column("angles")), norms, *self.ranges)
        found_score = np.full((*low.shape, count), LOWEST)
        found_id = np.zeros((*low.shape, count), dtype=np.int64)
        for s, strip in enumerate(self.strips):
            # A full list is not improved by lower scores than its last.
            floor = np.maximum(low, found_score[:, :, -1])
            seek = np.flatnonzero(((upper[:, s, None] >= floor) & (lower[:, s, None] <= high) & (low <= high)).any(axis=1))
            if not len(seek):
                continue
            own = self.ids[strip]
            scores = (vectors[seek] @ self.vectors[strip].T).astype(np.int64)
            fits = ((labels[seek, None] == self.labels[strip]) == same_label) & (ids[seek, None] != own)
            # One number orders rows by score and then id.
            order = scores * STRIP + (len(own) - 1 - np.argsort(np.argsort(own, kind="stable")))
            for w in range(low.shape[1]):
                least = low[seek, w, None]
                within = (scores >= floor[seek, w, None]) & (scores <= high[seek, w, None]) & ((scores > least) | (own <= until[seek, w, None]))
                keys = np.where(fits & within, order, LOWEST)
                top = np.argpartition(-(keys + 1), min(count, len(own)) - 1, axis=1)[:, :count]
                hit = np.take_along_axis(keys, top, 1) != LOWEST
                all_scores = np.hstack([found_score[seek, w], np.where(hit, np.take_along_axis(scores, top, 1), LOWEST)])
                all_ids = np.hstack([found_id[seek, w], own[top]])
                first = np.lexsort((all_ids, -(all_scores + 1)), axis=1)[:, :count]
                found_score[seek, w], found_id[seek, w] = (np.take_along_axis(a, first, 1) for a in (all_scores, all_ids))
        anchor, window, place = np.nonzero(found_score != LOWEST)
        columns = ids[anchor], window, found_id[anchor, window, place], found_score[anchor, window, place]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "window", "vec_id", "score"])


def first_in_windows(anchors: DataFrame, groups: DataFrame, same_label: bool, count: int) -> DataFrame:
    """anchor_id, window, rank, vec_id and score of the first ``count`` rows in each anchor's score windows.

    ``anchors`` have arrays ``low`` and ``high`` with the ends of their windows.  A few of the rows are
    searched first.  The last of their first ``count`` then bounds the search of all rows, so that the
    groups do not each report rows that others surpass.
    """
    anchors = anchors.withColumn("until", F.transform("low", lambda _: F.lit(HIGHEST)))
    few = groups.where(F.pmod(F.xxhash64("vec_id", F.lit(PILOT)), F.lit(PILOT)) == 0).withColumn("group", F.call_function("div", "group", F.lit(PILOT)))
    last = _search(anchors, few, same_label, count).where(F.col("rank") == count)
    last = last.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct("score", "vec_id")))).alias("last"))
    known = lambda field, start: F.transform(start, lambda was, i: F.coalesce(F.try_element_at("last", i.cast("long"))[field], was))
    bounded = anchors.join(last, F.col("vec_id") == F.col("anchor_id"), "left").select(
        *(c for c in anchors.columns if c not in ("low", "until")), known("score", "low").alias("low"), known("vec_id", "until").alias("until"))
    return _search(stored(bounded, "bounded-anchors"), groups, same_label, count)


def _search(anchors: DataFrame, groups: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The same in one pass: a group's rows are held by one task, through which the anchors sent there pass."""
    fields = ["group", "vec_id", "label", "vector", "norm", "angles"]
    none = F.lit(None).cast("array<long>")
    ends = ["low", "until", "high"]
    rows = groups.select(*fields, *(none.alias(end) for end in ends), F.lit(0).alias("seeks"), "spot")
    seekers = _sent(anchors, groups, same_label).select(*fields, *ends, F.lit(1).alias("seeks"), F.lit(None).alias("spot"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, group = None, [], None
        for batch in batches:
            keys = batch.column("group").to_numpy() * 2 + batch.column("seeks").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                name, seeks = divmod(int(keys[start]), 2)
                if name != current:
                    current, parts, group = name, [], None
                if not seeks:
                    parts.append(batch.slice(start, end - start).select(fields))
                    continue
                group = group or Group(parts)
                for at in range(start, end, ANCHORS):
                    yield group.best(batch.slice(at, min(ANCHORS, end - at)), same_label, count)

    met = rows.unionByName(seekers).repartition("group").sortWithinPartitions("group", "seeks", "spot").drop("spot")
    found = met.mapInArrow(scan, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _floor_percent(number: Column) -> Column:
    """``number`` / 100 rounded down, exactly."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores.

    vectors needs vec_id, label and embedding; other columns are ignored.  An anchor's positives are its
    first other rows of the same label, its negatives for each of them the first rows of another label that
    score between the two percentages of the positive.  Higher scores come first, then smaller ids.
    Anchors without positives or negatives have no rows.  Ids should be unique.
    """
    rows = usable(vectors)
    groups = in_groups(with_angles(rows, directions(rows)))
    anchors = groups.where(is_anchor).drop("group", "spot")
    everything = [F.array(F.lit(end)).alias(name) for name, end in (("low", -(1 << 62)), ("high", 1 << 62))]
    best = stored(first_in_windows(anchors.select("*", *everything), groups, True, positives), "positives")
    pairs = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    wanted = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("found"))
    ends = [F.transform("found", lambda p: -_floor_percent(-least_percent * p["positive_score"])).alias("low"),
            F.transform("found", lambda p: _floor_percent(most_percent * p["positive_score"])).alias("high")]
    seeking = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select(*anchors.columns, *ends)
    found = first_in_windows(seeking, groups, False, negatives)
    return found.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
