"""Benchmark decontamination: passages of benchmark items in documents, also slightly changed ones.

Items and documents are compared as words.  From every place of an item and of a document, CGK
random walks write down words: at each step a hash of the word and the step says whether the
walk moves on.  Walks that begin at the same passage soon meet again after an inserted, lost or
changed word, so a few edits change only a few of the words written.  Where two walks agree in a
sample of their steps, the exact edit distance between the item and the passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import free_name, stored, whole


class Window(NamedTuple):
    """How items of at least ``words`` words are sought: length of a walk, steps sampled, words between walks in a document."""

    words: int
    steps: int
    sampled: int
    stride: int


#: The longer an item, the longer its walks.  They stay within it, so unchanged passages are always found.
WINDOWS = [Window(7, 7, 4, 1), Window(16, 12, 5, 2), Window(32, 24, 6, 4), Window(64, 32, 6, 4)]
#: Walks from each place.  With a fifth of the words changed, one finds three passages in four or more, and six miss under one in a hundred.
WALKS = 6
#: Items with fewer words are only found unchanged, and those under SHORTEST only as the whole of a document.
MIN_WORDS, SHORTEST = WINDOWS[0].words, 3
#: Scripts written without spaces; each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: One range that holds all of them, which is quicker to look for.
MAYBE_UNSPACED = r"[\x{E00}-\x{3FFFF}]"
#: Most finds, and most words around finds, that are compared at a time.
MAX_FINDS, MAX_CELLS = 1 << 20, 1 << 21
#: Documents searched at a time.
SLICE = 512


def word_hashes(text: str | Column) -> Column:
    """Hashes of the text's runs of letters and digits, in lower case; single characters in scripts without spaces."""
    lower = F.lower(whole(text))
    spaced = F.when(lower.rlike(MAYBE_UNSPACED), F.regexp_replace(lower, UNSPACED, " $0 ")).otherwise(lower)
    tokens = F.filter(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.transform(tokens, lambda w: F.xxhash64(w))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(0x9E3779B97F4A7C15 * (salt + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def run_keys(tokens: np.ndarray, width: int) -> np.ndarray:
    """One key per run of ``width`` neighbouring words."""
    count = max(len(tokens) - width + 1, 0)
    keys = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        keys = _mix(keys ^ tokens[k:k + count], k)
    return keys


def walk_keys(tokens: np.ndarray, moves: np.ndarray, start: np.ndarray, window: Window, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """For walks from the places ``start``: a key of the words at the sampled steps, and the last place reached.

    ``moves`` has a bit for each word and step.  Both arrays need as many words after the last start as a walk has steps.
    """
    sampled = np.sort(np.random.default_rng([window.words, walk]).choice(window.steps, window.sampled, replace=False))
    place, keys = start.copy(), np.zeros(len(start), dtype=np.uint64)
    for step in range(sampled[-1] + 1):
        if step:
            place += ((moves[place] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        if step in sampled:
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + tokens[place]
    return keys, place


@dataclass
class KeyTable:
    """Sorted keys with the place of each in the joined items, and a quick test for keys that aren't there."""

    keys: np.ndarray
    places: np.ndarray
    seen: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places = self.keys[order], self.places[order].astype(np.int32)
        self.seen = np.zeros(1 << max(16, (8 * len(order)).bit_length()), dtype=bool)
        self.seen[self._slots(self.keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(len(self.seen) - 1)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``keys`` are there, and for these where their entries begin and how many they are."""
        maybe = np.flatnonzero(self.seen[self._slots(keys)])
        low, high = np.searchsorted(self.keys, keys[maybe], "left"), np.searchsorted(self.keys, keys[maybe], "right")
        there = high > low
        return maybe[there], low[there], (high - low)[there]


def passage_distances(item: np.ndarray, regions: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each row of ``regions``, the least number of word edits between ``item`` and any part of it.

    Words where ``inside`` is false lie outside the document and equal no other.
    """
    at = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(regions), len(at)), dtype=np.int32)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + ((regions != word) | ~inside))
        row[:, 0], row[:, 1:] = i, best
        row = np.minimum.accumulate(row - at, axis=1) + at
    return row.min(axis=1)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """All words in one array, with room for a walk after the last."""
    return np.concatenate([*parts, np.zeros(WINDOWS[-1].steps, dtype=np.uint64)])


@dataclass
class ItemIndex:
    """A block of items with the keys of their walks, and those of whole items that are too short for walks."""

    ids: list[int | None]
    items: list[np.ndarray]
    max_edits: float
    walks: dict[tuple[Window, int], KeyTable] = field(default_factory=dict)
    short: dict[int, KeyTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        sizes = np.array([len(item) for item in self.items], dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.begins = begins
        tokens, size_here = _joined(self.items), sizes[self.owner]
        for walk in range(WALKS):
            moves = _mix(tokens, walk)
            for window, longer in zip(WINDOWS, [*WINDOWS[1:], None]):
                start = np.flatnonzero((size_here >= window.words) & (size_here < longer.words if longer else True))
                if len(start):
                    keys, last = walk_keys(tokens, moves, start, window, walk)
                    inside = last < (begins + sizes)[self.owner[start]]
                    self.walks[window, walk] = KeyTable(keys[inside], start[inside])
        for width in range(1, MIN_WORDS):
            which = np.flatnonzero(sizes == width)
            if len(which):
                self.short[width] = KeyTable(np.concatenate([run_keys(self.items[i], width) for i in which]), begins[which])

    def allowed(self, item: np.ndarray) -> int:
        """How many words of the item may differ."""
        return int(self.max_edits * len(item) + 1e-9) if len(item) >= MIN_WORDS else 0

    def _hits(self, tokens: np.ndarray, doc: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[KeyTable, np.ndarray, np.ndarray, np.ndarray]]:
        """Per table the places in documents whose key is there, with the entries' begin and number."""
        for width, table in self.short.items():
            at, low, count = table.find(run_keys(tokens, width))
            fits = at + width <= ends[doc[at]]
            if width < SHORTEST:
                fits &= (ends - begins)[doc[at]] == width
            yield table, at[fits], low[fits], count[fits]
        padded, within = _joined([tokens]), np.arange(len(tokens)) - begins[doc]
        starts = {window.stride: np.flatnonzero(within % window.stride == 0) for window, _ in self.walks}
        for walk in range(WALKS):
            moves = _mix(padded, walk)
            for window in WINDOWS:
                if (window, walk) in self.walks:
                    start = starts[window.stride]
                    keys, last = walk_keys(padded, moves, start, window, walk)
                    at, low, count = self.walks[window, walk].find(keys)
                    fits = last[at] < ends[doc[start[at]]]
                    yield self.walks[window, walk], start[at[fits]], low[fits], count[fits]

    def find(self, tokens: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
        """(document, item, edits) for documents given as concatenated words and their number."""
        ends = np.cumsum(sizes)
        begins = ends - sizes
        doc = np.repeat(np.arange(len(sizes)), sizes)
        found: dict[tuple[int, int], int] = {}
        waiting, rows = [], 0
        for table, at, low, count in self._hits(tokens, doc, begins, ends):
            portion = np.cumsum(count) // MAX_FINDS
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1):
                n = count[part]
                entry = table.places[np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                place, item = np.repeat(at[part], n), self.owner[entry]
                waiting.append(np.unique(np.stack([item, doc[place], place - (entry - self.begins[item])]), axis=1))
                rows += waiting[-1].shape[1]
                if rows > MAX_FINDS:
                    self._compare_all(waiting, tokens, begins, ends, found)
                    waiting, rows = [], 0
        if rows:
            self._compare_all(waiting, tokens, begins, ends, found)
        return [(d, i, edits) for (d, i), edits in found.items()]

    def _compare_all(self, finds: list[np.ndarray], tokens: np.ndarray, begins: np.ndarray, ends: np.ndarray, found: dict[tuple[int, int], int]) -> None:
        """Compares each (item, document, first word) once."""
        once = np.unique(np.concatenate(finds, axis=1), axis=1)
        for of_item in np.split(once, np.flatnonzero(np.diff(once[0])) + 1, axis=1):
            self._compare(int(of_item[0, 0]), of_item[1], of_item[2], tokens, begins, ends, found)

    def _compare(self, i: int, doc: np.ndarray, first: np.ndarray, tokens: np.ndarray, begins: np.ndarray, ends: np.ndarray, found: dict[tuple[int, int], int]) -> None:
        """Adds to ``found`` the documents that have item ``i`` where it would begin at about the word ``first``."""
        item = self.items[i]
        allowed, known = self.allowed(item), np.unique(item)
        around = np.arange(-allowed, len(item) + allowed)
        step = max(MAX_CELLS // len(around), 1)
        for at in range(0, len(doc), step):
            d = doc[at:at + step]
            place = first[at:at + step, None] + around
            inside = (place >= begins[d][:, None]) & (place < ends[d][:, None])
            regions = tokens[np.clip(place, 0, len(tokens) - 1)]
            # All but the edited words must be there in any order, which is quicker to see.
            shared = known[np.minimum(np.searchsorted(known, regions), len(known) - 1)] == regions
            likely = (shared & inside).sum(axis=1) >= len(item) - allowed
            if likely.any():
                for one, edits in zip(d[likely].tolist(), passage_distances(item, regions[likely], inside[likely]).tolist()):
                    if edits <= allowed:
                        found[one, i] = min(edits, found.get((one, i), edits))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, block_chars: int = 5_000_000) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, edits and n_words of the item.

    A document contains an item if some passage differs from it in at most ``max_edits`` of its
    words; edits is the least number of them found in the document.  Unchanged passages are always
    found, and over 99 in 100 of those with a fifth of their words changed.  Items under 7 words
    are found only unchanged, and those of one or two words only as the whole of a document.

    The benchmark is searched in blocks of about ``block_chars`` characters, each sent to every
    task, so a benchmark of any size takes bounded memory.  docs needs doc_id and text,
    benchmark item_id and text; other columns are ignored.  Null and empty texts contain
    nothing, repeated rows are reported singly.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), word_hashes("text").alias("tokens"), F.length("text").alias("chars"))
    blocks = 1 + (items.agg(F.sum("chars")).first()[0] or 0) // block_chars
    prepared = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_hashes("text").alias("tokens"))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "tokens"), F.lit(blocks)) == block).select("item_id", "tokens").toArrow()
        tokens = [np.asarray(t, dtype=np.int64).view(np.uint64) for t in rows["tokens"].to_pylist()]
        index = spark.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), tokens, max_edits))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    part = batch.slice(at, SLICE)
                    lists = part.column("tokens")
                    sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
                    leaks = known.find(lists.flatten().to_numpy().view(np.uint64), sizes)
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array([d for d, _, _ in leaks], pa.int64())),
                        pa.array([known.ids[i] for _, i, _ in leaks], pa.int64()),
                        pa.array([e for _, _, e in leaks], pa.int64()),
                        pa.array([len(known.items[i]) for _, i, _ in leaks], pa.int64()),
                    ], names=["doc_id", "item_id", "edits", "n_words"])

        leaks = prepared.mapInArrow(search, "doc_id long, item_id long, edits long, n_words long")
        out = leaks if out is None else out.unionByName(leaks)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Rows are told apart by a hash of their text, so those without a doc_id are handled too.
    """
    text_key = F.xxhash64("text")
    leaks = stored(find_leaks(docs.select(text_key.alias("doc_id"), "text"), benchmark, **options), "decontamination")
    name = free_name(docs, "leaking")
    return docs.join(leaks.select(F.col("doc_id").alias(name)).distinct(), text_key == F.col(name), "left_anti")
