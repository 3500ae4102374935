"""Near duplicates by DartMinHash: documents of which most five-word runs are the same.

Each text is a set of five-word shingles, which all weigh the same however often it has them.
Darts are thrown at every shingle's region by a hash that knows only the shingle; the earliest
dart of each coordinate is the signature.  Two texts share a coordinate as often as their sets
overlap, so texts with equal bands of coordinates are candidates, which an exact comparison of
the same sets confirms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.bloom import may_contain
from pacetrail.llm.components import connected_components
from pacetrail.llm.text import bind, free_name, stored, whole, window_hashes, words

WIDTH = 5
#: Texts of similarity 0.8 share one of 24 bands of 5 coordinates but for 1 pair in 10,000.
BANDS, ROWS = 24, 5
#: Most 8-byte words of the filter that picks the texts to compare.
MAX_FILTER_BLOCKS = 1 << 20
#: Documents sketched at a time.
SLICE = 512


def shingles(text: str | Column) -> Column:
    """Hashes of the text's runs of five words; of all its words if it has fewer, none if it has none."""
    return bind(words(text), lambda w: F.when(F.size(w) >= WIDTH, window_hashes(w, WIDTH)).when(
        F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def _step(number: int) -> np.uint64:
    """Multiples of an odd constant, which keep numbered hashes of one value apart."""
    return np.uint64(0x9E3779B97F4A7C15 * number & 0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _throw(element: np.ndarray, weight: np.ndarray, doc: np.ndarray, limit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts that hit the elements' regions up to each document's time limit: (document * k + coordinate, time, dart).

    An element's region is cut into strips of width 1.  Darts reach each strip one after the
    other, at times and places that follow from the element, strip and number of the dart.
    """
    cells, times, darts = [], [], []
    for strip in range(int(math.ceil(weight.max(initial=0)))):
        at = np.flatnonzero(weight > strip)
        seed, time, number = _mix(element[at] + _step(strip + 1)), np.zeros(len(at)), 0
        while len(at):
            number += 1
            dart = _mix(seed + _step(number))
            time = time - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            open_ = time <= limit[doc[at]]
            at, seed, time, dart = at[open_], seed[open_], time[open_], dart[open_]
            place = _mix(dart)
            hit = strip + (place >> np.uint64(32)).astype(float) * 2.0**-32 < weight[at]
            cells.append(doc[at[hit]] * k + (place[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % k)
            times.append(time[hit])
            darts.append(dart[hit])
    return np.concatenate(cells), np.concatenate(times), np.concatenate(darts)


def dart_signatures(element: np.ndarray, weight: np.ndarray, doc: np.ndarray, n_docs: int, k: int) -> np.ndarray:
    """The earliest dart per document and coordinate, shape (n_docs, k); every document needs an element.

    About k * ln(k) darts a document reach every coordinate, however many elements it has.
    Documents where one is still without a dart are given twice the time.
    """
    out = np.zeros((n_docs, k), dtype=np.uint64)
    filled = np.zeros((n_docs, k), dtype=bool)
    limit = k * (math.log(k) + 2) / np.bincount(doc, weights=weight, minlength=n_docs)
    todo = np.ones(n_docs, dtype=bool)
    while todo.any():
        own = todo[doc]
        cell, time, dart = _throw(element[own], weight[own], doc[own], limit, k)
        latest_first = np.argsort(-time, kind="stable")
        out.reshape(-1)[cell[latest_first]] = dart[latest_first]
        filled.reshape(-1)[cell] = True
        todo, limit = ~filled.all(axis=1), limit * 2
    return out


def band_keys(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys of all bands, shape (documents, BANDS), for concatenated shingles and their number per document (1 or more)."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((flat, doc))
    flat, doc = flat[order].view(np.uint64), doc[order]
    first = np.flatnonzero(np.r_[True, (flat[1:] != flat[:-1]) | (doc[1:] != doc[:-1])])
    bands = dart_signatures(flat[first], np.ones(len(first)), doc[first], len(sizes), BANDS * ROWS).reshape(len(sizes), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = _mix(keys * _step(1) + bands[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            lists = part.column("shingles")
            sizes = np.diff(lists.offsets.to_numpy())
            some, keys = sizes > 0, np.zeros((0, BANDS), dtype=np.int64)
            if some.any():
                keys = band_keys(lists.flatten().to_numpy(), sizes[some])
            ends = np.r_[0, np.cumsum(np.where(some, BANDS, 0))].astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), bands], names=["doc_id", "digest", "bands"])


def _sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, set): the distinct shingles, in 31 bits, of the documents in ``ids`` (column key)."""
    ids = stored(ids, "near-duplicates")
    blocks = min(MAX_FILTER_BLOCKS, 1024 + ids.count() // 4)
    likely = docs.where(may_contain(ids, F.col("doc_id"), blocks))  # so that few other texts are shuffled
    texts = likely.join(ids, F.col("doc_id") == F.col("key"), "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    small = F.transform(shingles("text"), lambda h: h.bitwiseAND(0x7FFFFFFF).cast("int"))
    return stored(texts.select("doc_id", F.array_distinct(small).alias("set")), "near-duplicates")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets overlap by ``threshold`` or more (Jaccard)."""
    one, other = (sets.select(F.col("doc_id").alias(f"{c}_id"), F.col("set").alias(f"{c}_set")) for c in "ab")
    both = pairs.join(one, F.col("a") == F.col("a_id")).join(other, F.col("b") == F.col("b_id"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(shared >= threshold * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def _rare_pairs(parts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of different parts that can be similar, by their rarest shingles.

    Sets that overlap by 0.8 share one of the rarest fifth of either's shingles, so only those
    are joined.  A passage that thousands of texts have in common is not among them.
    ``parts`` has text_id and part.
    """
    each = sets.select("doc_id", F.explode("set").alias("shingle"))
    common = each.groupBy(F.col("shingle").alias("again")).agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = each.join(common, F.col("shingle") == F.col("again")).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    size = F.size("set")
    prefix = size - F.ceil(threshold * size) + 1 - (size - F.size("common"))  # shingles of a single text come first
    rare = sets.join(ranked.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id")).where(prefix > 0)
    rare = rare.select("id", size.alias("size"), F.size("common").alias("n_common"), F.posexplode(F.slice("common", F.lit(1), prefix.cast("int"))).alias("place", "at"))
    rare = rare.join(parts, F.col("id") == F.col("text_id")).select(
        "text_id", "part", "size", (F.col("n_common") - F.col("place")).alias("rest"), F.col("at.shingle").alias("shingle"))
    rare = stored(rare, "near-duplicates")
    other = rare.select(*(F.col(c).alias(f"other_{c}") for c in rare.columns))
    # From their first common shingle on, both must have as many left as the overlap needs.
    enough = F.least("rest", "other_rest") >= threshold / (1 + threshold) * (F.col("size") + F.col("other_size")) - 1e-6
    met = rare.join(other, (F.col("shingle") == F.col("other_shingle")) & (F.col("text_id") < F.col("other_text_id")) & (F.col("part") != F.col("other_part")) & enough)
    met = met.withColumn("b", F.col("other_text_id"))
    return stored(met.select(F.col("text_id").alias("a"), "b").distinct(), "near-duplicates")


def _links(members: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs (a, b) that connect all texts of ``members`` (text_id, band) that similar candidates connect.

    First the texts of each band are compared with one of them, another in every band: that
    joins even a huge group of copies by a few comparisons a text.  Texts in bands that still
    hold several classes are then compared by their rarest shingles.  So every candidate pair
    that is similar is compared or already in one class.
    """
    hubs = members.groupBy(F.col("band").alias("at")).agg(F.min_by("text_id", F.xxhash64("text_id", "band")).alias("hub"))
    met = members.join(hubs, F.col("band") == F.col("at")).where(F.col("text_id") != F.col("hub"))
    pairs = stored(met.select(F.least("text_id", "hub").alias("a"), F.greatest("text_id", "hub").alias("b")).distinct(), "near-duplicates")
    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), docs)
    links = stored(_similar(pairs, sets, threshold), "near-duplicates")

    classes = connected_components(links)
    placed = members.join(classes, F.col("text_id") == F.col("node"), "left").select("text_id", "band", F.coalesce("component", "text_id").alias("part"))
    placed = stored(placed, "near-duplicates")
    split = placed.groupBy(F.col("band").alias("at")).agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_ = stored(placed.join(split, F.col("band") == F.col("at"), "left_semi").select("text_id", "part").distinct(), "near-duplicates")
    open_sets = sets.join(open_, F.col("doc_id") == F.col("text_id"), "left_semi")
    joined = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return joined.unionByName(_similar(_rare_pairs(open_, open_sets, threshold), sets, threshold))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its group of copies and near copies.

    Exact copies are folded first and count as one text from there on.

    docs needs doc_id and text; other columns are ignored.  Empty texts are copies of each
    other, null texts are not.  A null doc_id is its own class, with class_id null.  Rows
    repeated with the same doc_id give one row each; ids with several texts join their classes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("doc_id").cast("string")), F.lit("null"))
    prepared = rows.select("doc_id", digest.alias("digest"), shingles("text").alias("shingles"))
    sketches = stored(prepared.mapInArrow(_sketch, "doc_id long, digest string, bands array<long>"), "near-duplicates")
    texts = stored(sketches.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.any_value("bands").alias("bands")), "near-duplicates")

    members = texts.select("text_id", F.explode("bands").alias("band"))
    shared = members.groupBy(F.col("band").alias("shared")).count().where("count > 1").select("shared")
    members = stored(members.join(shared, F.col("band") == F.col("shared"), "left_semi"), "near-duplicates")
    links = _links(members, rows, threshold)

    # An id that stands for several texts ties their classes together.
    ids = sketches.join(texts.select(F.col("digest").alias("text_digest"), "text_id"), F.col("digest") == F.col("text_digest"), "left").select("doc_id", "text_id")
    ids = stored(ids, "near-duplicates")
    several = ids.groupBy("doc_id").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low <> high")
    ties = ids.join(several.select(F.col("doc_id").alias("id"), "low"), F.col("doc_id") == F.col("id")).select(F.col("low").alias("a"), F.col("text_id").alias("b"))
    classes = connected_components(links.unionByName(ties))
    return ids.join(classes, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "text_id")).alias("class_id"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that are copies or near copies of one with a smaller doc_id.

    All columns stay.  Of rows repeated with one doc_id, one stays; rows without doc_id all stay.
    """
    classes = stored(duplicate_classes(docs, threshold), "near-duplicates")
    name = free_name(docs, "known_id")
    copies = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias(name)).distinct()
    repeated = classes.where(F.col("doc_id") == F.col("class_id")).groupBy(F.col("doc_id").alias(name)).count().where("count > 1").select(name)
    repeated = stored(repeated, "near-duplicates")
    gone = stored(copies.unionByName(repeated), "near-duplicates")
    # Only documents that may be copies are shuffled to meet the list; the others just stay.
    maybe = may_contain(gone.select(F.col(name).alias("key")), docs["doc_id"].cast("long"), min(MAX_FILTER_BLOCKS, 1024 + gone.count() // 4))
    kept = docs.where(~maybe).unionByName(docs.where(maybe).join(gone, docs["doc_id"] == F.col(name), "left_anti"))
    return kept.unionByName(docs.join(repeated, docs["doc_id"] == F.col(name), "left_semi").dropDuplicates(["doc_id"]))
