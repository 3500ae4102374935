"""Mix sources to target weights: capped shares, met by whole and fractional repetitions.

Each source has a weight, and all sources together give as many words as there are.  Shares
follow the weights, but a source may be repeated at most ``max_epochs`` times; what a capped
source cannot take is shared out again among the others by weight, until none is above its cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacetrail.llm.text import free_name, stored, word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Words that each source gives: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size); so do the windows here.  Sources
    in code-point order, null last, take the weights in turn.  Sorted by cap / weight, the
    sources up to some point are capped and the rest share what these leave.  That point is
    the first source whose cap is above its share.  All sizes 0: all targets 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    ranked = ranked.withColumn("cap", F.col("source_size") * float(max_epochs))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = ranked.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("capped"),
        F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open_weight"),
    )
    level = (F.col("total") - F.col("capped")) / F.col("open_weight")
    ranked = ranked.withColumn("level", F.max(F.when(level * F.col("weight") <= F.col("cap"), level)).over(everything))
    return ranked.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _same_source(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each row.

    A source whose target is 2.4 times its size gives each document twice, and 0.4 of its
    words once more: its documents in a seeded order, up to the one whose middle passes that
    fraction.  So a source misses its target by about half a document, and no document is
    taken more than ``max_epochs`` times (rounded up).

    The order is a hash of the row, so the whole table is never sorted: words are added up
    per slice of hashes, and only the one slice of each source where the fraction ends is
    looked at document by document.  The documents themselves are not shuffled.

    docs needs doc_id, text and source.  Null text has size 0, null is a source of its own,
    rows equal in doc_id and text are taken equally often.  Extra columns stay; any with the
    name of a new column is replaced.  The same rows always give the same mix.
    """
    made = ["size", "source_size", "target", "copies"]
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    piece = F.shiftright(order, 48)
    sizes = stored(docs.groupBy("source", piece.alias("slice")).agg(F.sum(word_count("text")).alias("words")), "mixing")

    targets = source_targets(sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.select(F.col("source").alias("name"), "source_size", "target", F.floor(epochs).alias("whole"),
                            ((epochs - F.floor(epochs)) * F.col("source_size")).alias("rest"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (sizes.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(shares, _same_source(F.col("source"), F.col("name")))
            .where(F.col("before") <= F.col("rest"))
            .groupBy("name", "source_size", "target", "whole", "rest")
            .agg(F.max_by("slice", "slice").alias("slice"), F.max_by("before", "slice").alias("before")))
    ends = stored(ends, "mixing")

    # The documents of each source's last slice, in order, up to the fraction.
    edge = (docs.select("source", order.alias("order"), piece.alias("at"), "text")
            .join(ends, _same_source(F.col("source"), F.col("name")) & F.col("at").eqNullSafe(F.col("slice")))
            .groupBy("name", "order", "before", "rest").agg(F.sum(word_count("text")).alias("size")))
    upto = Window.partitionBy("name").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = edge.withColumn("middle", F.col("before") + F.sum("size").over(upto) - F.col("size") / 2)
    last = edge.where(F.col("middle") < F.col("rest")).groupBy(F.col("name").alias("edge_name")).agg(F.max("order").alias("last"))
    plan = ends.join(last, _same_source(F.col("name"), F.col("edge_name")), "left")
    slice_start = F.shiftleft(F.col("slice").cast("long"), 48)
    plan = plan.select(F.struct("name", "source_size", "target", "whole", F.col("last").alias("last"), slice_start.alias("start")).alias("share"))
    share = free_name(docs, "share")
    plan = stored(plan.withColumnRenamed("share", share), "mixing")

    taken = (F.coalesce(order <= F.col(f"{share}.last"), F.lit(False)) | (order < F.col(f"{share}.start"))).cast("long")
    joined = docs.join(plan, _same_source(docs["source"], F.col(f"{share}.name")))
    return joined.select(
        *(c for c in docs.columns if c not in made),
        word_count("text").alias("size"), F.col(f"{share}.source_size").alias("source_size"), F.col(f"{share}.target").alias("target"),
        (F.col(f"{share}.whole") + taken).alias("copies"))


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with the columns of ``docs``."""
    mixed = mix(docs, **options)
    turn = free_name(mixed, "turn")
    return mixed.withColumn(turn, F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select(*docs.columns)
