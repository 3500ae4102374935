"""Runs of equal activity along each user's timeline, split so no user fills one task.

A run starts at a key's first row and wherever the activity differs from
the previous row in order.  Every row gets ``run_start``: the time of its
run's first row.

A plain window partitioned by key would put each key in one task, so one
device holding a third of all events would be sorted by a single core.
Every timeline is therefore cut into buckets of a fixed width in time.  Each
bucket is scanned by its own window; a small summary per bucket (first
activity, last activity, last boundary) is then scanned per key to carry the
run in force across bucket edges.  The result is exact: it equals one scan
over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
HOUR = 3600


def first_run_starts(edges: DataFrame, key: str, bucket: str) -> DataFrame:
    """(key, bucket, start): when the run began that each bucket's first row belongs to.

    ``edges`` has a row per key and bucket: first_kind, first_time, last_kind, and last_start, the start of
    the last run that began after the bucket's first row, if any.
    """
    w = Window.partitionBy(key).orderBy(bucket)
    before = F.lag("last_kind").over(w)
    own = F.when(before.isNull() | (before != F.col("first_kind")), F.col("first_time"))
    marked = edges.select(key, bucket, own.alias("_own"), F.coalesce("last_start", own).alias("_end"))
    carried = F.last("_end", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return marked.select(key, bucket, F.coalesce("_own", carried).alias("start"))


def fill_runs(rows: DataFrame, key: str, order: list[str], kind: str, out: str = "run_start", bucket_seconds: int = HOUR,
              tasks: int | None = None) -> DataFrame:
    """Add ``out``: the time of the first row of each row's run.

    ``order`` lists the ascending sort columns (nulls first) that define each
    key's timeline; its first column is the numeric time.  The explicit
    repartition spreads a key's buckets even where the rows already lie
    together by key.  It makes ``tasks`` partitions where the caller knows how many the rows need.
    """
    time = order[0]
    place = [key, BUCKET] if tasks is None else [tasks, key, BUCKET]
    bucketed = rows.withColumn(BUCKET, F.floor(F.col(time) / bucket_seconds)).repartition(*place)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    prev = F.lag(kind).over(w)
    inner = bucketed.withColumn("_ib", F.when(prev.isNotNull() & (prev != F.col(kind)), F.col(time)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = inner.withColumn("_r", F.max("_ib").over(running))

    position = F.struct(*[F.col(c) for c in order], F.col(kind).alias("_kind"))
    summary = scanned.groupBy(key, BUCKET).agg(
        F.min(position).alias("_first"), F.max(position).alias("_last"), F.max("_ib").alias("_last_ib")
    )
    edges = summary.select(
        key, BUCKET, F.col("_first._kind").alias("first_kind"), F.col(f"_first.{time}").alias("first_time"),
        F.col("_last._kind").alias("last_kind"), F.col("_last_ib").alias("last_start"))
    heads = first_run_starts(edges, key, BUCKET).withColumnRenamed("start", "_head")
    joined = scanned.join(heads, [key, BUCKET], "inner")
    return joined.withColumn(out, F.coalesce(F.col("_r"), F.col("_head"))).drop("_ib", "_r", "_head", BUCKET)
