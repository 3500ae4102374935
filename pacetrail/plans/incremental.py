"""Incremental refresh: process newly landed history files, match a full recompute.

Each run of the job takes up the valid events of its new files in the published tables
(:mod:`pacetrail.plans.current_tables`), which reads again only the stored events of the same hours, and
then appends the files to the done log, which is the run's commit.  The landed rows are read and validated
once; events, invalid rows and file names are all taken from what was read.

After a stop, files in the done log are skipped and the unfinished run is
redone under the same number, so nothing is lost or counted twice.
Repeated rows never change stats, so a file processed twice is harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.operators.events import rejected_events, typed_events
from pacetrail.plans.current_tables import CurrentTables
from pacetrail.sources.sinks import read_log

#: Up to so many finished files are left out by name, before anything else is done with their rows.
MAX_NAMES = 2000
DONE_SCHEMA = T.StructType([T.StructField("landed_file", T.StringType()), T.StructField("run", T.LongType())])


class IncrementalRefresh:
    """State of the incremental refresh under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = CurrentTables(spark, self.root)

    @property
    def done_dir(self) -> str:
        return f"{self.root}/_done"

    def done(self) -> DataFrame:
        return read_log(self.spark, self.done_dir, DONE_SCHEMA)

    def pending(self, history: DataFrame) -> DataFrame:
        """The landed rows whose file is not yet in the done log."""
        finished = self.done().select(F.col("landed_file").alias("_done")).distinct()
        names = [r["_done"] for r in finished.limit(MAX_NAMES + 1).collect()]
        if len(names) <= MAX_NAMES:
            known = F.col("landed_file").isin([name for name in names if name is not None])
            return history.where(~F.coalesce(known, F.lit(None in names)))
        return history.join(finished, history["landed_file"].eqNullSafe(F.col("_done")), "left_anti")

    def run(self, history: DataFrame, quarantine: str | None = None) -> int:
        """Process the pending files of ``history`` (landed rows); returns the run number, -1 if nothing to do.

        The invalid rows of these files are set aside in a folder of ``quarantine``, if given.
        """
        todo = self.pending(history)
        if todo.isEmpty():
            return -1
        run = 1 + self.done().agg(F.coalesce(F.max("run"), F.lit(-1))).first()[0]
        rows = typed_events(todo, keep_invalid=True).drop("city").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.tables.add(rows.where("invalid IS NULL"), f"run {run}")
            if quarantine is not None:
                rejected_events(rows.where("invalid IS NOT NULL").select("invalid.*")).write.mode("overwrite").parquet(f"{quarantine}/run={run}")
            log = rows.select("landed_file").distinct().withColumn("run", F.lit(run).cast("long"))
            log.coalesce(1).write.mode("append").parquet(self.done_dir)
        finally:
            rows.unpersist()
        return run
