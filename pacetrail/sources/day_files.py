"""Tables filed by day, of which a writer replaces or extends single days.

Each write adds a folder per day and then, as its last step, notes those folders in the table's log.
Readers take the folders that the log names, so they never see half a write, and a write that is
repeated under the same version replaces what its first attempt left.  One writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacetrail.schemas import L, struct
from pacetrail.sources.sinks import empty_table, read_log

LOG = struct(("version", L), ("day", L), ("whole", T.BooleanType()))
#: Times before 1970 or after 2106 are filed under the first or last day, so there are never more days than this.
MAX_DAY = 50_000


def day_of(hour: Column) -> Column:
    """The day that a row of this hour (since 1970) is filed under."""
    return F.greatest(F.lit(0), F.least(F.lit(MAX_DAY), F.floor(hour / 24))).cast("long")


@dataclass(frozen=True)
class DayFiles:
    """A table under ``root`` with rows of ``schema``."""

    spark: SparkSession
    root: str
    schema: T.StructType

    def _log(self, before: int) -> DataFrame:
        return read_log(self.spark, f"{self.root}/_log", LOG).where(F.col("version") < before).distinct()

    def pieces(self, before: int, days: list[int] | None = None) -> list[tuple[int, int]]:
        """(day, version) of every folder that holds rows of the table as of the versions below ``before``."""
        log = self._log(before)
        if days is not None:
            log = log.where(F.col("day").isin(days))
        starts = log.groupBy("day").agg(F.max(F.when(F.col("whole"), F.col("version"))).alias("start"))
        live = log.join(starts, "day").where(F.col("start").isNull() | (F.col("version") >= F.col("start")))
        return [(r["day"], r["version"]) for r in live.select("day", "version").distinct().orderBy("day", "version").collect()]

    def read(self, pieces: list[tuple[int, int]]) -> DataFrame:
        """The rows in some of the table's folders."""
        if not pieces:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/version={version}/day={day}" for day, version in pieces])

    def write(self, rows: DataFrame, day: Column, days: list[int], version: int, whole: bool, sort_by: list[str]) -> None:
        """Add the distinct ``rows`` to ``days``, each of which gets some, or with ``whole`` let them replace those days.

        The rows are read twice, so they should be persisted or cheap to read.
        """
        filed = rows.select(*self.schema.fieldNames(), day.alias("day")).repartitionByRange("day", *sort_by)
        # Equal rows lie in the same range, so repeated ones are left out without moving rows again.
        filed.distinct().sortWithinPartitions("day", *sort_by).write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/version={version}")
        log = self.spark.createDataFrame([(version, day, whole) for day in days], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
