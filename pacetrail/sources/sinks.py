"""Writers for serving tables, snapshots and text lines.

Parquet has no in-place update, so a keyed table is published as snapshots:
each version is written whole into a new folder, and only then is the
version appended to the table's commit log.  Readers open the newest logged
version, so they see the old or the new snapshot, never a mix, and a job
never overwrites the folder it reads.  This assumes one writer per table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("path", T.StringType())])


def _log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_commits"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows, which Spark knows when it plans: joins with them are left out instead of moving the other side."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)


def read_log(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of a log kept as Parquet files; none before the first was written."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, schema)


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """(version, folder) of the newest committed snapshot, or None for a new table."""
    row = read_log(spark, _log_path(table_dir), LOG_SCHEMA).orderBy(F.desc("version")).limit(1).collect()
    return (row[0]["version"], row[0]["path"]) if row else None


def read_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot, or an empty table with ``schema``."""
    latest = latest_version(spark, table_dir)
    if latest is None:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(latest[1]).select(*schema.fieldNames())


def publish_snapshot(df: DataFrame, table_dir: str, partition_by: str | None = None, sort_by: list[str] | None = None,
                     after: int | None = None) -> str:
    """Write ``df`` as the table's next snapshot and commit it; returns its folder.

    ``after`` is the version the caller read, when known, to skip re-reading the log.
    """
    spark = df.sparkSession
    if after is None:
        latest = latest_version(spark, table_dir)
        after = -1 if latest is None else latest[0]
    version = after + 1
    folder = f"{table_dir.rstrip('/')}/v{version:08d}"
    write_serving_table(df, folder, partition_by, sort_by)
    log = spark.createDataFrame([(version, folder)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(_log_path(table_dir))
    return folder


def write_serving_table(df: DataFrame, path: str, partition_by: str | None = None, sort_by: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` laid out for lookup.

    Rows are range-partitioned on (partition_by, *sort_by) so files stay
    balanced even when one value dominates, then sorted inside each file so
    Parquet min/max statistics let lookups skip row groups.  All of them stay
    ordinary columns, which keep any text as it is; folder names would not.
    """
    order = ([partition_by] if partition_by else []) + list(sort_by or [])
    out = df
    if order:
        # The range bounds come from a sampling pass; persisting keeps that
        # pass from recomputing the table's whole lineage a second time.
        # No fixed partition count: adaptive execution sizes the files.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    try:
        out.write.mode("overwrite").parquet(path)
    finally:
        if order:
            df.unpersist()


def upsert(old: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``old`` whose key has no update.

    Keys compare exactly; ``updates`` must hold one row per key.  Applying the
    same updates to the result again gives the same table.
    """
    kept = old.join(updates.select(*key), on=key, how="left_anti")
    return updates.unionByName(kept.select(*updates.columns))
