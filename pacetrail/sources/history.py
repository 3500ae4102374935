"""Landed history files: JSON lines of wire events, read as text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.functions.wire import decoded_fields
from pacetrail.schemas import WIRE_FIELDS


def read_history_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON-lines history files (any suffix) as the ten text columns of landed history.

    Lines are read as text and decoded with the wire decoder, so bare numbers
    become their text, and a cut-short or malformed line becomes a row of
    nulls (which validation then rejects) instead of failing the job.
    ``landed_file`` is the path of the file holding the line.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(F.col("value"), F.col("_metadata.file_path").alias("landed_file"))
    decoded = decoded_fields(lines, keep=["landed_file"], prefix="_w_")
    fields = [F.when(F.col("_w_ok"), F.col(f"_w_{name}")).alias(name) for name in WIRE_FIELDS]
    return decoded.select(*fields, "landed_file")
