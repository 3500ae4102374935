"""The zip-code list as a lookup table: one row per zip with numeric centre coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.functions.validation import decimal_number
from pacetrail.schemas import ZIP_CODES


def read_zip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zip list CSV: a header line, then zip, lat, lon, city, state, county by position.

    Every column is read as text with a declared schema, so zips keep their
    leading zeros; a short or malformed line yields nulls instead of failing.
    """
    return spark.read.schema(ZIP_CODES).option("header", True).option("mode", "PERMISSIVE").csv(path)


def load_locations(zip_codes: DataFrame) -> DataFrame:
    """Keep one row per zip with lat and lon as doubles (null when not decimal numbers).

    Where a zip repeats, the row whose (lat text, lon text, city, state,
    county) is greatest wins, null lowest, as a grouped max over a struct.
    """
    best = F.max(F.struct("lat", "lon", "city", "state", "county")).alias("best")
    return zip_codes.groupBy("zip").agg(best).select(
        "zip",
        decimal_number(F.col("best.lat")).alias("lat"),
        decimal_number(F.col("best.lon")).alias("lon"),
        F.col("best.city").alias("city"),
        F.col("best.state").alias("state"),
        F.col("best.county").alias("county"),
    )
