"""The zip whose centre is nearest, for events that only say where they were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.functions.geo import globe_point, great_circle_m
from pacetrail.operators.events import typed_events

#: The unit sphere lies in cubic cells: the smallest are 2^-10 wide (6 km), each next size four times as wide, and the last holds it all.
CELLS_PER_UNIT, SIZES = 2**10, range(0, 13, 2)
AXES = ("x", "y", "z")


def _in_cells(places: DataFrame) -> DataFrame:
    """One row per place and cell size, with the cell that holds the place."""
    smallest = [F.floor((v + 2) * CELLS_PER_UNIT).alias(axis) for axis, v in zip(AXES, globe_point(F.col("lat"), F.col("lon")))]
    sized = places.select("*", *smallest).select("*", F.explode(F.array(*map(F.lit, SIZES))).alias("size"))
    return sized.withColumns({axis: F.call_function("shiftright", F.col(axis), F.col("size")) for axis in AXES})


def nearest_zips(positions: DataFrame, locations: DataFrame) -> DataFrame:
    """For each distinct (lat, lon) the zip, city and distance_m of the nearest centre; ties go to the smaller zip.

    The smallest cell around a position that also holds a centre bounds the distance by its
    diagonal, so only centres up to two cells away are compared.  The zip list doesn't grow
    with the events and is broadcast.  Without any centre there are no rows.
    """
    centres = _in_cells(locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("zip", "city", "lat", "lon"))
    cell = ["size", *AXES]
    occupied = _in_cells(positions.select("lat", "lon").distinct()).join(F.broadcast(centres.select(*cell).distinct()), cell, "left_semi")
    bounded = occupied.groupBy("lat", "lon").agg(F.min(F.struct(*cell)).alias("cell")).select("lat", "lon", "cell.*")
    for axis in AXES:
        around = F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2))
        bounded = bounded.select("lat", "lon", *(around.alias(c) if c == axis else F.col(c) for c in cell))
    near = bounded.join(F.broadcast(centres.withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})), cell)
    distance: Column = great_circle_m(F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon"))
    best = F.min(F.struct(distance.alias("distance_m"), "zip", "city")).alias("best")
    return near.groupBy("lat", "lon").agg(best).select("lat", "lon", "best.zip", "best.city", "best.distance_m")


def locate_events(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Every event that is valid but for its zip, with the nearest zip, its city and the distance to its centre.

    ``sent_zip`` is the zip as landed and plays no part.  Devices stay at few positions, so
    each position is looked up once.  Zip, city and distance are null if no location has a centre.
    """
    # A mark before the zip lets rows without one through the validation.
    events = typed_events(history.withColumn("zip", F.coalesce(F.concat(F.lit("="), "zip"), F.lit(""))))
    sent = F.when(F.col("zip") != "", F.substr("zip", F.lit(2))).alias("sent_zip")
    events = events.select("user_id", "time", "activity_type", "lat", "lon", sent)
    return events.join(nearest_zips(events, locations), ["lat", "lon"], "left").select(
        "user_id", "time", "activity_type", "lat", "lon", "sent_zip", "zip", "city", "distance_m")
