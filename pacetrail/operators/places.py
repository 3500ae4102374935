"""Places on the map: zip centres, scattered user points and marker clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.functions.geo import grid_cell, scatter_point

# Map tiles are 256 pixels wide; the marker clusterer merges markers within
# 80 pixels; the tile layer stops at zoom 18; Web Mercator ends at this latitude.
TILE_PIXELS = 256
CLUSTER_PIXELS = 80
MAX_ZOOM = 18
MERCATOR_MAX_LAT = 85.0511287798


def users_with_location(directory: DataFrame, locations: DataFrame) -> DataFrame:
    """Each directory user with their zip's city, state, county and centre (null when unknown).

    The locations table is one row per zip and does not grow with events, so
    it is broadcast.
    """
    centres = locations.select(
        "zip", "city", "state", "county", F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_lon")
    )
    joined = directory.select("user_id", "zip").join(F.broadcast(centres), "zip", "left")
    return joined.select("user_id", "zip", "city", "state", "county", "centre_lat", "centre_lon")


def scatter_user_locations(directory: DataFrame, locations: DataFrame, radius_m: float = 3000.0, seed: int = 0) -> DataFrame:
    """A stable pseudo-random point within ``radius_m`` of each user's zip centre.

    Users whose zip is unknown or has no centre are dropped.  The point
    depends only on user_id, seed and the centre.
    """
    centres = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "zip", F.col("lat").alias("_clat"), F.col("lon").alias("_clon")
    )
    placed = directory.select("user_id", "zip").join(F.broadcast(centres), "zip", "inner")
    lat, lon = scatter_point(F.col("user_id"), F.col("_clat"), F.col("_clon"), radius_m, seed)
    return placed.select("user_id", "zip", lat.alias("lat"), lon.alias("lon"))


def cluster_users(directory: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Directory users per square grid cell, with the cell's mean position."""
    cells = directory.select(
        grid_cell(F.col("lat"), cell_degrees).alias("cell_y"), grid_cell(F.col("lon"), cell_degrees).alias("cell_x"), "lat", "lon"
    )
    return cells.groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("users"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
    )


def marker_clusters_by_zoom(directory: DataFrame, max_zoom: int = MAX_ZOOM, cluster_pixels: int = CLUSTER_PIXELS) -> DataFrame:
    """Pre-clustered markers for every zoom level from 0 to ``max_zoom``.

    At zoom z the world is 256 * 2^z pixels wide in Web Mercator; markers
    whose projected pixels share a ``cluster_pixels`` square form one
    cluster, shown at their mean position with their count.  A cell of one
    zoom is four of the next, so users are summed up once, at the highest
    zoom, and only its occupied cells are summed again for the lower ones.
    """
    lat = F.least(F.greatest(F.col("lat"), F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    x = (F.col("lon") + 180.0) / 360.0
    y = (1.0 - F.log(F.tan(F.radians(lat)) + 1.0 / F.cos(F.radians(lat))) / math.pi) / 2.0
    cells_across = float(TILE_PIXELS) * 2.0**max_zoom / cluster_pixels
    finest = directory.groupBy(F.floor(x * cells_across).alias("x"), F.floor(y * cells_across).alias("y")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    zoomed = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    wider = lambda cell: F.call_function("shiftright", F.col(cell), max_zoom - F.col("zoom")).alias(f"cell_{cell}")
    return zoomed.groupBy("zoom", wider("x"), wider("y")).agg(
        F.sum("users").alias("users"), (F.sum("lat") / F.sum("users")).alias("lat"), (F.sum("lon") / F.sum("users")).alias("lon"))
