"""Geometry on the map: metres to degrees, grid cells and stable scatter."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per degree of latitude used throughout the map.
METRES_PER_DEGREE = 111300.0


def unit_draw(seed_text: Column, piece: int) -> Column:
    """A stable draw in [0, 1) from 32 bits of the MD5 of ``seed_text``; piece 0..3."""
    hex8 = F.substring(F.md5(seed_text), piece * 8 + 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / float(2**32)


def scatter_point(user_id: Column, centre_lat: Column, centre_lon: Column, radius_m: float, seed: int) -> tuple[Column, Column]:
    """A point uniformly spread over the disc of ``radius_m`` metres around the centre.

    The draw depends only on (user_id, seed); the longitude step shrinks with
    cos(latitude) so distances stay within the radius.
    """
    key = F.concat_ws(":", user_id, F.lit(str(seed)))
    r = F.lit(float(radius_m)) * F.sqrt(unit_draw(key, 0))
    theta = F.lit(2 * math.pi) * unit_draw(key, 1)
    dlat = r * F.cos(theta) / METRES_PER_DEGREE
    dlon = r * F.sin(theta) / (METRES_PER_DEGREE * F.cos(F.radians(centre_lat)))
    return centre_lat + dlat, centre_lon + dlon


def grid_cell(coord: Column, cell_degrees: float) -> Column:
    """Index of the grid cell holding ``coord``; negative values round down."""
    return F.floor(coord / F.lit(float(cell_degrees))).cast("bigint")


def great_circle_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Metres between two positions over a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    a = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * METRES_PER_DEGREE * F.degrees(F.asin(F.sqrt(F.least(a, F.lit(1.0)))))


def globe_point(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The position as a point on the unit sphere, where neighbours are near across the date line and the poles too."""
    across = F.cos(F.radians(lat))
    return across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat))
