"""Deterministic, UUID-shaped ids for event rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven fields that identify an event in the fact table, in this order.
EVENT_ID_FIELDS = ["activity_type", "user_id", "name", "time", "lat", "lon", "zip"]


def uuid_shape(hex32: Column) -> Column:
    """Format 32 lowercase hex digits as 8-4-4-4-12 groups joined by hyphens."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def event_id() -> Column:
    """Id of a typed event: MD5 of the JSON encoding of its seven identifying fields.

    JSON encoding is injective for a fixed field order, so equal events get
    equal ids on every run and from every source, and different events
    differ except for MD5 collisions.
    """
    return uuid_shape(F.md5(F.to_json(F.struct(*[F.col(c) for c in EVENT_ID_FIELDS]))))
