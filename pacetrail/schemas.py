"""Declared schemas of every table the jobs read or write.

Ids and zip codes are text with leading zeros, so nothing is ever read with
schema inference.
"""

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The nine fields of an event as sent on the wire, in wire order.
WIRE_FIELDS = ["user_id", "name", "time", "activity_group_id", "activity_type", "lat", "lon", "zip", "city"]

WIRE_EVENT = struct(*[(name, S) for name in WIRE_FIELDS])

# Landed history: the wire fields as text plus the file each line landed in.
HISTORY = struct(*[(name, S) for name in WIRE_FIELDS], ("landed_file", S))

TYPED_EVENT = struct(
    ("user_id", S), ("name", S), ("time", L), ("activity_group_id", L), ("activity_type", S),
    ("lat", D), ("lon", D), ("zip", S), ("city", S),
)

FEED_MESSAGE = struct(
    ("msg_offset", L), ("topic", S), ("feed_partition", I), ("publish_ts", T.TimestampType()), ("value", S),
)

ZIP_CODES = struct(("zip", S), ("lat", S), ("lon", S), ("city", S), ("state", S), ("county", S))

LOCATIONS = struct(("zip", S), ("lat", D), ("lon", D), ("city", S), ("state", S), ("county", S))

STATS = struct(
    ("activity_type", S), ("zip", S), ("user_id", S), ("lat", D), ("lon", D), ("sum", D), ("avg", D),
)

STAT_SNAPSHOT = struct(
    ("activity_type", S), ("zip", S), ("user_id", S), ("lat", D), ("lon", D), ("sum", D), ("avg", D),
    ("updated_at", T.TimestampType()),
)

USERS = struct(("user_id", S), ("name", S), ("zip", S), ("lat", D), ("lon", D))

MATCH_REQUESTS = struct(
    ("request_id", L), ("requested_at", T.TimestampType()), ("requester_id", S), ("activity_type", S),
    ("south", D), ("west", D), ("north", D), ("east", D),
)

ENROLLMENTS = struct(("user_id", S), ("first_day", T.DateType()), ("last_day", T.DateType()))

AWAKE_WINDOWS = struct(("user_id", S), ("day", T.DateType()), ("wakeup", L), ("sleep", L))

PLANNED_INTERVALS = struct(
    ("user_id", S), ("day", T.DateType()), ("activity_type", S), ("start_time", L), ("end_time", L),
)

TABLES = {
    "wear_events": HISTORY,
    "feed_messages": FEED_MESSAGE,
    "zip_codes": ZIP_CODES,
    "stat_snapshot": STAT_SNAPSHOT,
    "match_requests": MATCH_REQUESTS,
    "enrollments": ENROLLMENTS,
    "awake_windows": AWAKE_WINDOWS,
    "planned_intervals": PLANNED_INTERVALS,
}
