"""Validity rules for wire events and their conversion to typed columns.

A wire event is valid when user_id, name, time, activity_type, lat, lon and
zip are present; time, and the group id when present, are whole numbers
(optional minus, ASCII digits) that fit in 64 bits; lat and lon are decimal
numbers (optional sign, digits, optional point and digits).  city may be
missing and activity_type may hold any text.  Text is never trimmed or
re-cased, so ids and zips keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional minus then ASCII digits.  \z anchors at the true end
# of the text, so a trailing newline does not pass.
WHOLE_NUMBER = r"^-?[0-9]+\z"
# Decimal number: optional sign, digits, then optionally a point and digits.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

REQUIRED_FIELDS = ["user_id", "name", "time", "activity_type", "lat", "lon", "zip"]


def whole_number(text: Column) -> Column:
    """The text as bigint when it is a whole number in 64-bit range, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """The text as double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_valid_event(prefix: str = "") -> Column:
    """True when the wire fields (all text) form a valid event; never null."""
    present = None
    for name in REQUIRED_FIELDS:
        cond = F.col(prefix + name).isNotNull()
        present = cond if present is None else present & cond
    gid = F.col(prefix + "activity_group_id")
    rule = (
        present
        & whole_number(F.col(prefix + "time")).isNotNull()
        & (gid.isNull() | whole_number(gid).isNotNull())
        & decimal_number(F.col(prefix + "lat")).isNotNull()
        & decimal_number(F.col(prefix + "lon")).isNotNull()
    )
    return F.coalesce(rule, F.lit(False))


def _cast_long(text: Column) -> Column:
    return text.try_cast("bigint")


def _cast_double(text: Column) -> Column:
    return text.try_cast("double")


def typed_columns(prefix: str = "", validated: bool = False) -> list[Column]:
    """The nine typed event columns computed from the text wire fields.

    With ``validated`` the rows are known to pass :func:`is_valid_event`, so
    the number patterns already matched and a plain cast gives the value;
    this keeps each pattern evaluated once per row.
    """
    to_long = _cast_long if validated else whole_number
    to_double = _cast_double if validated else decimal_number
    return [
        F.col(prefix + "user_id").alias("user_id"),
        F.col(prefix + "name").alias("name"),
        to_long(F.col(prefix + "time")).alias("time"),
        to_long(F.col(prefix + "activity_group_id")).alias("activity_group_id"),
        F.col(prefix + "activity_type").alias("activity_type"),
        to_double(F.col(prefix + "lat")).alias("lat"),
        to_double(F.col(prefix + "lon")).alias("lon"),
        F.col(prefix + "zip").alias("zip"),
        F.col(prefix + "city").alias("city"),
    ]
