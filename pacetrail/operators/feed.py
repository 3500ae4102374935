"""Feed messages decoded into typed events, or set aside when they cannot be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.functions.validation import is_valid_event, typed_columns
from pacetrail.functions.wire import decoded_fields
from pacetrail.sources.feed import IDENTITY


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with the wire fields as text and ``_ok``: one complete JSON object that validates."""
    out = decoded_fields(messages, prefix="_w_")
    return out.withColumn("_ok", F.col("_w_ok") & is_valid_event("_w_"))


def accepted(decoded: DataFrame) -> DataFrame:
    """The valid ones of :func:`decoded_messages` as typed events."""
    return decoded.where(F.col("_ok")).select(*IDENTITY, "publish_ts", *typed_columns("_w_", validated=True))


def refused(decoded: DataFrame) -> DataFrame:
    """The other ones of :func:`decoded_messages`, as received."""
    return decoded.where(~F.col("_ok")).select(*IDENTITY, "publish_ts", "value")


def typed_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed events with their identity and publish time.

    Works on batch or streaming frames; does not remove redeliveries.
    """
    return accepted(decoded_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object or fail validation, exactly as received."""
    return refused(decoded_messages(messages))
