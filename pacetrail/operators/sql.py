"""SQL over events: a caller's query against the table ``activity``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

# Per-activity event and user counts, the standard check of the activity table.
ACTIVITY_COUNTS_SQL = (
    "SELECT activity_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users "
    "FROM activity GROUP BY activity_type"
)

ACTIVITY_COLUMNS = ["user_id", "name", "time", "activity_group_id", "activity_type", "lat", "lon", "zip", "city"]


def activity_sql(events: DataFrame, query: str, args: dict[str, Any] | None = None, view: str = "activity") -> DataFrame:
    """Expose typed events as the temporary view ``view`` and run ``query``.

    Caller values go in ``args`` and are bound as named parameters
    (``:name`` in the query), never pasted into its text.
    """
    events.select(*ACTIVITY_COLUMNS).createOrReplaceTempView(view)
    return events.sparkSession.sql(query, args=args or None)
