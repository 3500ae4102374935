"""Every query with a plain-SQL statement of its result matches DuckDB on the odd tables.

The odd tables hold nulls, malformed values, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pacetrail import queries as q
from pacetrail import query_sql as sql
from tests.helpers import assert_same_rows, duck_for


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def duck(odd):
    return duck_for(odd)


def test_incremental_refresh_matches_full_recompute(spark, odd, duck):
    assert_same_rows(q.incremental_activity_refresh(spark, odd, runs=3).toPandas(), duck.execute(sql.SERVED_STATS_SQL).df())
