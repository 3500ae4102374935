"""Physical plans stay on the JVM, avoid pairwise joins and push lookups into the scan."""

from __future__ import annotations

import pytest

from pacetrail import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(q.get_user(spark, f"{data_dir}/sf0.001", "00000042"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(user_id,00000042)" in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(q.cluster_users(spark, f"{data_dir}/sf0.001"))
    assert "landed_file" not in plan.split("ReadSchema:")[1].split("\n")[0]
