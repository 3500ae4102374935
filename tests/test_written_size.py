"""Landed and replayed lines take much less room than their text."""

from __future__ import annotations

import os

from pacetrail.plans import ingestion
from pacetrail.sources.feed import read_feed_stream
from pacetrail.streaming.archive import archive_feed


def folder_bytes(path: str) -> int:
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(path) for name in names)


def test_landed_lines_are_compressed_and_compacted_whole(spark, scratch):
    messages = spark.range(3000).selectExpr("concat('{\"activity_type\": \"WALKING\", \"time\": ', id, '}') value")
    text = sum(len(r["value"]) + 1 for r in messages.collect())
    ingestion.land_messages(messages, [f"{scratch}/history"], 0)
    assert folder_bytes(f"{scratch}/history") < text / 3
    assert ingestion.compact_lines(spark, f"{scratch}/history", f"{scratch}/compacted") == 1
    assert folder_bytes(f"{scratch}/compacted") > text
    assert sorted(ingestion.read_lines(spark, f"{scratch}/compacted").select("value").collect()) == sorted(messages.collect())


def test_archived_feed_is_compressed_in_both_folders(spark, scratch):
    # Messages made up for this test.
    messages = spark.range(3000).selectExpr(
        "id msg_offset", "'activity_stream' topic", "0 feed_partition", "timestamp'2026-03-27 00:00:00' publish_ts",
        "concat('{\"activity_type\": \"WALKING\", \"time\": ', id, '}') value")
    messages.write.parquet(f"{scratch}/in")
    archive_feed(read_feed_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    want = sorted(messages.select("value").collect())
    for name in ("history", "cached"):
        assert folder_bytes(f"{scratch}/out/{name}") < sum(len(r["value"]) for r in want) / 3
        assert sorted(spark.read.text(f"{scratch}/out/{name}").select("value").collect()) == want


def test_replayed_lines_are_compressed_in_order(spark, scratch):
    lines = spark.range(3000).coalesce(1).selectExpr("concat('{\"activity_type\": \"WALKING\", \"time\": ', id, '}') value")
    ingestion.write_compressed_lines(lines, f"{scratch}/replayed")
    assert folder_bytes(f"{scratch}/replayed") < sum(len(r["value"]) for r in lines.collect()) / 3
    assert spark.read.text(f"{scratch}/replayed").collect() == lines.collect()


def test_message_index_is_smaller_than_with_usual_compression(spark, scratch):
    # Messages made up for this test.
    messages = spark.range(20000).coalesce(1).selectExpr(
        "id msg_offset", "'activity_stream' topic", "0 feed_partition",
        "concat('{\"user_id\": \"', id % 977, '\", \"activity_type\": \"WALKING\", \"time\": ', 1774569610 + id * 7, '}') value")
    messages.write.parquet(f"{scratch}/usual")
    ingestion.land_message_index(messages, f"{scratch}/index", 0)
    assert folder_bytes(f"{scratch}/index") < 0.7 * folder_bytes(f"{scratch}/usual")
    assert sorted(spark.read.parquet(f"{scratch}/index/batch_id=0").select("value").collect()) == sorted(messages.select("value").collect())
