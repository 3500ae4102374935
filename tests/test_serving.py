"""The serving job while it runs: messages that arrive meanwhile, late and repeated ones, and a restart."""

from __future__ import annotations

import argparse

import pytest
from pyspark.sql import functions as F

from pacetrail import serve
from pacetrail.operators.directory import user_directory
from pacetrail.operators.events import rejected_events, typed_events
from pacetrail.operators.feed import rejected_messages, typed_messages
from pacetrail.schemas import FEED_MESSAGE
from pacetrail.sources.feed import from_kafka
from pacetrail.sources.tables import read_table
from pacetrail.streaming.serving import take_up_history
from tests.helpers import assert_same_rows


def test_invalid_history_is_set_aside_once(spark, scratch, data_dir):
    history = read_table(spark, f"{data_dir}/odd", "wear_events")
    middle = history.agg(F.percentile_approx(F.xxhash64("landed_file"), 0.5)).first()[0]
    take_up_history(history.where(F.xxhash64("landed_file") < middle), scratch)
    take_up_history(history, scratch)
    aside = spark.read.parquet(f"{scratch}/quarantine/history")
    assert aside.select("run").distinct().count() == 2
    assert_same_rows(aside.drop("run").toPandas(), rejected_events(history).toPandas())


def test_topic_records_become_messages(spark):
    records = spark.createDataFrame([(None, bytearray("{é}".encode()), "activity_stream", 3, 7)], "key binary, value binary, topic string, partition int, offset long")
    found = from_kafka(records.withColumn("timestamp", F.timestamp_seconds(F.lit(5))))
    assert dict(found.dtypes) == dict(spark.createDataFrame([], FEED_MESSAGE).dtypes)
    assert found.select("topic", "feed_partition", "msg_offset", "value").first() == ("activity_stream", 3, 7, "{é}")


def test_command_line(monkeypatch):
    opened = []
    monkeypatch.setattr(serve, "read_kafka_stream", lambda spark, servers, topics: opened.append((servers, topics)))
    serve.open_feed(None, serve.parse(["/tables", "--kafka", "a:9092", "--topics", "t"]))
    assert opened == [("a:9092", "t")]
    with pytest.raises((SystemExit, argparse.ArgumentError)):
        serve.parse(["/tables"])
