"""The archive lands each message once, however late it or its copies arrive; the messages are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pacetrail.functions.wire import plain_decimal
from pacetrail.queries import stream_user_directory
from pacetrail.schemas import FEED_MESSAGE
from pacetrail.sources.feed import read_feed_stream
from pacetrail.streaming.archive import archive_feed

DAY = datetime.datetime(2026, 3, 10)


def _land(spark, folder, rows):
    columns = {"msg_offset": 0, "topic": 1, "feed_partition": 2, "publish_ts": 3, "value": 4}
    data = [tuple(r[columns[f]] for f in FEED_MESSAGE.fieldNames()) for r in rows]
    spark.createDataFrame(data, FEED_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_late_messages_and_copies(spark, scratch):
    feed, root = f"{scratch}/feed", f"{scratch}/archive"
    _land(spark, feed, [(1, "t", 0, DAY, "one"), (2, "t", 0, DAY, "two")])
    archive_feed(read_feed_stream(spark, feed), root, f"{root}/_checkpoint")
    early, late = DAY - datetime.timedelta(days=3), DAY + datetime.timedelta(days=2)
    _land(spark, feed, [(3, "t", 0, early, "three"), (1, "t", 0, late, "one"), (4, "t", 0, late, "later copy"), (4, "t", 0, DAY, "four")])
    archive_feed(read_feed_stream(spark, feed), root, f"{root}/_checkpoint")
    assert sorted(r["value"] for r in spark.read.text(f"{root}/history").collect()) == ["four", "one", "three", "two"]


def test_streams_read_a_folder_table(spark, scratch, data_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/feed_messages.parquet").repartition(2).write.parquet(f"{scratch}/feed_messages.parquet")
    want = stream_user_directory(spark, f"{data_dir}/sf0.001").count()
    assert stream_user_directory(spark, scratch).count() == want > 0


def test_extreme_doubles_keep_their_value(spark):
    values = [1e30, -1.5e-26, 12345678.9, 5e-324, 1.7976931348623157e308, -0.0, 1e7, 3.25]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal(F.col("x")).alias("s")).collect()
    assert all(float(r["s"]) == r["x"] and "E" not in r["s"] for r in rows), rows
