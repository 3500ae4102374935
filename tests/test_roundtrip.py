"""Writers and readers give back what they were given."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pacetrail.functions.wire import decoded_fields, plain_decimal
from pacetrail.operators import events
from pacetrail.plans import ingestion
from pacetrail.schemas import HISTORY, WIRE_FIELDS
from pacetrail.sources.history import read_history_files


def odd_history(spark):
    """Made-up landed rows with awkward text: quotes, backslashes, CJK, padding, tiny and huge coordinates."""
    rows = [
        ("00000001", 'Ann "Quote" \\ back', "100", "0", "RUNNING", "36.5", "-119.5", "01234", "Alder", "f1"),
        ("00000001", "Ann", "50", None, "RUNNING", "0.00001", "-0.0001", "01234", None, "f1"),
        ("000000002", " 佐藤 花子 ", "7", "7", "IDLE", "12345678.123", "+5", "00007", "Cité", "f2"),
        ("00000003", "Tab\tName", "-3", "-3", "walking ", "0", "0.0", "99999", "X", "f2"),
        ("00000004", "Bad", "soon", "0", "IDLE", "1", "1", "1", "X", "f3"),
    ]
    return spark.createDataFrame(rows, HISTORY)


def typed_set(df):
    return sorted(df.select(*[c for c in df.columns if c != "landed_file"]).collect(), key=str)


def test_export_reads_back_to_the_same_typed_rows(spark, scratch):
    typed = events.typed_events(odd_history(spark))
    ingestion.write_user_history(typed, f"{scratch}/out")
    back = events.typed_events(read_history_files(spark, f"{scratch}/out"))
    assert typed_set(back) == typed_set(typed)


def test_export_keeps_each_user_contiguous_and_in_time_order(spark, scratch):
    typed = events.typed_events(odd_history(spark))
    ingestion.write_user_history(typed, f"{scratch}/out")
    lines = ingestion.read_lines(spark, f"{scratch}/out").withColumn("_pos", F.monotonically_increasing_id())
    got = [(r["user_id"], r["time"]) for r in lines.select(
        F.get_json_object("value", "$.user_id").alias("user_id"),
        F.get_json_object("value", "$.time").cast("bigint").alias("time"), "file", "_pos",
    ).orderBy("file", "_pos").collect()]
    assert got == sorted(got)


def test_plain_decimal_round_trips(spark):
    values = [36.5, 1e-5, -0.0001, 0.0, 123456789.0, -119.123456789, 1e-30, 0.1 + 0.2, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal(F.col("x")).alias("s"))
    for r in df.collect():
        assert "e" not in r["s"].lower(), r
        assert float(r["s"]) == r["x"], r


def test_replay_decodes_back_to_the_landed_fields(spark):
    landed = odd_history(spark)
    decoded = decoded_fields(ingestion.replay_messages(landed)).select(*WIRE_FIELDS)
    assert sorted(decoded.collect(), key=str) == sorted(landed.select(*WIRE_FIELDS).collect(), key=str)
    assert ingestion.replay_messages(landed).count() == landed.count()


def test_compaction_keeps_every_line_and_sizes_files(spark, scratch):
    lines = spark.createDataFrame([(f"line {i} " + "x" * (i % 50),) for i in range(2000)], "value string")
    lines.repartition(7).write.text(f"{scratch}/src")
    total = sum(len(r["value"].encode()) + 1 for r in lines.collect())
    files = ingestion.compact_lines(spark, f"{scratch}/src", f"{scratch}/dst", target_bytes=10_000)
    out = ingestion.read_lines(spark, f"{scratch}/dst")
    assert files == math.ceil(total / 10_000)
    assert out.select("file").distinct().count() == files
    assert sorted(r["value"] for r in out.collect()) == sorted(r["value"] for r in lines.collect())
    assert spark.read.text(f"{scratch}/src").count() == 2000


def test_zip_csv_keeps_leading_zeros_and_one_row_per_zip(spark, scratch):
    from pacetrail.sources.locations import load_locations, read_zip_csv

    # Made-up zip list with a repeated zip and a bad coordinate.
    text = "ZipCode,Latitude,Longitude,City,State,County\n01234,36.5,-119.5,Alder,CA,Fresno\n01234,36.6,-119.5,ALDER ,CA,Fresno\n00501,n/a,-73.0,Holts,NY,Suffolk\n"
    with open(f"{scratch}/zips.csv", "w") as out:
        out.write(text)
    rows = {r["zip"]: r for r in load_locations(read_zip_csv(spark, f"{scratch}/zips.csv")).collect()}
    assert set(rows) == {"01234", "00501"}
    assert rows["01234"]["lat"] == 36.6 and rows["01234"]["city"] == "ALDER "
    assert rows["00501"]["lat"] is None and rows["00501"]["lon"] == -73.0
