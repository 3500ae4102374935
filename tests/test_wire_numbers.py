"""Feed messages whose fields are bare numbers, and values of types that no field may have.  All messages are made up for the test."""

from __future__ import annotations

import json

import pytest

from pacetrail.functions.wire import decoded_fields, quote_numbers
from pacetrail.operators.feed import rejected_messages, typed_messages
from pacetrail.schemas import FEED_MESSAGE

FIELDS = {"user_id": '"00000001"', "name": '"Ari"', "time": "1704067200", "activity_group_id": "null", "activity_type": '"RUNNING"',
          "lat": '"36.5"', "lon": '"-119.5"', "zip": '"01234"', "city": '"Alder"'}


def message(**changes: str) -> str:
    return "{" + ", ".join(f'"{name}": {value}' for name, value in (FIELDS | changes).items()) + "}"


def rows(spark, values):
    return spark.createDataFrame([(i, "activity_stream", 0, None, v) for i, v in enumerate(values)], FEED_MESSAGE)


@pytest.mark.parametrize(("changes", "field", "want"), [
    ({"lat": "0.0001"}, "lat", 0.0001),
    ({"lon": "-12345678.25"}, "lon", -12345678.25),
    ({"name": "1.10"}, "name", "1.10"),
    ({"zip": "100.50"}, "zip", "100.50"),
    ({"zip": "-0"}, "zip", "-0"),
    ({"user_id": "123456789012345678901234567890"}, "user_id", "123456789012345678901234567890"),
    ({"name": r'"x\":5, \\"', "lat": "5"}, "name", 'x":5, \\'),
    ({"name": '": 5, "', "lat": "5 "}, "name", ": 5, "),
    ({"name": '"true [ {"'}, "name", "true [ {"),
    ({"extra": '{"lat": true, "n": [1, 2.0]}'}, "lat", 36.5),
])
def test_values_keep_their_text(spark, changes, field, want):
    (found,) = typed_messages(rows(spark, [message(**changes)])).collect()
    assert found[field] == want


@pytest.mark.parametrize("changes", [
    {"lat": "1e2"}, {"name": "true"}, {"city": "false"}, {"name": '{"first": "Ari"}'}, {"city": "[]"}, {"zip": "01234"}, {"lat": "+5"},
    {"lat": ".5"}, {"lat": "5."}, {"lat": "1.2.3"}, {"time": "NaN"}, {"lat": "5 5"}, {"time": '"5\x01"'}, {"5": "1"} | {"lat": "--1"},
])
def test_other_values_are_set_aside(spark, changes):
    value = message(**changes)
    assert typed_messages(rows(spark, [value])).count() == 0
    assert [r["value"] for r in rejected_messages(rows(spark, [value])).collect()] == [value]


def test_numbers_as_keys_stay_malformed(spark):
    assert typed_messages(rows(spark, [message()[:-1] + ', 5: "a"}'])).count() == 0


def test_long_text_beside_a_number(spark):
    name = 'quote " backslash \\ 5,' * 100_000
    (found,) = decoded_fields(rows(spark, [message(name=json.dumps(name), lat="7")]), prefix="w_").collect()
    assert found["w_ok"] and found["w_name"] == name and found["w_lat"] == "7"


def test_only_numbers_change(spark):
    text = '{"a":1,"b":[-2.50, 3e4],"c":"1,2","d":null}'
    frame = spark.createDataFrame([(text,)], "value string")
    assert frame.select(quote_numbers(frame["value"])).first()[0] == '{"a":"1","b":["-2.50", "3e4"],"c":"1,2","d":null}'
