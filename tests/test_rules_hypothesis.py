"""Validation rules and the decimal encoder against plain-Python statements, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacetrail.functions.validation import decimal_number, whole_number
from pacetrail.functions.wire import plain_decimal

WHOLE = re.compile(r"-?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

# Generated text mixes digits, signs, points, blanks, letters and non-ASCII digits.
texts = st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,\n\tx٣")), max_size=12) | st.integers(-(2**64), 2**64).map(str)


def python_whole(text: str):
    if not WHOLE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def python_decimal(text: str):
    return float(text) if DECIMAL.fullmatch(text) else None


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", whole_number(F.col("t")).alias("w"), decimal_number(F.col("t")).alias("d")).collect()
    for row in got:
        assert row["w"] == python_whole(row["t"]), row
        assert row["d"] == python_decimal(row["t"]), row


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e25, max_value=1e25), min_size=1, max_size=40))
def test_plain_decimal_reads_back_exactly(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal(F.col("x")).alias("s"))
    for row in df.collect():
        if row["x"] != 0 and abs(row["x"]) < 1e-30:
            continue
        assert DECIMAL.fullmatch(row["s"]), row
        assert float(row["s"]) == row["x"], row
