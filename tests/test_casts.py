"""Lenient typing gives the same answers with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions.casts import lenient_bool, lenient_double, lenient_int, lenient_long, to_typed
from cadenza.schema import RAW_SCHEMA, TYPED_SCHEMA

INT_CASES = [
    ("40.9", 40), ("80.5", 80), ("-3.9", -3), (".5", 0), ("4.0", 4), ("5.", 5), ("+8", 8),
    (" 7 ", 7), ("abc", None), ("4.5x", None), ("1e2", None), ("NaN", None),
    ("3000000000", None), ("", None), (None, None), ("-1", -1), ("101", 101), ("C#", None),
    ("minor", None), ("3/4", None), ("four", None), ("n/a", None), (".", None), ("+", None),
]

DOUBLE_CASES = [
    ("0.21", 0.21), ("0.210", 0.21), ("1.01E-06", 1.01e-06), ("2.107E+05", 210700.0),
    (" 0.5 ", 0.5), ("-6.746", -6.746), ("?", None), ("-", None), ("NaN", None), ("", None),
    (None, None), ("inf", None), ("Infinity", None), ("1e400", None), ("0", 0.0), ("5.", 5.0),
]


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_integers(spark, ansi):
    df = spark.createDataFrame(INT_CASES, "raw string, expected int")
    rows = df.select(lenient_int("raw").alias("got"), "expected", "raw").collect()
    assert [(r.raw, r.got) for r in rows] == [(r.raw, r.expected) for r in rows]


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_long_durations(spark, ansi):
    df = spark.createDataFrame([("230666",), ("2.107E+05",), ("3000000000",), (" 12.9 ",)], "raw string")
    got = [r[0] for r in df.select(lenient_long("raw")).collect()]
    assert got == [230666, None, 3000000000, 12]


@pytest.mark.parametrize("ansi", ["true", "false"], indirect=True)
def test_decimals(spark, ansi):
    df = spark.createDataFrame(DOUBLE_CASES, "raw string, expected double")
    rows = df.select("raw", lenient_double("raw").alias("got"), "expected").collect()
    assert [(r.raw, r.got) for r in rows] == [(r.raw, r.expected) for r in rows]


def test_flags(spark):
    df = spark.createDataFrame([("TRUE",), ("false",), ("True",), ("yes",), ("1",), (None,), (" true",)], "raw string")
    assert [r[0] for r in df.select(lenient_bool("raw")).collect()] == [True, False, True, None, None, None, None]


def test_to_typed_schema_and_text_kept(spark):
    # Made-up raw row with padded and accented text, for the test.
    row = ("id1", "A;B", "Album, \"x\"", " L'été ", " 57 ", "230666", "FALSE", "0.5", "0.6", "11",
           "-6.7", "1", "0.1", "0.2", "0", "0.3", "0.210", "0", "4.0", "DUST-FOLK ")
    typed = to_typed(spark.createDataFrame([row], RAW_SCHEMA))
    assert typed.schema == TYPED_SCHEMA
    got = typed.first()
    assert got.track_name == " L'été " and got.track_genre == "DUST-FOLK "
    assert (got.popularity, got.time_signature, got.tempo, got.valence) == (57, 4, 0.0, 0.21)


def test_typing_is_one_projection(spark):
    typed = to_typed(spark.createDataFrame([], RAW_SCHEMA))
    plan = typed.select(F.avg("popularity"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
