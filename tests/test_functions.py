"""Scalar column functions and casts on hand-written rows.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import casts, text
from wayfarer.operators import model, relational
from tests.test_cleaning import arrivals


def test_split_replace_and_concat(spark):
    df = spark.createDataFrame([("a, b,c",), ("x.y",), (None,)], "s string")
    row = df.select(
        text.split_fields(F.col("s"), ",").alias("parts"),
        text.field_count(text.split_fields(F.col("s"), ",")).alias("n"),
        text.field(text.split_fields(F.col("s"), "."), 1).alias("after_dot"),
        text.replace_chars(F.col("s"), {",": ";", " ": ""}).alias("swapped"),
    ).collect()
    assert row[0].parts == ["a", " b", "c"] and row[0].n == 3 and row[0].swapped == "a;b;c"
    assert row[1].after_dot == "y" and row[0].after_dot is None
    joined = spark.createDataFrame([("A", None, 3)], "a string, b string, c int").select(
        text.concat_fields([F.col("a"), F.col("b"), F.col("c")], ",").alias("r")
    ).collect()[0].r
    assert joined == "A,,3"


def test_strip_blanks_removes_tabs_that_trim_keeps(spark):
    row = spark.createDataFrame([("\t x \t",)], "s string").select(text.strip_blanks(F.col("s")).alias("a"), F.trim("s").alias("b")).collect()[0]
    assert row.a == "x" and row.b != "x"


def test_cast_strings_strict_and_lenient(spark):
    df = spark.createDataFrame([(" 12 ", "1.5", "keep"), ("x", None, "keep")], "n string, d string, t string")
    lenient = casts.cast_strings(df, {"n": "int", "d": "double"}, strict=False).collect()
    assert [tuple(r) for r in lenient] == [(12, 1.5, "keep"), (None, None, "keep")]
    with pytest.raises(Exception):
        casts.cast_strings(df, {"n": "int"}).collect()


def test_cast_to_schema_truncates_and_writes_whole_days(spark):
    staged = arrivals(spark, [{"cicid": 3.0, "i94bir": -2.7, "arrdate": 20545.0, "adnum": 12345678901.0}])
    out = casts.cast_to_schema(staged, [("cicid", "bigint"), ("i94bir", "int"), ("arrdate", "string"), ("admnum", "bigint"), ("gone", "int")], {"admnum": "adnum"})
    assert tuple(out.collect()[0]) == (3, -2, "20545", 12345678901, None)
    assert model.fact_immigrations(staged).collect()[0].i94bir == -2


def test_preview_is_a_stable_top_n(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (2, "b")], "k int, v string")
    assert [r.v for r in relational.preview(df, 3, ["k"]).collect()] == ["n", "a", "b"]
    assert relational.preview(df, 10).count() == 4
