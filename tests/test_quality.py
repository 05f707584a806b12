"""Quality checks report failures as rows and never raise.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from wayfarer.operators import quality


def test_empty_tables_fail_not_empty_and_pass_no_nulls(spark):
    empty = spark.createDataFrame([], "airport_code string, airport_name string")
    full = spark.createDataFrame([("A", None), ("B", "x")], "airport_code string, airport_name string")
    ne = {r.table_name: (r.observed, r.passed) for r in quality.check_not_empty({"empty": empty, "full": full}).collect()}
    assert ne == {"empty": (0, False), "full": (2, True)}
    nn = {r.table_name: (r.observed, r.passed) for r in quality.check_no_nulls([("empty", empty, "airport_name"), ("full", full, "airport_name")]).collect()}
    assert nn == {"empty": (0, True), "full": (1, False)}


def test_primary_key_counts_nulls_and_repeated_values(spark):
    t = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,), ("c",), ("c",)], "k string")
    got = quality.check_primary_key({"t": t}, [("t", "k")]).collect()[0]
    assert (got.observed, got.passed) == (4, False)


def test_column_constraints_count_long_and_missing_values(spark):
    t = spark.createDataFrame([("abcdef", None), ("abc", "x"), (None, "y")], "code string, name string")
    got = {(r.column_name, r.rule): r.observed for r in quality.check_column_constraints({"t": t}, [("t", "code", 5)], [("t", "name")]).collect()}
    assert got == {("code", "max_length_5"): 1, ("name", "not_null"): 1}


def test_null_counts_cover_every_column(spark):
    t = spark.createDataFrame([("", None), ("NA", "x"), (None, None)], "a string, b string")
    got = {(r.table_name, r.column_name): r.nulls for r in quality.null_counts_by_column({"t": t}).collect()}
    assert got == {("t", "a"): 1, ("t", "b"): 2}
