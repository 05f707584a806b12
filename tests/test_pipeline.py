"""Pipelines: refresh reruns give identical tables; merges are order-free and idempotent.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.plans import pipeline
from wayfarer.plans.lake import Lake
from tests.conftest import bag, plan_text
from tests.test_cleaning import arrivals


def test_full_refresh_twice_gives_identical_tables_and_report(spark, lake_root, scratch):
    target = os.path.join(scratch, "refresh")
    first = bag(pipeline.full_refresh(spark, lake_root, target).collect())
    tables1 = {n: bag(df.collect()) for n, df in pipeline.read_model_tables(spark, f"{target}/model").items()}
    second = bag(pipeline.full_refresh(spark, lake_root, target).collect())
    tables2 = {n: bag(df.collect()) for n, df in pipeline.read_model_tables(spark, f"{target}/model").items()}
    assert first == second and tables1 == tables2
    assert {k[0] for k in first} == {"not_empty", "no_nulls"} and len(first) == 4
    lake = Lake(spark, lake_root)
    assert sum(tables1["immigrations"].values()) == lake.fact.count()


def test_code_list_conversion_writes_tables_and_rejected_lines(spark, lake_root, scratch):
    lake = Lake(spark, lake_root)
    counts = {r.list_name: r for r in pipeline.convert_code_lists(spark, lake.code_lines, scratch).collect()}
    assert set(counts) == {"countries", "ports", "states", "modes", "visas"}
    for name in counts:
        assert spark.read.parquet(f"{scratch}/{name}").count() == counts[name].parsed
    assert spark.read.parquet(f"{scratch}/rejected").count() == sum(r.rejected for r in counts.values())


def versions(spark):
    rows = [
        {"cicid": 1.0, "i94mon": 1.0, "dtadfile": "20160105", "depdate": 20460.0, "i94port": "A"},
        {"cicid": 1.0, "i94mon": 1.0, "dtadfile": "20160105", "depdate": 20460.0, "i94port": "A"},
        {"cicid": 1.0, "i94mon": 3.0, "dtadfile": "20160301", "depdate": 20470.0, "i94port": "A"},
        {"cicid": 2.0, "i94mon": 2.0, "dtadfile": None, "depdate": 20500.0, "i94port": "B"},
        {"cicid": 2.0, "i94mon": 2.0, "dtadfile": "20160201", "depdate": None, "i94port": "B"},
        {"cicid": 3.0, "i94mon": 2.0, "dtadfile": "20160201", "depdate": None, "i94port": "C"},
        {"cicid": 3.0, "i94mon": 3.0, "dtadfile": "20160201", "depdate": 20490.0, "i94port": "C"},
    ]
    return arrivals(spark, rows)


def test_model_tables_are_readable_through_the_catalog(spark, lake_root, scratch):
    lake = Lake(spark, lake_root)
    staged = os.path.join(scratch, "staging")
    pipeline.stage_sources(spark, lake, staged).collect()
    counts = {r.table_name: r.rows for r in pipeline.load_star_schema(spark, staged, os.path.join(scratch, "model"), namespace="model_t").collect()}
    for name, rows in counts.items():
        assert spark.table(f"model_t.{name}").count() == rows
    one_month = spark.table("model_t.immigrations").where("i94mon = 3")
    assert one_month.count() == lake.fact.where("i94mon = 3").count()
    assert "PartitionFilters: [isnotnull(i94mon" in plan_text(one_month)


def test_dropping_a_model_table_removes_its_rows(spark, scratch):
    fact = spark.createDataFrame([(1, 2016, 1)], "cicid long, i94yr int, i94mon int")
    fact = fact.select("*", *[F.lit(None).alias(c) for c in pipeline.FACT_LOADED if c not in fact.columns])
    for _ in range(2):
        got = pipeline.insert_select_append(spark, fact, scratch, namespace="append_t").collect()
        assert [tuple(r) for r in got] == [(1, 2, 2)]


def test_reloading_an_emptied_month_removes_its_rows(spark, scratch):
    class Staged:
        def __init__(self, rows):
            self.staged = spark.createDataFrame(rows, "i94yr double, i94mon double, v string")

    path = os.path.join(scratch, "months")
    pipeline.monthly_partition_refresh(spark, Staged([(2016.0, 1.0, "a"), (2016.0, 2.0, "b")]), path).collect()
    left = pipeline.monthly_partition_refresh(spark, Staged([(2016.0, 1.0, "a")]), path, month=2)
    assert [tuple(r) for r in left.collect()] == [(2016, 1, 1)]
