"""Deliveries enter the fact exactly once, wherever a run stops. All rows built here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from tests.test_cleaning import arrivals
from wayfarer.operators import model
from wayfarer.plans import deliveries


def delivered(spark):
    rows = [{"cicid": float(i), "i94yr": 2016.0, "i94mon": 1.0 + i % 4, "i94port": ["NYC", "LAX", None, "ZZZ"][i // 4 % 4], "arrdate": 20454.0} for i in range(64)]
    rows += rows[:5] + [{"cicid": 900.0, "i94yr": 2016.0, "i94mon": 9.0, "i94port": None}, {"cicid": 901.0, "i94yr": 2017.0, "i94mon": 1.0, "i94port": "LAX"}]
    return arrivals(spark, rows)


def ports(spark):
    return spark.createDataFrame([(1, "NYC"), (2, "LAX"), (3, "NYC"), (4, None)], "line_no int, airport_code string")


def expected_fact(everything):
    return bag(model.fact_immigrations(everything.where(F.col("i94port").isin("NYC", "LAX"))).collect())


def ledger(spark, target):
    return {tuple(r)[:2]: tuple(r)[2:] for r in deliveries.read_ledger(spark, target).collect()}


@pytest.mark.parametrize("groups", [[[1, 2, 3, 4, 9]], [[9], [4], [2, 3], [1]]])
def test_the_fact_is_the_same_whatever_the_order_of_deliveries(spark, scratch, groups):
    everything, landed = delivered(spark), []
    for group in groups:
        landed += group
        here = everything.where(F.col("i94mon").isin(landed))
        report = {r.check_name: (r.observed, r.passed) for r in deliveries.load_new_deliveries(spark, here, ports(spark), scratch).collect()}
        assert report["no_nulls"] == (0, True) and report["not_empty"][1] == (landed != [9])
    assert bag(deliveries.read_fact(spark, scratch).collect()) == expected_fact(everything)
    found = ledger(spark, scratch)
    assert found[(2016, 9)] == (1, 0, 1) and found[(2017, 1)] == (1, 1, 0) and sum(d for d, _, _ in found.values()) == everything.count()
    files = sorted(spark.read.parquet(f"{scratch}/immigrations").inputFiles())
    deliveries.load_new_deliveries(spark, everything, ports(spark), scratch)
    assert sorted(spark.read.parquet(f"{scratch}/immigrations").inputFiles()) == files and ledger(spark, scratch) == found


@pytest.mark.parametrize("stops_at", ["before the fact is written", "after the fact is written"])
def test_a_stopped_run_loses_and_doubles_nothing(spark, scratch, monkeypatch, stops_at):
    everything = delivered(spark)
    deliveries.load_new_deliveries(spark, everything.where("i94mon = 1"), ports(spark), scratch)
    before = bag(deliveries.read_fact(spark, scratch).collect())
    write = deliveries.write_monthly_partitions

    def stops(rows, path, replace_all):
        if stops_at == "after the fact is written":
            write(rows, path, replace_all)
        raise OSError("stopped")

    monkeypatch.setattr(deliveries, "write_monthly_partitions", stops)
    with pytest.raises(OSError):
        deliveries.load_new_deliveries(spark, everything, ports(spark), scratch)
    monkeypatch.undo()
    assert bag(deliveries.read_fact(spark, scratch).collect()) == before
    deliveries.load_new_deliveries(spark, everything, ports(spark), scratch)
    assert bag(deliveries.read_fact(spark, scratch).collect()) == expected_fact(everything)


def test_nothing_delivered(spark, scratch):
    report = deliveries.load_new_deliveries(spark, delivered(spark).limit(0), ports(spark), scratch).collect()
    assert [(r.check_name, r.observed, r.passed) for r in report] == [("not_empty", 0, False), ("no_nulls", 0, True)]
    assert deliveries.read_ledger(spark, scratch).isEmpty()
