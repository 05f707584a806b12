"""Physical plans: lookups are broadcast, filters and columns reach the scan, no Python runs per row."""

from __future__ import annotations

from tests.conftest import plan_text
from wayfarer.plans import jobs


def test_port_semi_join_is_broadcast(spark, lake_root):
    plan = plan_text(jobs.semi_join_valid_ports(spark, lake_root))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_temperature_filter_is_pushed_to_the_scan(spark, lake_root):
    plan = plan_text(jobs.us_temperature_readings(spark, lake_root))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,United States)]" in plan


def test_reports_read_only_the_columns_they_need(spark, lake_root):
    plan = plan_text(jobs.monthly_arrivals_by_port(spark, lake_root))
    scan = [line for line in plan.splitlines() if "arrivals.parquet" in line and "ReadSchema" in line][0]
    assert "visatype" not in scan and "i94port" in scan


def test_star_join_keeps_the_fact_unshuffled(spark, lake_root):
    plan = plan_text(jobs.star_join_arrivals(spark, lake_root))
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
