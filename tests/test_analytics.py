"""Analytics over small fact tables, checked against brute-force Python.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import plan_text
from wayfarer.operators import analytics, approx, timeseries
from wayfarer.schemas import ARRIVAL_COLUMNS


def fact(spark, rows):
    cols = "cicid bigint, i94yr int, i94mon int, i94cit int, i94res int, i94port string, arrdate string, i94mode int, i94addr string, depdate string, i94bir int, i94visa int, visatype string, admnum bigint, gender string, airline string"
    full = []
    for r in rows:
        full.append(tuple(r.get(c.split()[0]) for c in cols.split(", ")))
    return spark.createDataFrame(full, cols)


def test_most_visited_city_keeps_ties(spark):
    rows = [{"i94yr": 2016, "i94mon": 1, "i94port": p} for p in ["AAA", "AAA", "BBB", "BBB", "CCC"]]
    ports = spark.createDataFrame([(1, "AAA", "ALPHA", "AK"), (2, "BBB", "BETA", None), (3, "CCC", "GAMMA", "CG")], "line_no int, airport_code string, city string, state_code string")
    got = sorted((r.city, r.arrivals) for r in analytics.most_visited_city(fact(spark, rows), ports).collect())
    assert got == [("ALPHA", 2), ("BETA", 2)]


def cramers_v(pairs):
    n = len(pairs)
    rows, cols, cells = Counter(a for a, _ in pairs), Counter(b for _, b in pairs), Counter(pairs)
    if min(len(rows), len(cols)) < 2:
        return None
    chi = max(sum(c * c / (rows[a] * cols[b]) for (a, b), c in cells.items()) - 1, 0)
    return math.sqrt(chi / (min(len(rows), len(cols)) - 1))


def test_cramers_v_matches_brute_force_and_edge_cases(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(100, 105), rng.choice([1, 2, 3, 3])) for _ in range(500)]
    cases = {
        "random": pairs,
        "independent": [(a, b) for a in (1, 2) for b in (1, 2, 3) for _ in range(4)],
        "linked": [(a, a) for a in (1, 2, 3) for _ in range(5)],
        "single": [(a, 1) for a in (1, 2, 3)],
    }
    for name, ps in cases.items():
        df = fact(spark, [{"i94cit": a, "i94visa": b} for a, b in ps] + [{"i94cit": None, "i94visa": 1}])
        got = analytics.origin_visa_association(df).collect()[0]
        want = cramers_v(ps)
        if want is None:
            assert got.cramers_v is None, name
        else:
            assert abs(got.cramers_v - want) < 1e-9, name
        assert got.pairs == len(ps)


def test_stay_median_is_exact(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        stay = rng.randint(0, 40)
        rows.append({"visatype": rng.choice(["B2", "WT", None]), "arrdate": "20000", "depdate": str(20000 + stay)})
    rows.append({"visatype": "B2", "arrdate": "20000", "depdate": "19990"})
    rows.append({"visatype": "F1", "arrdate": "20000", "depdate": None})
    got = {r.visatype: r for r in analytics.stay_length_by_visa(fact(spark, rows)).collect()}
    for vt in ["B2", "WT", None]:
        stays = sorted(int(r["depdate"]) - 20000 for r in rows if r["visatype"] == vt and r["depdate"] and int(r["depdate"]) >= 20000)
        median = next(s for s in stays if sum(1 for x in stays if x <= s) * 2 >= len(stays))
        assert (got[vt].stays, got[vt].median_stay, got[vt].max_stay) == (len(stays), median, max(stays))
    assert "F1" not in got


def test_approx_quantiles_are_observed_values_within_rank_bounds(spark):
    rng = random.Random(9)
    rows = [{"i94cit": rng.choice([1, 2]), "i94bir": rng.randint(-2, 90)} for _ in range(2000)]
    got = {r.i94cit: r for r in approx.approx_age_quantiles_by_origin(fact(spark, rows)).collect()}
    for cit in (1, 2):
        ages = sorted(r["i94bir"] for r in rows if r["i94cit"] == cit and r["i94bir"] >= 0)
        n = len(ages)
        for q, value in ((0.25, got[cit].p25), (0.5, got[cit].p50), (0.75, got[cit].p75)):
            assert value in ages
            lo = sum(1 for a in ages if a < value) + 1
            hi = sum(1 for a in ages if a <= value)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_distinct_estimates_and_heavy_hitters(spark):
    rows = [{"i94port": "BIG", "admnum": i % 3000} for i in range(9000)]
    rows += [{"i94port": "MID", "admnum": i} for i in range(200)]
    rows += [{"i94port": "TINY", "admnum": 1}, {"i94port": "TINY", "admnum": None}]
    df = fact(spark, rows)
    est = {r.i94port: r.est_distinct for r in approx.approx_distinct_travellers_by_port(df).collect()}
    assert abs(est["BIG"] - 3000) <= 0.05 * 3000
    assert abs(est["MID"] - 200) <= max(0.1 * 200, 5)
    assert est["TINY"] == 1
    heavy = {r.i94port: r.est_arrivals for r in approx.approx_heavy_hitter_ports(df).collect()}
    assert heavy == {"BIG": 9000.0, "MID": 200.0}


def test_sample_is_repeatable_under_any_file_split_and_near_one_percent(spark, scratch):
    rows = spark.range(20000).select(F.col("id").cast("double").alias("cicid"), (F.col("id") % 12 + 1).cast("double").alias("i94mon"), F.lit("P").alias("i94port"))
    others = [F.lit(None).cast(kind).alias(name) for name, kind in ARRIVAL_COLUMNS if name not in rows.columns]
    rows.select("*", *others).coalesce(1).write.option("parquet.block.size", 4096).parquet(f"{scratch}/arrivals")
    ports = spark.createDataFrame([("P",)], "airport_code string")
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        sample = approx.stratified_arrival_sample(spark.read.parquet(f"{scratch}/arrivals"), ports, seed=1)
        samples.append(sorted(r.cicid for r in sample.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a, b = samples
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 200) < 4 * math.sqrt(20000 * 0.01 * 0.99)


def test_rolling_week_and_anomalies(spark):
    days = [20454 + d for d in (0, 1, 1, 7, 8)] + [20454 + 100] * 30
    df = fact(spark, [{"i94port": "P", "arrdate": str(d)} for d in days])
    daily = timeseries.daily_arrivals_by_port(df)
    roll = {r.arrival_date.toordinal(): r.arrivals_7d for r in timeseries.rolling_7day_port_arrivals(daily).collect()}
    base = min(roll)
    assert [roll[base], roll[base + 1], roll[base + 7], roll[base + 8]] == [1, 3, 3, 2]
    anomalies = timeseries.arrival_volume_anomalies(daily).collect()
    assert [(r.arrivals) for r in anomalies] == [30]
    mean = 35 / 366
    assert abs(anomalies[0].mean - mean) < 1e-12


def test_month_over_month_counts_gaps_as_zero(spark):
    rows = [{"i94yr": 2016, "i94mon": m, "i94cit": 101} for m in (1, 1, 3)]
    got = {r.i94mon: (r.arrivals, r.previous, r.change) for r in timeseries.origin_month_over_month(fact(spark, rows)).collect()}
    assert got == {1: (2, None, None), 3: (1, 0, 1)}


def test_plan_has_no_python_udf(spark):
    df = fact(spark, [{"i94port": "P", "i94mon": 1, "i94yr": 2016}])
    plan = plan_text(analytics.top_ports_per_month(df))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_association_of_large_counts_does_not_overflow(spark):
    cells = spark.createDataFrame([(1, 1, 10**11), (1, 2, 0 + 10**9), (2, 1, 10**9), (2, 2, 10**11)], "i94cit int, i94visa int, n long")
    row = analytics.association_of_counts(cells).first()
    assert abs(row.cramers_v - 99 / 101) < 1e-9 and row.pairs == 2 * (10**11 + 10**9)


def test_anomalies_of_large_counts_do_not_overflow(spark):
    daily = spark.createDataFrame([("A", datetime.date(2016, 1, 1), 10**10)], "i94port string, arrival_date date, arrivals long")
    assert timeseries.arrival_volume_anomalies(daily).count() == 1


def test_arrivals_by_origin_and_visa_worked_by_hand(spark):
    rows = fact(spark, [{"i94cit": 1, "i94visa": 1}, {"i94cit": 1, "i94visa": 2}, {"i94cit": 1, "i94visa": 2}, {"i94cit": 9, "i94visa": 3}])
    countries = spark.createDataFrame([(1, "1", "HERE")], "line_no int, country_code string, country_name string")
    by_origin = {r.i94cit: (r.country_name, r.arrivals) for r in analytics.arrivals_by_origin(rows, countries).collect()}
    assert by_origin == {1: ("HERE", 3), 9: (None, 1)}
    table = {r.i94cit: (r.business, r.pleasure, r.student) for r in analytics.origin_visa_crosstab(rows, countries).collect()}
    assert table == {1: (1, 2, 0), 9: (0, 0, 1)}


def test_overstays_by_port_worked_by_hand(spark):
    from tests.test_cleaning import arrivals

    day = (datetime.date(2016, 3, 1) - datetime.date(1960, 1, 1)).days
    rows = [{"i94port": "A", "i94yr": 2016.0, "i94mon": 2.0, "depdate": float(day + late), "dtaddto": until} for late, until in ((0, "03012016"), (1, "03012016"), (5, "D/S"))]
    got = [tuple(r) for r in analytics.overstays_by_port(arrivals(spark, rows)).collect()]
    assert got == [(2016, 2, "A", 2, 1, 0.5)]
