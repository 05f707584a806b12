"""Learned and iterative jobs checked by held-out accuracy and by brute-force properties.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import learning, timeseries
from wayfarer.plans import jobs


def test_visa_category_beats_the_majority_share_on_held_out_rows(spark, lake_root):
    scored = jobs.predict_visa_category(spark, lake_root).cache()
    n = scored.count()
    assert n > 0 and scored.where(F.col("cicid") % 5 != 0).count() == 0
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} <= {1, 2, 3}
    accuracy = scored.agg(F.avg((F.col("i94visa") == F.col("predicted")).cast("double"))).first()[0]
    majority = scored.groupBy("i94visa").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.02


def test_stay_model_beats_predicting_the_mean(spark, lake_root):
    scored = jobs.predict_stay_length(spark, lake_root)
    row = scored.agg(
        F.sqrt(F.avg((F.col("stay") - F.col("predicted_stay")) ** 2)).alias("rmse"), F.stddev_pop("stay").alias("sd")
    ).first()
    assert row.rmse < row.sd


def test_each_country_sits_in_its_nearest_cluster(spark):
    rng = random.Random(4)
    rows = []
    for cit in range(100, 160):
        b, p, s = rng.randint(0, 50), rng.randint(0, 50), rng.randint(0, 50) + 1
        rows.append((cit, f"C{cit}", b, p, s))
    crosstab = spark.createDataFrame(rows, "i94cit int, country_name string, business bigint, pleasure bigint, student bigint")
    out = learning.cluster_origins_by_visa_mix(crosstab, k=3).collect()
    centres = {}
    for r in out:
        centres.setdefault(r.cluster, []).append((r.business_share, r.pleasure_share, r.student_share))
    means = {c: tuple(sum(x[i] for x in pts) / len(pts) for i in range(3)) for c, pts in centres.items()}
    for r in out:
        point = (r.business_share, r.pleasure_share, r.student_share)
        dist = {c: math.dist(point, m) for c, m in means.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-6
        assert abs(r.distance - dist[r.cluster]) < 1e-6


def test_forecast_extends_the_least_squares_line(spark):
    counts = {1: 10, 2: 14, 3: 15, 4: 21}
    rows = [(2016, m, "P") for m, n in counts.items() for _ in range(n)] + [(2016, 4, "Q")]
    fact = spark.createDataFrame(rows, "i94yr int, i94mon int, i94port string")
    got = {r.i94port: r for r in timeseries.forecast_monthly_port_arrivals(fact).collect()}
    xs, ys = list(counts), list(counts.values())
    mx, my = sum(xs) / 4, sum(ys) / 4
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert abs(got["P"].forecast_arrivals - (my + slope * (5 - mx))) < 1e-9
    assert (got["P"].forecast_year, got["P"].forecast_month, got["P"].last_arrivals) == (2016, 5, 21)
    assert abs(got["P"].moving_avg_3 - (14 + 15 + 21) / 3) < 1e-9
    assert got["Q"].forecast_arrivals == 1.0


def test_imputation_keeps_readings_and_fills_gaps_along_seasonal_anomalies(spark):
    readings = [
        ("2000-01-01", "0.0"), ("2000-02-01", "2.0"), ("2000-03-01", "4.0"), ("2000-04-01", "6.0"),
        ("2001-01-01", "1.0"), ("2001-02-01", None), ("2001-04-01", "8.0"),
    ]
    temps = spark.createDataFrame(
        [(dt, t, None, "S", "United States") for dt, t in readings],
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, State string, Country string",
    )
    out = {r.dt: r for r in timeseries.iterative_state_temperature_imputation(spark, temps, tolerance=1e-9).collect()}
    assert len(out) == 16
    assert out["2001-01-01"].average_temperature == 1.0 and not out["2001-01-01"].imputed
    assert out["2001-04-01"].average_temperature == 8.0
    # Climatology: Jan 0.5, Feb 2, Mar 4, Apr 7; anomalies 0.5 (Jan 2001) and 1.0 (Apr 2001) bound the gap.
    assert out["2001-02-01"].imputed and abs(out["2001-02-01"].average_temperature - (2 + 0.5 + 0.5 / 3)) < 1e-9
    assert out["2001-03-01"].imputed and abs(out["2001-03-01"].average_temperature - (4 + 0.5 + 1.0 / 3)) < 1e-9


def test_forecast_counts_months_without_arrivals(spark):
    rows = [(m, "A") for m, n in ((1, 10), (2, 20)) for _ in range(n)] + [(12, "B")]
    fact = spark.createDataFrame(rows, "i94mon int, i94port string").withColumn("i94yr", F.lit(2016))
    got = {r.i94port: r for r in timeseries.forecast_monthly_port_arrivals(fact).collect()}
    assert got["A"].forecast_arrivals < 5 and got["B"].forecast_arrivals == 1
    assert (got["A"].forecast_year, got["A"].forecast_month) == (2017, 1)


def test_imputation_that_does_not_settle_raises(spark):
    temps = [("S", f"{1900 + m // 12}-{m % 12 + 1:02d}-01", str(m % 7) if m % 5 else None) for m in range(60)]
    frame = spark.createDataFrame(temps, "State string, dt string, AverageTemperature string")
    with pytest.raises(timeseries.UnsettledError):
        timeseries.iterative_state_temperature_imputation(spark, frame, tolerance=-1.0, max_rounds=2)


def test_bins_follow_the_number_of_levels(spark):
    rows = spark.range(1501).select(F.col("id").cast("string").alias("port_cat"), F.lit(1.0).alias("age"))
    features, bins = learning.encoder(rows, ["port"], ["age"])
    assert bins > 1501 and features.transform(rows).count() == 1501


def test_training_rows_follow_their_number_and_put_few_levels_in_order(spark, monkeypatch):
    rows = spark.range(400).coalesce(1).select(
        (F.col("id") % 3).cast("string").alias("gender_cat"), (F.col("id") % 40).cast("string").alias("port_cat"), F.lit(1.0).alias("age"), (F.col("id") % 2).cast("double").alias("label"))
    features, _ = learning.encoder(rows, ["gender", "port"], ["age"])
    tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(learning, "TASK_ROWS", 400 // tasks + 0.5)
    ready = learning.training_rows(rows, features, "label")
    nominal = ready.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [a["num_vals"] for a in nominal] == [learning.LEAST_LEVELS, 41]
    assert ready.count() == 400 and ready.rdd.getNumPartitions() >= tasks
    assert {tuple(r.features.toArray()) for r in ready.collect()} == {tuple(r.features.toArray()) for r in features.transform(rows).collect()}


def test_stay_model_trains_on_rows_dealt_by_their_number(spark, monkeypatch):
    fact = spark.range(200).coalesce(1).select(
        F.col("id").alias("cicid"), F.lit(2).alias("i94visa"), F.lit("B2").alias("visatype"), (F.col("id") % 90).alias("i94bir"),
        *[F.lit("1").alias(c) for c in learning.CATEGORICAL], F.lit(20000).alias("arrdate"), (20000 + F.col("id") % 90).alias("depdate"))
    dealt, ready = [], learning.training_rows
    monkeypatch.setattr(learning, "TASK_ROWS", 20)
    monkeypatch.setattr(learning, "training_rows", lambda *args: dealt.append(ready(*args)) or dealt[-1])
    assert learning.predict_stay_length(fact).count() == 40
    assert dealt[0].count() == 160 and dealt[0].rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
