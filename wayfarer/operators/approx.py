"""Approximate aggregates and sampling over the arrival fact.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style quantile
summaries for percentiles) are built per task and merged, so memory per group
stays small however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.analytics import stay_days
from wayfarer.operators.cleaning import semi_join_valid_ports
from wayfarer.operators.model import fact_immigrations

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_travellers_by_port(fact_all: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``i94port, est_distinct``: estimated distinct admission numbers per port."""
    return fact_all.groupBy("i94port").agg(F.approx_count_distinct("admnum", rsd).cast("double").alias("est_distinct"))


def approx_age_quantiles_by_origin(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``i94cit, p25, p50, p75`` of non-negative ages per citizenship country."""
    ages = fact.where(F.col("i94bir").isNotNull() & (F.col("i94bir") >= 0))
    q = F.percentile_approx(F.col("i94bir").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return ages.groupBy("i94cit").agg(q.alias("q")).select("i94cit", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def approx_stay_quantiles_by_visa(fact_all: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``visatype, p50, p90, p99`` of stay length in days per visa class."""
    q = F.percentile_approx(F.col("stay").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return stay_days(fact_all).groupBy("visatype").agg(q.alias("q")).select(
        "visatype", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_heavy_hitter_ports(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports taking at least ``share`` of all arrivals, with their counts, in one pass over the fact.

    Port codes form a bounded domain, so map-side partial counts per port are
    already a small summary; the counts are exact, which meets any error bound.
    The per-port table is cached and the total is summed from it, so the fact
    is read once.
    """
    per_port = fact.groupBy("i94port").agg(F.count("*").alias("n")).cache()
    total = per_port.agg(F.sum("n")).first()[0] or 0
    return per_port.where(F.col("n") >= F.lit(total * share)).select("i94port", F.col("n").cast("double").alias("est_arrivals"))


def stratified_arrival_sample(arrivals: DataFrame, ports: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Each fact row kept independently with probability ``fraction``, so every file month is sampled at that rate.

    ``arrivals`` is read straight from files. A row is drawn by a hash of the
    seed, its file's name and its place there, so the same seed over the same
    files gives the same sample however Spark splits them, and copies of a row
    are drawn separately. Rows are drawn before ports are looked up.
    """
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(steps)) < int(fraction * steps)
    return fact_immigrations(semi_join_valid_ports(arrivals.where(drawn), ports)).select("cicid", "i94mon", "i94port")
