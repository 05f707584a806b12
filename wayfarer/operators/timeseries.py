"""Daily and monthly series: per-port traffic, moving totals, anomalies, and temperature climate.

Series are built from aggregated counts (one row per port and day, or per
state and month), so windows partitioned by port or state handle a few hundred
rows per key even when one port carries a large share of all arrivals.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_number_to_date
from wayfarer.session import scratch_root


class UnsettledError(RuntimeError):
    """An iteration used up its rounds before its values settled."""


def daily_arrivals_by_port(fact: DataFrame) -> DataFrame:
    """``arrival_date, i94port, arrivals`` from arrival days (not the file month)."""
    day = day_number_to_date(F.col("arrdate").cast("bigint")).alias("arrival_date")
    return fact.groupBy(day, "i94port").agg(F.count("*").alias("arrivals"))


def rolling_7day_port_arrivals(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each (port, day) with arrivals over the ``days`` calendar days ending that day (gaps count 0)."""
    w = Window.partitionBy("i94port").orderBy(F.unix_date("arrival_date")).rangeBetween(-(days - 1), 0)
    return daily.select("i94port", "arrival_date", "arrivals", F.sum("arrivals").over(w).cast("bigint").alias("arrivals_7d"))


def arrival_volume_anomalies(daily: DataFrame, year: int = 2016, sigmas: float = 3.0) -> DataFrame:
    """Days of ``year`` on which a port's arrivals exceed its mean + ``sigmas`` standard deviations.

    Mean and population deviation are over every day of the year, days without
    arrivals counting 0. They come from sums over the days that have arrivals
    (a window over each port's at most 366 daily rows), so no zero rows are
    generated and the daily counts are computed once.
    """
    first, last = datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    n_days = (last - first).days + 1
    in_year = daily.where(F.col("arrival_date").between(F.lit(first), F.lit(last)))
    port = Window.partitionBy("i94port")
    s = F.sum("arrivals").over(port)
    ss = F.sum(F.col("arrivals").cast("double") ** 2).over(port)
    stats = in_year.select(
        "i94port", "arrival_date", "arrivals",
        (s / n_days).alias("mean"),
        F.sqrt(F.greatest(ss / n_days - (s / n_days) ** 2, F.lit(0.0))).alias("stddev"),
    )
    return stats.where(F.col("arrivals") > F.col("mean") + sigmas * F.col("stddev"))


def origin_month_over_month(fact: DataFrame, year: int = 2016) -> DataFrame:
    """Monthly arrivals per citizenship country with the previous month's count and the change."""
    months = fact.where(F.col("i94cit").isNotNull() & (F.col("i94yr") == year) & F.col("i94mon").between(1, 12))
    counts = months.groupBy("i94cit", "i94mon").agg(F.count("*").alias("arrivals"))
    prev = F.sum("arrivals").over(Window.partitionBy("i94cit").orderBy("i94mon").rangeBetween(-1, -1))
    previous = F.when(F.col("i94mon") == 1, F.lit(None)).otherwise(F.coalesce(prev, F.lit(0))).cast("bigint")
    with_prev = counts.withColumn("previous", previous)
    return with_prev.select("i94cit", F.col("i94mon").cast("int"), "arrivals", "previous", (F.col("arrivals") - F.col("previous")).alias("change"))


def _reading():
    return F.col("AverageTemperature").try_cast("double")


def temperature_monthly_climatology(us_readings: DataFrame) -> DataFrame:
    """Mean temperature per state and calendar month over all years."""
    month = F.substring("dt", 6, 2).try_cast("int").alias("month")
    return us_readings.groupBy("State", month).agg(F.avg(_reading()).alias("average_temperature"), F.count(_reading()).alias("readings"))


def temperature_trend_by_state(us_readings: DataFrame) -> DataFrame:
    """Least-squares warming trend of annual mean temperature, in degrees per decade."""
    readings = us_readings.where(_reading().isNotNull())
    annual = readings.groupBy("State", F.substring("dt", 1, 4).try_cast("int").alias("year")).agg(F.avg(_reading()).alias("t"))
    annual = annual.where(F.col("year").isNotNull())
    return annual.groupBy("State").agg(
        F.count("*").alias("years"), (F.regr_slope("t", F.col("year").cast("double")) * 10).alias("trend_per_decade")
    )


def forecast_monthly_port_arrivals(fact: DataFrame) -> DataFrame:
    """Next month's arrivals per port from its monthly history.

    Per port, a least-squares line through (month, arrivals) is extended one
    month past the last month in the data, and shown beside the last observed
    count and a three-month moving average. From a port's first month on,
    months without arrivals count as 0. A port first seen in the last month is
    expected to repeat it.
    """
    monthly = fact.groupBy("i94port", "i94yr", "i94mon").agg(F.count("*").cast("double").alias("arrivals"))
    monthly = monthly.withColumn("t", F.col("i94yr") * 12 + F.col("i94mon") - 1)
    # Windows over one row per port and month.
    monthly = monthly.withColumns({"last_t": F.max("t").over(Window.partitionBy()), "u": F.col("t") - F.min("t").over(Window.partitionBy("i94port"))})
    stats = monthly.groupBy("i94port", "last_t").agg(
        F.count("*").alias("months_observed"),
        (F.col("last_t") - F.min("t") + 1).cast("double").alias("n"),
        F.sum("arrivals").alias("sum_y"),
        F.sum(F.col("arrivals") * F.col("u")).alias("sum_uy"),
        F.coalesce(F.sum(F.when(F.col("t") == F.col("last_t"), F.col("arrivals"))), F.lit(0.0)).alias("last_arrivals"),
        (F.coalesce(F.sum(F.when(F.col("t") > F.col("last_t") - 3, F.col("arrivals"))), F.lit(0.0)) / 3.0).alias("moving_avg_3"),
    )
    # Least squares over u = 0 .. n - 1: the mean of u is (n - 1) / 2, its squared deviations sum up to n (n^2 - 1) / 12.
    n, middle = F.col("n"), (F.col("n") - 1) / 2
    slope = F.when(n > 1, (F.col("sum_uy") - middle * F.col("sum_y")) * 12 / (n * (n * n - 1))).otherwise(0.0)
    fitted = F.col("sum_y") / n + slope * (n - middle)
    return stats.select(
        "i94port",
        F.floor((F.col("last_t") + 1) / 12).cast("int").alias("forecast_year"),
        ((F.col("last_t") + 1) % 12 + 1).cast("int").alias("forecast_month"),
        "months_observed",
        F.col("last_arrivals").cast("bigint").alias("last_arrivals"),
        "moving_avg_3",
        F.greatest(fitted, F.lit(0.0)).alias("forecast_arrivals"),
    )


def monthly_state_series(us_readings: DataFrame) -> DataFrame:
    """One row per state and month from its first to its last reading: ``State, m, t, observed``.

    ``m`` counts months since year 0; missing months and null readings have a
    null ``observed``. Repeated readings of a month are averaged.
    """
    month = (F.substring("dt", 1, 4).try_cast("int") * 12 + F.substring("dt", 6, 2).try_cast("int") - 1).alias("m")
    readings = us_readings.groupBy("State", month).agg(F.avg(_reading()).alias("observed")).where(F.col("m").isNotNull())
    spans = readings.groupBy("State").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    grid = spans.select("State", F.explode(F.sequence("lo", "hi")).alias("m"))
    return grid.join(readings, ["State", "m"], "left")


def iterative_state_temperature_imputation(
    spark: SparkSession, us_readings: DataFrame, tolerance: float = 0.01, max_rounds: int = 100, checkpoint_every: int = 5
) -> DataFrame:
    """Fill missing monthly state temperatures by repeated neighbour smoothing until values settle.

    Work is done on anomalies: each month's reading minus the state's mean for
    that calendar month (its climatology), so the filled values keep the
    seasonal cycle. A missing anomaly starts at the straight line between the
    nearest readings before and after it (the nearest one at either end of a
    series); each round then replaces every missing anomaly by the mean of its
    previous and next month, readings staying fixed, until no value moves more
    than ``tolerance`` degrees. The straight line is where that smoothing
    settles, so few rounds are needed. Every state is one window partition of
    a few hundred to a few thousand months. Lineage is cut with a reliable
    checkpoint every few rounds, so a lost executor recomputes at most a few
    rounds. Raises UnsettledError if values still move after ``max_rounds``.
    Returns ``State, dt, average_temperature, imputed, rounds``.
    """
    scratch_root(spark)
    series = monthly_state_series(us_readings).withColumn("cal", F.col("m") % 12)
    clim = series.groupBy("State", "cal").agg(F.avg("observed").alias("clim"))
    overall = series.groupBy("State").agg(F.avg("observed").alias("overall"))
    base = series.join(clim, ["State", "cal"], "left").join(overall, "State", "left").select(
        "State", "m", "observed", F.coalesce("clim", "overall").alias("normal")
    )
    anomaly = F.col("observed") - F.col("normal")
    seen = F.when(F.col("observed").isNotNull(), F.struct(F.col("m").alias("at"), anomaly.alias("a")))
    order = Window.partitionBy("State").orderBy("m")
    before = F.last(seen, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(seen, ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    framed = base.select("State", "m", "observed", "normal", before.alias("b"), after.alias("n"))
    span = F.col("n.at") - F.col("b.at")
    line = F.when(span > 0, F.col("b.a") + (F.col("n.a") - F.col("b.a")) * (F.col("m") - F.col("b.at")) / span)
    start = F.coalesce(anomaly, line, F.col("b.a"), F.col("n.a"), F.lit(0.0))
    cur = framed.select("State", "m", "observed", "normal", start.alias("a")).repartition("State").checkpoint()
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        prev_a, next_a = F.lag("a").over(order), F.lead("a").over(order)
        neighbours = F.coalesce((prev_a + next_a) / 2, prev_a, next_a, F.col("a"))
        new = F.when(F.col("observed").isNull(), neighbours).otherwise(F.col("a"))
        step = cur.select("State", "m", "observed", "normal", new.alias("a"), F.abs(new - F.col("a")).alias("moved"))
        step = step.checkpoint() if rounds % checkpoint_every == 0 else step.cache()
        moved = step.agg(F.max("moved")).first()[0]
        cur.unpersist()
        cur = step
        if moved is None or moved <= tolerance:
            break
    else:
        cur.unpersist()
        raise UnsettledError(f"temperatures still move by {moved} degrees after {max_rounds} rounds")
    dt = F.format_string("%04d-%02d-01", (F.col("m") / 12).cast("int"), F.col("m") % 12 + 1)
    return cur.select(
        "State", dt.alias("dt"), (F.col("normal") + F.col("a")).alias("average_temperature"),
        F.col("observed").isNull().alias("imputed"), F.lit(rounds).alias("rounds"),
    )
