"""Loading delivered arrival files into the fact, each exactly once.

A delivery is the arrivals of one file month. The fact has a partition for each,
and a ledger lists the deliveries that are in it. A run first writes the
partitions of what is new, replacing whatever a stopped run may have left there,
and enters them in the ledger last. What isn't in the ledger counts as not
loaded, so a run can stop anywhere and be started again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import cleaning, model, quality
from wayfarer.operators.lookup import broadcast_if_bounded
from wayfarer.schemas import FACT_COLUMNS
from wayfarer.sources.sinks import write_monthly_partitions

LEDGER = "i94yr int, i94mon int, delivered bigint, loaded bigint, dropped bigint"
MONTH = ["i94yr", "i94mon"]


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The loaded deliveries: ``i94yr, i94mon, delivered, loaded, dropped``."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{target}/ledger")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """The immigrations table with the deliveries of the ledger, columns in their declared order."""
    schema = ", ".join(f"{name} {kind}" for name, kind in FACT_COLUMNS)
    try:
        rows = spark.read.schema(schema).parquet(f"{target}/immigrations")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.join(broadcast_if_bounded(read_ledger(spark, target).select(*MONTH)), MONTH, "left_semi").select([name for name, _ in FACT_COLUMNS])


def of_months(months: list[tuple[int, int]]) -> Column:
    """Rows of the given years and months, as a filter that a scan can apply."""
    return reduce(Column.__or__, [(F.col("i94yr") == year) & (F.col("i94mon") == month) for year, month in months])


def load_new_deliveries(spark: SparkSession, arrivals: DataFrame, ports: DataFrame, target: str) -> DataFrame:
    """Append the deliveries in ``arrivals`` that ``target`` doesn't hold yet, and check the fact.

    ``target`` gets two datasets, ``immigrations`` and ``ledger``. Only rows at
    listed ports are loaded, repeated ones as often as they come; a delivery
    without any still enters the ledger. Without new deliveries nothing is
    written. Returns whether the fact has rows and no null port, as quality
    checks that are reported and never raised.
    """
    delivered = arrivals.groupBy(*[F.col(c).cast("int").alias(c) for c in MONTH]).agg(F.count("*").alias("delivered"))
    known = {(row.i94yr, row.i94mon) for row in read_ledger(spark, target).collect()}  # a row for each file month
    new = {(row.i94yr, row.i94mon): row.delivered for row in delivered.collect() if (row.i94yr, row.i94mon) not in known}
    if new:
        rows = model.fact_immigrations(cleaning.semi_join_valid_ports(arrivals.where(of_months(list(new))), ports))
        write_monthly_partitions(rows, f"{target}/immigrations", replace_all=False)
        stored = spark.read.schema("i94yr int, i94mon int").parquet(f"{target}/immigrations").where(of_months(list(new)))
        loaded = {(row.i94yr, row.i94mon): row["count"] for row in stored.groupBy(*MONTH).count().collect()}
        entries = [(*month, count, loaded.get(month, 0), count - loaded.get(month, 0)) for month, count in sorted(new.items())]
        spark.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(f"{target}/ledger")
    fact = read_fact(spark, target)
    return quality.check_not_empty({"immigrations": fact}).unionByName(quality.check_no_nulls([("immigrations", fact, "i94port")]))
