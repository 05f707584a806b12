"""General relational building blocks used by the jobs: filters, renames, counts and SQL over named frames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive; nulls never match)."""
    return df.where(F.col(column) == F.lit(value))


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def drop_missing_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of ``columns`` is null."""
    return df.dropna(how="any", subset=columns)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the keys of ``mapping`` (in order), each renamed to its value."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` (ascending, nulls first) a stable top-n without a full sort."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding ``rows``, the row count of ``df``."""
    return df.agg(F.count("*").cast("bigint").alias("rows"))


def count_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with, per column, the rows where it is null; all columns in one pass."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in columns])


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run the query ``sql`` with each keyword frame visible in it under its name.

    A name hides the caller's own view or table of that name within the query
    only: frames are bound as common table expressions over views with names of
    their own, which are dropped once the query is analysed. The returned
    DataFrame keeps its plan, so it stays valid.
    """
    if not frames:
        return spark.sql(sql)
    views = {name: f"_frame_{uuid.uuid4().hex}" for name in frames}
    for name, df in frames.items():
        df.createOrReplaceTempView(views[name])
    try:
        bound = ", ".join(f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items())
        result = spark.sql(f"WITH {bound} SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
        result.schema
        return result
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
