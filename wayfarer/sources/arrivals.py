"""Checked reading of arrival records by their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.schemas import ARRIVAL_COLUMNS


class MissingColumnError(ValueError):
    """A declared column is absent from the data."""


def select_declared(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Select ``declared`` (name, type) columns by name, ignoring case and extra columns.

    Raises MissingColumnError instead of filling an absent column with nulls,
    which is what a schema bound by position or a Parquet read with a
    supplied schema would silently do.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [name for name, _ in declared if name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"declared columns missing from the data: {missing}")
    return df.select(
        [F.col(f"`{by_lower[name.lower()]}`").cast(kind).alias(name) for name, kind in declared]
    )


def read_arrivals_checked(spark: SparkSession, path: str) -> DataFrame:
    """Read arrival records at ``path`` as the 28 declared columns with their types."""
    return select_declared(spark.read.parquet(path), ARRIVAL_COLUMNS)
