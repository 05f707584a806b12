"""Delimited text readers: every column is text, nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Read delimited UTF-8 text as string columns.

    With a header the names come from the first line; without one they are
    ``_c0, _c1, ...`` and the first line is data. Outer spaces are kept and an
    empty field reads as null. Fields may be quoted, with quotes inside them
    doubled, and the fields missing from a line that ends early are null.
    ``columns`` gives the names instead; then every line may end early, also the
    first, which otherwise says how many columns there are.
    """
    reader = spark.read
    if columns is not None:
        reader = reader.schema(StructType([StructField(name, StringType()) for name in columns]))
    return (
        reader.option("header", header)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header line, as text columns."""
    return read_delimited(spark, path, ",", header=True)


def read_semicolon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated files with a header line, as text columns."""
    return read_delimited(spark, path, ";", header=True)


def read_headerless_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Comma-separated files whose first line is data, as ``columns`` or, without names, ``_c0, _c1, ...``.

    Without names the first line has to have all columns.
    """
    return read_delimited(spark, path, ",", header=False, columns=columns)
