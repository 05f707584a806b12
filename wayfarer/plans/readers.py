"""Jobs over files in the delivered formats: the demographics header, and a Parquet folder that is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import cleaning
from wayfarer.sources import delimited, sinks


def sanitize_column_names(spark: SparkSession, path: str) -> DataFrame:
    """The header names of the semicolon-separated demographics files at ``path`` and their safe forms."""
    return cleaning.sanitize_column_mapping(delimited.read_semicolon_csv(spark, path))


def replace_with_home_readings(spark: SparkSession, temperatures: DataFrame, folder: str) -> DataFrame:
    """Replace the content of ``folder`` with the home-country readings of ``temperatures``; read it back."""
    sinks.write_parquet_overwrite(cleaning.us_temperature_readings(temperatures), folder)
    return spark.read.parquet(folder)
