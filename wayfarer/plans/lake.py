"""A lake folder and the shared derivations every job starts from.

``Lake`` reads the raw tables lazily and derives the parsed code lists, the
staged arrivals (records at listed ports) and the immigrations fact once per
job. Everything stays a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from wayfarer.operators import cleaning, labels, model
from wayfarer.session import new_output_dir, scratch_root
from wayfarer.sources.tables import read_table

__all__ = ["Lake", "local_path", "new_output_dir", "readable_rows", "scratch_root"]


def local_path(path: str) -> str:
    """``path`` without a ``file:`` scheme, for the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path


def readable_rows(spark: SparkSession, path: str) -> int:
    """Rows of the Parquet dataset at ``path``; 0 when nothing readable is there."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


class Lake:
    """Raw tables under ``root`` and the parsed, staged and modelled views built from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.table("arrivals")

    @cached_property
    def code_lines(self) -> DataFrame:
        return self.table("code_lines")

    @cached_property
    def temperatures(self) -> DataFrame:
        return self.table("land_temperatures")

    @cached_property
    def demographics(self) -> DataFrame:
        return self.table("city_demographics")

    @cached_property
    def airports(self) -> DataFrame:
        return self.table("airport_codes")

    @cached_property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @cached_property
    def ports(self) -> DataFrame:
        return labels.parse_port_labels(self.code_lines)

    @cached_property
    def countries(self) -> DataFrame:
        return labels.parse_country_labels(self.code_lines)

    @cached_property
    def states(self) -> DataFrame:
        return labels.parse_state_labels(self.code_lines)

    @cached_property
    def enums(self) -> DataFrame:
        return labels.parse_enum_labels(self.code_lines)

    @cached_property
    def mode_labels(self) -> DataFrame:
        """``line_no, code int, transportation_mode`` of the modes list."""
        modes = self.enums.where(F.col("list_name") == "modes")
        return modes.select("line_no", F.col("code").try_cast("int").alias("code"), F.col("label").alias("transportation_mode"))

    @cached_property
    def visa_labels(self) -> DataFrame:
        """``line_no, code, visa_type`` of the visas list."""
        visas = self.enums.where(F.col("list_name") == "visas")
        return visas.select("line_no", "code", F.col("label").alias("visa_type"))

    @cached_property
    def staged(self) -> DataFrame:
        """Arrival records at listed ports, all 28 columns."""
        return cleaning.semi_join_valid_ports(self.arrivals, self.ports)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_immigrations(self.staged)

    @cached_property
    def fact_all(self) -> DataFrame:
        return model.fact_immigrations(self.staged, all_columns=True)

    @cached_property
    def airport_dim(self) -> DataFrame:
        return model.dim_airport(self.ports, self.airports)
