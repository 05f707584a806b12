"""Writing jobs bound to a lake folder: each writes under a fresh folder in the shared scratch root.

The scratch root is the folder the session names in ``spark.checkpoint.dir``
(a shared file system on a cluster). Each run takes a new sub-folder, so runs
never see each other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import summaries, travellers
from wayfarer.plans import merges, pipeline
from wayfarer.plans.lake import Lake, new_output_dir, readable_rows
from wayfarer.sources import sinks
from wayfarer.sources import delimited


def convert_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Parse the five code lists, write them and the rejected lines, and report line counts."""
    lake = Lake(spark, root)
    return pipeline.convert_code_lists(spark, lake.code_lines, new_output_dir(spark, "convert_code_lists"))


def stage_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine staging datasets and report their row counts."""
    return pipeline.stage_sources(spark, Lake(spark, root), new_output_dir(spark, "stage_sources"))


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stage the sources, then build and write the six model tables, reporting their row counts."""
    out = new_output_dir(spark, "load_star_schema")
    pipeline.stage_sources(spark, Lake(spark, root), f"{out}/staging")
    return pipeline.load_star_schema(spark, f"{out}/staging", f"{out}/model")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The nightly rebuild and its four standing checks."""
    return pipeline.full_refresh(spark, root, new_output_dir(spark, "full_refresh"))


def monthly_partition_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals at listed ports written partitioned by year and file month; partition row counts."""
    return pipeline.monthly_partition_refresh(spark, Lake(spark, root), new_output_dir(spark, "monthly_partition_refresh"))


def upsert_arrival_corrections(spark: SparkSession, root: str) -> DataFrame:
    """All delivered arrival records merged into one row per record id, latest version winning."""
    return merges.upsert_arrivals(spark, Lake(spark, root).arrivals, new_output_dir(spark, "upsert_arrival_corrections"))


def insert_select_append(spark: SparkSession, root: str) -> DataFrame:
    """The fact appended twice into an empty typed immigrations table; rows per month."""
    return pipeline.insert_select_append(spark, Lake(spark, root).fact, new_output_dir(spark, "insert_select_append"))


def register_staging_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stage the sources and register the nine staging tables; rows read through each."""
    staged = new_output_dir(spark, "register_staging_catalog")
    pipeline.stage_sources(spark, Lake(spark, root), staged)
    return pipeline.register_staging_catalog(spark, staged)


def drop_staging_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage, register, then drop the staging tables; their files stay readable."""
    staged = new_output_dir(spark, "drop_staging_tables")
    pipeline.stage_sources(spark, Lake(spark, root), staged)
    pipeline.register_staging_catalog(spark, staged)
    return pipeline.drop_staging_tables(spark, staged)


def quarantine_invalid_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records split into accepted and quarantined sets; rows per rule."""
    return pipeline.quarantine_invalid_arrivals(spark, Lake(spark, root), new_output_dir(spark, "quarantine_invalid_arrivals"))


def write_parquet_create_only(spark: SparkSession, root: str) -> DataFrame:
    """Write staged arrivals to a new folder twice: the first write succeeds, the second is refused.

    Returns ``attempt, succeeded, rows`` read from the folder after each attempt.
    """
    target = new_output_dir(spark, "write_parquet_create_only") + "/immigration"
    staged = Lake(spark, root).staged
    results = []
    for attempt in (1, 2):
        try:
            sinks.write_parquet_create_only(staged, target)
            ok = True
        except Exception as err:
            if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
                raise
            ok = False
        rows = readable_rows(spark, target)
        results.append((attempt, ok, rows))
    return spark.createDataFrame(results, "attempt int, succeeded boolean, rows bigint")


def write_code_list_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the parsed port list as CSV with a header and read it back."""
    target = new_output_dir(spark, "write_code_list_csv") + "/ports_csv"
    ports = Lake(spark, root).ports.select("airport_code", "city", "state_code")
    sinks.write_csv(ports, target)
    return delimited.read_csv_with_header(spark, target).select(F.col("airport_code"), F.col("city"), F.col("state_code"))


def arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and records by month, port, citizenship and visa category, singly and in pairs, written as one table."""
    target = new_output_dir(spark, "arrival_summary") + "/summary"
    sinks.write_parquet_overwrite(summaries.arrival_summary(Lake(spark, root).fact), target)
    return spark.read.parquet(target)


def travellers_over_any_months(spark: SparkSession, root: str) -> DataFrame:
    """Estimated different travellers of each citizenship over every span of months, from a stored summary."""
    lake = Lake(spark, root)
    target = new_output_dir(spark, "travellers_over_any_months") + "/sketches"
    sinks.write_parquet_overwrite(travellers.traveller_sketches(lake.fact_all, lake.admissions), target)
    return travellers.travellers_over_any_months(spark.read.parquet(target))
