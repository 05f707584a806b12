"""Jobs that write: staging, code-list conversion, model loads, refreshes and partitions.

Every job writes to folders it is given and replaces its earlier output, so a
rerun after a stop part-way gives the same result as an uninterrupted run.
Row counts are gathered while writing (``DataFrame.observe``) instead of by a
second pass over the data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.names import sanitize_names
from wayfarer.operators import catalog, cleaning, labels, model, quality
from wayfarer.plans.lake import Lake
from wayfarer.schemas import ARRIVAL_COLUMNS, CODE_LISTS, FACT_LOADED, MODEL_DDL, MODEL_TABLES
from wayfarer.sources.sinks import empty_month, write_monthly_partitions, write_parquet_overwrite

STAGING_DATASETS = ["temperatures", "immigration", "demographics", "airport_codes", "ports", "countries", "states", "modes", "visas"]


# Model tables written partitioned, so readers of one month prune the rest.
PARTITIONED_TABLES = {"immigrations": ["i94yr", "i94mon"]}


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the rows written, counted during the write."""
    obs = Observation(f"rows_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if name in PARTITIONED_TABLES:
        # Brought together by partition, so that the number of files follows the size of the data.
        together = observed.hint("rebalance", *PARTITIONED_TABLES[name])
        together.write.mode("overwrite").partitionBy(*PARTITIONED_TABLES[name]).parquet(path)
    else:
        write_parquet_overwrite(observed, path)
    return int(obs.get["rows"])


def write_all(frames: dict[str, DataFrame], target: str, workers: int = 8) -> dict[str, int]:
    """Write each frame to ``target/<name>`` as concurrent Spark jobs; return the rows written per name.

    The writes are independent, so submitting them together lets the
    scheduler run their tasks side by side instead of leaving cores idle
    between small jobs.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(frames)))) as pool:
        futures = {name: pool.submit(write_counted, df, f"{target}/{name}", name) for name, df in frames.items()}
        return {name: fut.result() for name, fut in futures.items()}


def counts_frame(spark: SparkSession, key: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{key} string, rows bigint")


def sanitized_demographics(demographics: DataFrame) -> DataFrame:
    """Demographics with storage-safe column names (raises when two names collide)."""
    return demographics.toDF(*sanitize_names(demographics.columns))


def parsed_code_lists(lines: DataFrame) -> dict[str, DataFrame]:
    enums = labels.parse_enum_labels(lines)
    return {
        "countries": labels.parse_country_labels(lines),
        "ports": labels.parse_port_labels(lines),
        "states": labels.parse_state_labels(lines),
        "modes": enums.where(F.col("list_name") == "modes"),
        "visas": enums.where(F.col("list_name") == "visas"),
    }


def convert_code_lists(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse the five code lists, write each label table and the rejected lines, and report line counts.

    Writes ``target/<list>`` for each list and ``target/rejected``; returns per
    list the parsed, rejected, blank and header line counts.
    """
    outputs = dict(parsed_code_lists(lines))
    outputs["rejected"] = labels.reject_malformed_labels(lines)
    write_all(outputs, target)
    return labels.line_kind_counts(lines, CODE_LISTS)


def stage_sources(spark: SparkSession, lake: Lake, target: str) -> DataFrame:
    """Write the nine staging datasets under ``target`` and return ``dataset, rows``.

    Temperatures are cut to the home country, arrivals to listed ports,
    demographics get safe column names, airports are copied, and the five code
    lists are parsed.
    """
    lists = parsed_code_lists(lake.code_lines)
    frames = {
        "temperatures": cleaning.us_temperature_readings(lake.temperatures),
        "immigration": cleaning.semi_join_valid_ports(lake.arrivals, lists["ports"]),
        "demographics": sanitized_demographics(lake.demographics),
        "airport_codes": lake.airports,
        **lists,
    }
    counts = write_all({name: frames[name] for name in STAGING_DATASETS}, target)
    return counts_frame(spark, "dataset", counts)


def build_model_tables(spark: SparkSession, staged_root: str) -> dict[str, DataFrame]:
    """The six model tables built from staged datasets."""
    def staged(name: str) -> DataFrame:
        return spark.read.parquet(f"{staged_root}/{name}")

    enums = staged("modes").unionByName(staged("visas"))
    return {
        "immigrations": model.fact_immigrations(staged("immigration")),
        "airport": model.dim_airport(staged("ports"), staged("airport_codes")),
        "transportation_mode": model.dim_transportation_mode(enums),
        "country": model.dim_country(staged("countries")),
        "state": model.dim_state(staged("demographics"), staged("temperatures")),
        "visa_status": model.dim_visa_status(enums),
    }


def load_star_schema(spark: SparkSession, staged_root: str, target: str, namespace: str = "model") -> DataFrame:
    """Build the six model tables from staged data and write each as a named table, replacing it.

    Tables live under ``target/<table>`` and are registered as
    ``namespace.<table>``. Returns ``table_name, rows``.
    """
    catalog.create_namespace(spark, namespace, f"{target}/_{namespace}")
    counts = write_all(build_model_tables(spark, staged_root), target)
    for name in counts:
        table = f"{catalog.quote(namespace)}.{catalog.quote(name)}"
        catalog.drop_table_if_exists(spark, namespace, name)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{target}/{name}'")
        if name in PARTITIONED_TABLES:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return counts_frame(spark, "table_name", counts)


def read_model_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The six model tables written under ``target``, columns in their declared order."""
    tables = {}
    for name in MODEL_TABLES:
        df = spark.read.parquet(f"{target}/{name}")
        declared = [c.split()[0] for c in MODEL_DDL[name].split(", ")]
        tables[name] = df.select(*declared)
    return tables


def full_refresh(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Nightly rebuild from raw tables: parse code lists, stage sources, reload the model, check it.

    Each step replaces its earlier output under ``target`` (``codes``,
    ``staging``, ``model``), so rerunning after a stop gives the same tables.
    Code-list conversion and staging are independent and run side by side.
    Returns the four standing checks; a failed check is reported, not raised.
    """
    lake = Lake(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        converted = pool.submit(convert_code_lists, spark, lake.code_lines, f"{target}/codes")
        staged = pool.submit(stage_sources, spark, lake, f"{target}/staging")
        converted.result()
        staged.result()
    load_star_schema(spark, f"{target}/staging", f"{target}/model")
    return quality.core_checks(read_model_tables(spark, f"{target}/model"))


def months_stored(spark: SparkSession, target: str, month: int) -> set[int]:
    """Years for which ``target`` holds rows of ``month``; none if nothing has been written there."""
    try:
        stored = spark.read.parquet(target)
    except AnalysisException:
        return set()
    return {row[0] for row in stored.where(F.col("i94mon") == month).select("i94yr").distinct().collect()}


def monthly_partition_refresh(spark: SparkSession, lake: Lake, target: str, month: int | None = None) -> DataFrame:
    """Stage arrivals at listed ports into ``target`` partitioned by integer year and file month.

    Without ``month`` every partition is rewritten; with it only that month's
    partition is replaced (dynamic overwrite) and the others stay untouched; a
    month that has lost all its rows is emptied.
    Returns the folder read back as ``i94yr, i94mon, rows``.
    """
    staged = lake.staged.withColumn("i94yr", F.col("i94yr").cast("int")).withColumn("i94mon", F.col("i94mon").cast("int"))
    if month is not None:
        staged = staged.where(F.col("i94mon") == month)
    stored = set() if month is None else months_stored(spark, target, month)
    write_monthly_partitions(staged, target, replace_all=month is None)
    if stored:
        for year in stored - {row[0] for row in staged.select("i94yr").distinct().collect()}:  # a row for each year
            empty_month(staged, target, year, month)
    back = spark.read.parquet(target)
    return back.groupBy("i94yr", "i94mon").agg(F.count("*").alias("rows"))


# --- appending into a typed table --------------------------------------------------------------

def insert_select_append(spark: SparkSession, fact: DataFrame, target: str, namespace: str = "model_append", times: int = 2) -> DataFrame:
    """Create an empty typed immigrations table and append the fact's loaded columns ``times`` times.

    Columns outside the insert list stay null. Returns ``i94mon, rows,
    null_visatype`` read back from the table.
    """
    catalog.create_namespace(spark, namespace, f"{target}/_{namespace}")
    catalog.drop_model_table(spark, namespace, "immigrations")
    catalog.create_model_tables(spark, namespace, target, {"immigrations": MODEL_DDL["immigrations"]})
    for _ in range(times):
        catalog.insert_select(spark, fact, f"{namespace}.immigrations", FACT_LOADED)
    table = spark.table(f"{namespace}.immigrations")
    return table.groupBy("i94mon").agg(F.count("*").alias("rows"), F.count_if(F.col("visatype").isNull()).cast("bigint").alias("null_visatype"))


# --- staging catalog -------------------------------------------------------------------------------

def text(names: list[str]) -> list[tuple[str, str]]:
    return [(n, "string") for n in names]


def staging_ddl(staged_root: str, spark: SparkSession) -> dict[str, list[tuple[str, str]]]:
    """Declared columns of the nine staging tables: arrival numbers double, everything else text."""
    demo_cols = spark.read.parquet(f"{staged_root}/demographics").columns
    return {
        "temperatures": text(["dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country"]),
        "immigration": list(ARRIVAL_COLUMNS),
        "demographics": text(demo_cols),
        "airport_codes": text(["id", "type", "name", "elevation", "continent", "iso_country", "iso_region", "municipality", "gps_code", "iata_code", "local_code", "coordinates"]),
        "ports": text(["airport_code", "city", "state_code"]),
        "countries": text(["country_code", "country_name"]),
        "states": text(["state_id", "state_name"]),
        "modes": text(["code", "label"]),
        "visas": text(["code", "label"]),
    }


def register_staging_catalog(spark: SparkSession, staged_root: str, namespace: str = "staging") -> DataFrame:
    """Create ``namespace`` if absent and register ``staging_<dataset>`` over each staged folder.

    Returns ``table_name, rows`` read through each table.
    """
    catalog.create_namespace(spark, namespace, f"{staged_root}/_{namespace}")
    ddl = staging_ddl(staged_root, spark)
    counts = {}
    for name in STAGING_DATASETS:
        table = f"staging_{name}"
        catalog.register_external_table(spark, namespace, table, ddl[name], f"{staged_root}/{name}")
        counts[table] = spark.table(f"{namespace}.{table}").count()
    return counts_frame(spark, "table_name", counts)


def drop_staging_tables(spark: SparkSession, staged_root: str, namespace: str = "staging") -> DataFrame:
    """Drop each ``staging_<dataset>`` table if it exists, keeping its files.

    Returns ``table_name, registered`` (false after the drop) and the rows
    still readable from the dataset's folder.
    """
    rows = []
    for name in STAGING_DATASETS:
        table = f"staging_{name}"
        catalog.drop_table_if_exists(spark, namespace, table)
        rows.append((table, catalog.table_exists(spark, namespace, table), spark.read.parquet(f"{staged_root}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, registered boolean, rows bigint")


def quarantine_invalid_arrivals(spark: SparkSession, lake: Lake, target: str) -> DataFrame:
    """Split arrival records into ``target/accepted`` and ``target/quarantined`` (with reasons).

    Checking is a narrow pass over the records (one broadcast lookup of the
    port list), so each output recomputes it rather than materializing an
    extra copy. Returns ``rule, rows_failed`` plus 'accepted', counted from the
    written outputs.
    """
    checked = cleaning.quarantine_reasons(lake.arrivals, lake.ports)
    write_all({"accepted": checked.where(F.size("reasons") == 0).drop("reasons"), "quarantined": checked.where(F.size("reasons") > 0)}, target)
    accepted = spark.read.parquet(f"{target}/accepted").withColumn("reasons", F.array().cast("array<string>"))
    return cleaning.quarantine_summary(accepted.unionByName(spark.read.parquet(f"{target}/quarantined")))
