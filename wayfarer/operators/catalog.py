"""Catalog operations: staging tables over Parquet folders, typed model tables, and appends.

Staging tables are external: they are registered over existing files, and
dropping them leaves the files in place so they can be registered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.arrivals import MissingColumnError


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` when it is absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}{where}")


def register_external_table(spark: SparkSession, namespace: str, name: str, ddl: list[tuple[str, str]], path: str) -> None:
    """Register ``namespace.name`` over the Parquet files at ``path`` with the declared columns.

    Columns bind by name, ignoring case. A declared column missing from the
    files raises MissingColumnError instead of reading as nulls.
    """
    present = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c, _ in ddl if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: declared columns missing from {path}: {missing}")
    cols = ", ".join(f"{quote(c)} {t}" for c, t in ddl)
    spark.sql(f"DROP TABLE IF EXISTS {quote(namespace)}.{quote(name)}")
    spark.sql(f"CREATE TABLE {quote(namespace)}.{quote(name)} ({cols}) USING parquet LOCATION '{path}'")


def drop_table_if_exists(spark: SparkSession, namespace: str, name: str) -> None:
    """Unregister a table if present; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(namespace)}.{quote(name)}")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def create_model_table(spark: SparkSession, namespace: str, name: str, ddl: str) -> None:
    """Create the typed Parquet table ``namespace.name`` if it is absent; the catalog owns its files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(namespace)}.{quote(name)} ({ddl}) USING parquet")


def insert_select(spark: SparkSession, df: DataFrame, table: str, columns: list[str]) -> None:
    """Append ``df``'s ``columns`` into the same-named columns of ``table``; other columns get null."""
    view = f"_insert_{abs(hash((table, tuple(columns))))}"
    df.select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(quote(c) for c in columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def drop_model_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Drop a model table if present, and its rows with it; a table over external files leaves them in place."""
    spark.sql(f"DROP TABLE IF EXISTS {quote(namespace)}.{quote(name)}")


def create_model_tables(spark: SparkSession, namespace: str, root: str, ddl: dict[str, str]) -> None:
    """Create each typed model table of ``ddl`` if it is absent, in a namespace whose files lie under ``root``."""
    create_namespace(spark, namespace, f"{root}/_{namespace}")
    for name, columns in ddl.items():
        create_model_table(spark, namespace, name, columns)
