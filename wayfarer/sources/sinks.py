"""Writers for staging datasets and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_create_only(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder; raise, leaving it unchanged, when ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as delimited UTF-8 text, each file with a header line unless ``header`` is false.

    Nulls become empty fields, fields holding the separator or a quote are
    quoted with quotes inside them doubled, and outer spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_monthly_partitions(df: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write arrivals partitioned by integer ``i94yr`` and ``i94mon``.

    With ``replace_all`` the whole folder is replaced. Otherwise only the
    partitions present in ``df`` are replaced (dynamic partition overwrite) and
    every other partition is left untouched, so a month can be reloaded alone
    and a reload after a stop leaves neither duplicate nor partial rows.

    Rows are first brought together by month, so the number of files follows
    the size of the data; large months are split over several tasks.
    """
    mode = "static" if replace_all else "dynamic"
    (
        df.hint("rebalance", "i94yr", "i94mon").write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("i94yr", "i94mon")
        .parquet(path)
    )


def empty_month(df: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one month's partition under ``path`` with an empty one that has the columns of ``df``."""
    df.drop("i94yr", "i94mon").limit(0).write.mode("overwrite").parquet(f"{path}/i94yr={year}/i94mon={month}")
