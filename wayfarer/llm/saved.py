"""Writing an intermediate result to shared storage and reading it back.

A written table cuts the lineage: what follows reads the files, so a lost
executor never makes Spark redo the work before them, and a result that is
used twice is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfarer.session import new_output_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared scratch root, and read from there."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
