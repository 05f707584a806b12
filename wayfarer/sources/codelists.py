"""Reading code-list text files as one row per line.

Each file is one code list, named after the file (``ports.txt`` is list
``ports``). Code lists are fixed-size lookup files (hundreds of lines), so
each file is read whole by one task and split into numbered lines there; many
files are read in parallel. CR LF, LF and lone CR all end a line, and a final
line break does not start an extra empty line, so a blank last line needs a
break of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def read_code_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``list_name, line_no`` (1-based) and ``value`` (the line without its break)."""
    files = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)\z", "")
    lines = files.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("list_name"),
        F.posexplode(F.split(body, LINE_BREAK, -1)).alias("pos", "value"),
    )
    return lines.select("list_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")
