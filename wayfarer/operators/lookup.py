"""Size-checked broadcasting of lookup tables.

Code lists and dimensions are joined to the arrival fact, whose port key is
heavily skewed (one port can hold a large share of all rows). Broadcasting the
small side keeps the fact from being shuffled on that key at all. A broadcast
is only safe for a side of bounded size, so the side is counted first (reading
at most ``max_rows + 1`` rows); beyond the bound the plain DataFrame is
returned and Spark plans a shuffle join, with adaptive execution left to split
skewed partitions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task. Lookups are narrow (a key and a few
# labels), so this stays well below typical broadcast memory.
MAX_BROADCAST_ROWS = 500_000


# Row counts already measured in this process, keyed by the lookup's plan and
# the exact files it reads. Rewritten data gets new file names, so a key never
# outlives the data it describes.
_measured: dict[tuple[int, tuple[str, ...], int], int] = {}


def bounded_rows(df: DataFrame, max_rows: int) -> int:
    """The rows of ``df``, counted up to ``max_rows + 1``; remembered per plan and input files."""
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _measured:
        _measured[key] = df.limit(max_rows + 1).count()
    return _measured[key]


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` itself."""
    return F.broadcast(df) if bounded_rows(df, max_rows) <= max_rows else df


def broadcast_each_if_bounded(*dfs: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[DataFrame]:
    """``broadcast_if_bounded`` for several independent lookups, their size checks run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(dfs))) as pool:
        return list(pool.map(lambda df: broadcast_if_bounded(df, max_rows), dfs))
