"""Running totals and ranks within groups of any size.

A window over a whole group puts the group into one task. Here each group is
cut into buckets along its order; a first aggregation sums the buckets, a
window over those sums gives every bucket its starting total, and only the
rows of one bucket are ever sorted together. With about sqrt(rows) buckets a
group, neither window sees more than about sqrt(rows) rows of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_bits(rows: int) -> int:
    """Bits of bucket number for ``rows`` rows: about sqrt(rows) buckets."""
    return min(30, math.ceil(math.log2(max(rows, 1)) / 2))


def hash_bucket(order: Column, bits: int) -> Column:
    """Bucket of a 64-bit hash by its leading ``bits``; buckets follow the order of the hash read as unsigned."""
    return F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0).cast("long")


def with_running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, total: str) -> DataFrame:
    """``df`` with column ``total``: the sum of ``value`` over the rows before this one in its group.

    ``group``, ``bucket`` and ``order`` must not be null, ``bucket`` must rise
    with ``order``, and ``order`` must be total. ``df`` is read twice, so it
    should be a written table.
    """
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_bucket_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_start_group"), F.col(bucket).alias("_start_bucket"),
        F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = local.join(starts, (F.col(group) == F.col("_start_group")) & (F.col(bucket) == F.col("_start_bucket")))
    return joined.withColumn(total, F.col("_start") + F.col("_local")).select(*df.columns, total)
