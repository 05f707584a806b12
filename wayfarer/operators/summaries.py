"""Summaries of the arrival fact over several groupings at once: totals by one and two dimensions, and frequent patterns."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.lookup import broadcast_if_bounded

# The dimensions of the summary and the fact columns that make them up.
DIMENSIONS = {"month": ["i94yr", "i94mon"], "port": ["i94port"], "citizenship": ["i94cit"], "visa": ["i94visa"]}

# Columns whose values are the items of a pattern, and the least share of rows that a pattern has.
ITEMS = ["i94cit", "i94port", "airline", "i94visa"]
LEAST_SUPPORT = 0.001


def grouped(columns: list[str], sets: dict[str, list[str]]) -> Column:
    """The name of the grouping that a row of ``groupingSets`` belongs to.

    Its ``grouping_id`` has a bit for each column that is summed over, the first
    column's highest, so a total is told from a group of nulls.
    """
    bits = {name: sum(1 << i for i, c in enumerate(reversed(columns)) if c not in kept) for name, kept in sets.items()}
    return F.create_map(*[F.lit(x) for name, bit in bits.items() for x in (bit, name)])[F.grouping_id().cast("int")]


def arrival_summary(fact: DataFrame) -> DataFrame:
    """Arrivals and different records in total, by each dimension and by each pair of dimensions.

    One row per grouping and combination of values: ``grouped_by``, the columns
    of ``DIMENSIONS`` (null outside the grouping), ``arrivals`` and ``records``,
    the number of different ``cicid``. Nulls in the data are values of their own.

    Nearly all records belong to a single combination of all dimensions, so they
    are counted there and added up; only records found in several combinations
    are counted anew for every grouping.
    """
    columns = [c for cols in DIMENSIONS.values() for c in cols]
    sets = {"all": []}
    for size in (1, 2):
        sets |= {",".join(names): [c for name in names for c in DIMENSIONS[name]] for names in combinations(DIMENSIONS, size)}
    cells = fact.groupBy("cicid", *columns).agg(F.count("*").alias("arrivals"))
    several = cells.groupBy("cicid").agg(F.count("*").alias("_cells")).where("_cells > 1").select(F.col("cicid").alias("_cicid"), F.lit(True).alias("_several"))
    marked = cells.join(broadcast_if_bounded(several), F.col("cicid").eqNullSafe(F.col("_cicid")), "left")
    name = grouped(columns, sets).alias("grouped_by")

    alone = marked.where("_several is null").groupBy(*columns).agg(F.sum("arrivals").alias("arrivals"), F.count("cicid").alias("records"))
    alone = alone.groupingSets(list(sets.values()), *columns).agg(name, F.sum("arrivals").alias("arrivals"), F.sum("records").alias("records"))
    keyed = {name: [*cols, "cicid"] for name, cols in sets.items()}
    again = marked.where("_several").groupingSets(list(keyed.values()), *columns, "cicid").agg(grouped([*columns, "cicid"], keyed).alias("grouped_by"), F.sum("arrivals").alias("arrivals"))
    again = again.groupBy("grouped_by", *columns).agg(F.sum("arrivals").alias("arrivals"), F.count("cicid").alias("records"))
    both = alone.select("grouped_by", *columns, "arrivals", "records").union(again.select("grouped_by", *columns, "arrivals", "records"))
    # The grand total of an empty table is a row of nulls from the grouping sets.
    return both.groupBy("grouped_by", *columns).agg(F.sum("arrivals").cast("bigint").alias("arrivals"), F.sum("records").cast("bigint").alias("records")).where("arrivals > 0")


def traveller_patterns(fact_all: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """Items of different columns that occur together in at least ``least_support`` of all rows.

    One row per pattern of two to four items and item chosen as consequent:
    ``i94cit, i94port, airline, i94visa`` with the pattern's items, ``consequent``,
    ``rows``, ``support``, ``confidence`` and ``lift``.

    A pattern is only as frequent as its rarest item, so rare items are blanked
    before combinations are counted. There are at most ``1 / least_support``
    frequent items a column and as many patterns a grouping, which bounds
    everything that is broadcast.
    """
    cells = fact_all.groupBy(*ITEMS).agg(F.count("*").alias("n"))
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    enough = F.sum("n") >= F.lit(least_support * total)
    frequent = cells
    for item in ITEMS:
        often = cells.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("_often")).agg(enough.alias("_enough")).where("_enough").select("_often")
        frequent = frequent.join(F.broadcast(often), F.col(item) == F.col("_often"), "left").withColumn(item, F.col("_often")).drop("_often")
    frequent = frequent.groupBy(*ITEMS).agg(F.sum("n").alias("n"))
    sets = {",".join(names): list(names) for size in range(1, len(ITEMS) + 1) for names in combinations(ITEMS, size)}
    counted = frequent.groupingSets(list(sets.values()), *ITEMS).agg(grouped(ITEMS, sets).alias("items"), F.sum("n").alias("rows"), enough.alias("enough"))
    # Groups of rows that lack one of the grouping's items are no patterns.
    present = sum((F.col(item).isNotNull().cast("int") for item in ITEMS), F.lit(0))
    counted = counted.where(F.col("enough") & (present == F.size(F.split("items", ",")))).select(*ITEMS, "rows", present.alias("size"))

    chosen = [counted.where((F.col("size") > 1) & F.col(item).isNotNull()).withColumn("consequent", F.lit(item)) for item in ITEMS]
    rules = reduce(DataFrame.union, chosen)
    given = counted.select(*[F.col(item).alias(f"_{item}") for item in ITEMS], F.col("rows").alias("_given"))
    of_rest = [F.when(F.col("consequent") != item, F.col(item)).eqNullSafe(F.col(f"_{item}")) for item in ITEMS]
    rules = rules.join(F.broadcast(given), reduce(Column.__and__, of_rest)).drop(*[f"_{item}" for item in ITEMS])
    single = given.withColumnRenamed("_given", "_alone")
    of_item = [F.when(F.col("consequent") == item, F.col(item)).eqNullSafe(F.col(f"_{item}")) for item in ITEMS]
    rules = rules.join(F.broadcast(single), reduce(Column.__and__, of_item))
    confidence = F.col("rows") / F.col("_given")
    return rules.select(
        *ITEMS, "consequent", F.col("rows").cast("bigint").alias("rows"), (F.col("rows") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(total))).alias("lift"))
