"""Data-quality checks over model and raw tables, reported as rows instead of raised.

Each check yields ``check_name, table_name, column_name, observed, passed``.
Checks on one table are folded into a single aggregation, so a table is
scanned once however many rules it has. A failing check only sets ``passed``
to false; every check runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.relational import count_nulls, count_rows
from wayfarer.schemas import MODEL_KEYS, MODEL_NOT_NULL, MODEL_WIDTHS

def _lookup(key, pairs: dict[str, object]):
    """``pairs[key]`` as a column expression (a literal map lookup)."""
    items = []
    for k, v in pairs.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)[key]


def _report(wide: DataFrame, specs: list[tuple[str, str, str | None, str, str]]) -> DataFrame:
    """Turn one wide aggregate row into report rows, evaluating the aggregate once.

    ``specs`` holds (alias, check_name, column_name, table_name, pass_rule);
    ``pass_rule`` is 'zero' (observed must be 0) or 'positive' (above 0).
    """
    aliases = [s[0] for s in specs]
    long = wide.select([F.col(a).cast("bigint").alias(a) for a in aliases]).unpivot([], aliases, "_alias", "observed")
    key = F.col("_alias")
    observed = F.coalesce(F.col("observed"), F.lit(0).cast("bigint"))
    rule = _lookup(key, {a: r for a, _, _, _, r in specs})
    return long.select(
        _lookup(key, {a: c for a, c, _, _, _ in specs}).alias("check_name"),
        _lookup(key, {a: t for a, _, _, t, _ in specs}).alias("table_name"),
        _lookup(key, {a: col for a, _, col, _, _ in specs}).cast("string").alias("column_name"),
        observed.alias("observed"),
        F.when(rule == "zero", observed == 0).otherwise(observed > 0).alias("passed"),
    )


def check_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count, passing when above 0 (an empty table fails, never errors)."""
    parts = [_report(df.agg(F.count("*").alias("n")), [("n", "not_empty", None, name, "positive")]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_no_nulls(targets: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (table, column): rows where the column is null, passing at 0 (an empty table passes)."""
    parts = [
        _report(df.agg(F.count_if(F.col(column).isNull()).alias("n")), [("n", "no_nulls", column, name, "zero")])
        for name, df, column in targets
    ]
    return reduce(DataFrame.unionByName, parts)


def violations(key: str) -> Column:
    """Over ``rows`` per key value: rows with a null key plus non-null values occurring more than once."""
    return F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)) + F.count_if(F.col(key).isNotNull() & (F.col("rows") > 1))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row holding ``n``, the violations of ``key``."""
    return df.groupBy(key).agg(F.count("*").alias("rows")).agg(violations(key).alias("n"))


def check_primary_key(tables: dict[str, DataFrame], keys: list[tuple[str, str]] = MODEL_KEYS) -> DataFrame:
    """One row per declared key: its violations, passing at 0. Text keys compare exactly."""
    parts = [
        _report(key_violations(tables[table], column), [("n", "primary_key", column, table, "zero")])
        for table, column in keys
        if table in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def check_column_constraints(
    tables: dict[str, DataFrame],
    widths: list[tuple[str, str, int]] = MODEL_WIDTHS,
    not_null: list[tuple[str, str]] = MODEL_NOT_NULL,
) -> DataFrame:
    """One row per width or not-null rule: ``table_name, column_name, rule, observed, passed``.

    All rules of a table are evaluated in one aggregation over it, which is
    then unpivoted into one row per rule.
    """
    parts = []
    for table, df in tables.items():
        aggs, specs = [], {}
        for t, column, width in widths:
            if t == table:
                alias = f"w_{column}"
                aggs.append(F.count_if(F.length(F.col(column)) > width).cast("bigint").alias(alias))
                specs[alias] = (column, f"max_length_{width}")
        for t, column in not_null:
            if t == table:
                alias = f"n_{column}"
                aggs.append(F.count_if(F.col(column).isNull()).cast("bigint").alias(alias))
                specs[alias] = (column, "not_null")
        if not aggs:
            continue
        long = df.agg(*aggs).unpivot([], list(specs), "_alias", "observed")
        key = F.col("_alias")
        parts.append(
            long.select(
                F.lit(table).alias("table_name"),
                _lookup(key, {a: c for a, (c, _) in specs.items()}).alias("column_name"),
                _lookup(key, {a: r for a, (_, r) in specs.items()}).alias("rule"),
                "observed",
                (F.col("observed") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def core_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The four standing checks: airport and immigrations hold rows; airport names and arrival ports are never null.

    Each table is scanned once for both of its checks.
    """
    parts = []
    for table, column in (("airport", "airport_name"), ("immigrations", "i94port")):
        wide = tables[table].agg(F.count("*").alias("rows"), F.count_if(F.col(column).isNull()).alias("nulls"))
        parts.append(_report(wide, [("rows", "not_empty", None, table, "positive"), ("nulls", "no_nulls", column, table, "zero")]))
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every check over the model tables: not-empty, no-nulls and primary keys.

    Tables with several checks are grouped by their key once, and the groups
    give the row and null counts as well.
    """
    parts = []
    keys = dict(MODEL_KEYS)
    for table, column in (("airport", "airport_name"), ("immigrations", "i94port")):
        key = keys.pop(table)
        per_key = tables[table].groupBy(key).agg(F.count("*").alias("rows"), F.count_if(F.col(column).isNull()).alias("nulls"))
        wide = per_key.agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), violations(key).alias("n"))
        parts.append(_report(wide, [
            ("rows", "not_empty", None, table, "positive"), ("nulls", "no_nulls", column, table, "zero"), ("n", "primary_key", key, table, "zero"),
        ]))
    return reduce(DataFrame.unionByName, [*parts, check_primary_key(tables, list(keys.items()))])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for every table, repeated rows included."""
    parts = [count_rows(df).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_counts_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, nulls`` for every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        positional = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
        wide = count_nulls(positional, positional.columns)
        stacked = wide.unpivot([], positional.columns, "_pos", "nulls")
        names = F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.substring("_pos", 2, 10).cast("int") + 1)
        parts.append(stacked.select(F.lit(name).alias("table_name"), names.alias("column_name"), "nulls"))
    return reduce(DataFrame.unionByName, parts)
