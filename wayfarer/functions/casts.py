"""Casts from text and from the raw numeric layout to declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import whole_number_text
from wayfarer.functions.text import strip_blanks


def strict_number(c: Column, kind: str, name: str) -> Column:
    """Text to ``kind``, allowing outer spaces; null stays null and other text fails the job."""
    value = strip_blanks(c).try_cast(kind)
    return F.when(c.isNull(), F.lit(None).cast(kind)).when(
        value.isNull(), F.raise_error(F.concat(F.lit(f"not a number in {name}: "), c)).cast(kind)
    ).otherwise(value)


def cast_strings(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast the named text columns to numbers; strict casts fail on text that is not a number, lenient ones give null."""
    def cast(name: str, kind: str) -> Column:
        return strict_number(F.col(name), kind, name) if strict else strip_blanks(F.col(name)).try_cast(kind)

    return df.select([cast(c, types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def cast_to_schema(df: DataFrame, schema: list[tuple[str, str]], sources: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns with its types, as an insert into a typed table would cast them.

    Doubles going to integer types truncate toward zero; doubles going to text
    become whole-number text ('20545', not '20545.0'). ``sources`` maps a target
    column to a differently named source column; a target with no source
    column becomes a typed null.
    """
    sources = sources or {}
    present = set(df.columns)
    out = []
    for name, kind in schema:
        src = sources.get(name, name)
        if src not in present:
            out.append(F.lit(None).cast(kind).alias(name))
        elif kind == "string" and dict(df.dtypes)[src] == "double":
            out.append(whole_number_text(F.col(src)).alias(name))
        else:
            out.append(F.col(src).cast(kind).alias(name))
    return df.select(out)
