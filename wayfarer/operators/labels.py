"""Parsing the five code lists (``code = 'label'`` lines) into label tables.

Each line splits at its first ``=``; both sides lose every apostrophe and then
their outer spaces and tabs. Lines without ``=`` are not parsed; blank lines
are skipped and other malformed lines are reported, without stopping the
parsing of later lines. All of this is column expressions over a DataFrame of
lines, so it runs inside whole-stage code generation with no Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.labels import code_status
from wayfarer.functions.text import (
    concat_fields,
    field,
    field_count,
    has_visible_char,
    is_blank,
    replace_chars,
    split_at_first,
    split_fields,
    strip_blanks,
    unquote_commas_strip,
    unquote_strip,
)

# Keys that mark the header line of the countries and ports lists.
HEADER_KEYS = {"countries": "country_code", "ports": "airport_code"}


def _pairs(lines: DataFrame, list_names: list[str]) -> DataFrame:
    """Lines of the given lists that hold '=', with their key and raw label."""
    key, label = split_at_first(F.col("value"), "=")
    return lines.where(F.col("list_name").isin(list_names) & F.col("value").contains("=")).select(
        "list_name", F.col("line_no").cast("int").alias("line_no"), unquote_strip(key).alias("code"), label.alias("raw_label")
    )


def parse_country_labels(lines: DataFrame) -> DataFrame:
    """``line_no, country_code, country_name`` from the countries list; commas become spaces."""
    pairs = _pairs(lines, ["countries"]).where(F.col("code") != HEADER_KEYS["countries"])
    return pairs.select("line_no", F.col("code").alias("country_code"), unquote_commas_strip(F.col("raw_label")).alias("country_name"))


def parse_state_labels(lines: DataFrame) -> DataFrame:
    """``line_no, state_id, state_name`` from the states list, which has no header line."""
    pairs = _pairs(lines, ["states"])
    return pairs.select("line_no", F.col("code").alias("state_id"), unquote_commas_strip(F.col("raw_label")).alias("state_name"))


def port_label(lines: DataFrame) -> DataFrame:
    """``line_no, airport_code, label`` of the ports list: the whole unquoted, stripped label."""
    pairs = _pairs(lines, ["ports"]).where(F.col("code") != HEADER_KEYS["ports"])
    return pairs.select("line_no", F.col("code").alias("airport_code"), unquote_strip(F.col("raw_label")).alias("label"))


def parse_port_labels(lines: DataFrame) -> DataFrame:
    """``line_no, airport_code, city, state_code`` from the ports list.

    The city is the label before its first comma (the whole label without a
    comma). The state is the text after the comma with all spaces and tabs
    removed when there is exactly one comma, so ``AR (BPS)`` gives
    ``AR(BPS)``; with no comma or several commas it is null.
    """
    labelled = port_label(lines)
    parts = split_fields(F.col("label"), ",")
    return labelled.select(
        "line_no",
        "airport_code",
        strip_blanks(field(parts, 0)).alias("city"),
        F.when(field_count(parts) == 2, replace_chars(field(parts, 1), {" ": "", "\t": ""})).alias("state_code"),
    )


def parse_enum_labels(lines: DataFrame, list_names: tuple[str, ...] = ("modes", "visas")) -> DataFrame:
    """``list_name, line_no, code, label`` for short enumeration lists (by default modes and visas).

    Labels may be unquoted, and a closing ``;`` is dropped before a second strip.
    """
    pairs = _pairs(lines, list(list_names))
    label = strip_blanks(F.regexp_replace(unquote_strip(F.col("raw_label")), ";$", ""))
    return pairs.select("list_name", "line_no", "code", label.alias("label"))


def reject_malformed_labels(lines: DataFrame) -> DataFrame:
    """Non-blank lines with no '=' separator, unchanged, with their list and line number."""
    return lines.where(has_visible_char(F.col("value")) & ~F.col("value").contains("=")).select(
        "list_name", F.col("line_no").cast("int").alias("line_no"), "value"
    )


def classify_codes(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, code, status`` for every parsed country and port line."""
    countries = parse_country_labels(lines).select(
        F.lit("countries").alias("list_name"), "line_no", F.col("country_code").alias("code"), code_status(F.col("country_name")).alias("status")
    )
    ports = port_label(lines).select(
        F.lit("ports").alias("list_name"), "line_no", F.col("airport_code").alias("code"), code_status(F.col("label")).alias("status")
    )
    return countries.unionByName(ports)


def line_kinds(lines: DataFrame) -> DataFrame:
    """Each line tagged ``blank``, ``rejected``, ``header`` or ``parsed``."""
    key, _ = split_at_first(F.col("value"), "=")
    header = unquote_strip(key).isin(list(HEADER_KEYS.values()))
    kind = (
        F.when(is_blank(F.col("value")), "blank")
        .when(~F.col("value").contains("="), "rejected")
        .when(header, "header")
        .otherwise("parsed")
    )
    return lines.select("list_name", F.col("line_no").cast("int").alias("line_no"), "value", kind.alias("kind"))


def line_kind_counts(lines: DataFrame, list_names: list[str]) -> DataFrame:
    """Per list: ``parsed, rejected, blank, header`` line counts, adding up to its lines."""
    kinds = line_kinds(lines).where(F.col("list_name").isin(list_names))
    counts = kinds.groupBy("list_name").agg(
        *[F.count_if(F.col("kind") == k).cast("bigint").alias(k) for k in ("parsed", "rejected", "blank", "header")]
    )
    every = lines.sparkSession.createDataFrame([(n,) for n in list_names], "list_name string")
    return every.join(counts, "list_name", "left").select(
        "list_name", *[F.coalesce(F.col(k), F.lit(0).cast("bigint")).alias(k) for k in ("parsed", "rejected", "blank", "header")]
    )


def delimited_records(lists: dict[str, tuple[DataFrame, list[str]]], sep: str = ",") -> DataFrame:
    """``list_name, line_no, record``: the named fields of every parsed line, joined by ``sep``."""
    parts = [df.select(F.lit(name).alias("list_name"), "line_no", concat_fields([F.col(c) for c in fields], sep).alias("record")) for name, (df, fields) in lists.items()]
    return reduce(DataFrame.unionByName, parts)
