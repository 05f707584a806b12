"""Cleaning filters and record-level fixes for arrivals, temperatures and demographics.

Joins against code lists broadcast the (size-checked) list, so the arrival
records are never shuffled on their skewed port key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_number_to_date, mmddyyyy, whole_number_text, yyyymmdd
from wayfarer.functions.names import sanitize_names
from wayfarer.functions.casts import strict_number
from wayfarer.operators.lookup import broadcast_if_bounded
from wayfarer.operators.relational import drop_missing_codes, filter_equals, filter_is_null, preview
from wayfarer.schemas import ARRIVAL_NAMES

HOME_COUNTRY = "United States"
UNKNOWN_STATE = "99"
UNREPORTED_MODE = 9


def listed_port_codes(ports: DataFrame) -> DataFrame:
    """Distinct non-null ``airport_code`` values of parsed port lines."""
    return ports.select("airport_code").where(F.col("airport_code").isNotNull()).distinct()


def semi_join_valid_ports(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals whose ``i94port`` is a listed port code (exact text).

    A left semi join: a code listed twice never duplicates a record, a null
    port never matches, and repeated source rows stay.
    """
    codes = broadcast_if_bounded(listed_port_codes(ports))
    return arrivals.join(codes, arrivals["i94port"] == codes["airport_code"], "left_semi")


def unlisted_port_arrivals(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """``i94port, arrivals`` for non-null ports absent from the port list.

    Counts are aggregated per port first (partial aggregation before the
    shuffle), so only one row per port code reaches the anti join.
    """
    per_port = arrivals.where(F.col("i94port").isNotNull()).groupBy("i94port").agg(F.count("*").alias("arrivals"))
    codes = broadcast_if_bounded(listed_port_codes(ports))
    return per_port.join(codes, per_port["i94port"] == codes["airport_code"], "left_anti")


def drop_missing_port_codes(arrivals: DataFrame) -> DataFrame:
    """``cicid, i94mon, i94port`` of records with a port code (empty or unlisted codes kept)."""
    return drop_missing_codes(arrivals, ["i94port"]).select("cicid", "i94mon", "i94port")


def arrivals_missing_port(arrivals: DataFrame) -> DataFrame:
    """``cicid, i94mon, arrdate`` of records with a null port (an empty string is not null)."""
    return filter_is_null(arrivals, "i94port").select("cicid", "i94mon", "arrdate")


def us_temperature_readings(temperatures: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Readings whose ``Country`` equals ``country`` exactly (case and padding matter)."""
    return filter_equals(temperatures, "Country", country)


def bucket_unknown_states(rows: DataFrame, states: DataFrame) -> DataFrame:
    """``cicid, i94addr, state_id``: the listed state code, or '99' for unknown and null codes."""
    listed = broadcast_if_bounded(states.select(F.col("state_id").alias("listed_id")).where(F.col("listed_id").isNotNull()).distinct())
    joined = rows.join(listed, rows["i94addr"] == listed["listed_id"], "left")
    return joined.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        "i94addr",
        F.coalesce(F.col("listed_id"), F.lit(UNKNOWN_STATE)).alias("state_id"),
    )


def filled_mode(c: Column) -> Column:
    """Integer transport mode with a missing value read as 9, not reported."""
    return F.coalesce(c.cast("int"), F.lit(UNREPORTED_MODE))


def fill_unreported_mode(rows: DataFrame) -> DataFrame:
    """``cicid, i94mode`` with a missing mode replaced by 9; other values unchanged."""
    return rows.select(F.col("cicid").cast("bigint").alias("cicid"), filled_mode(F.col("i94mode")).alias("i94mode"))


def typed_demographics(demographics: DataFrame) -> DataFrame:
    """City demographics with numeric measures as int and double."""
    ints = ["male_population", "female_population", "total_population", "number_of_veterans", "foreign_born", "count"]
    doubles = ["median_age", "average_household_size"]
    typed = {c: strict_number(F.col(c), "int", c) for c in ints}
    typed.update({c: strict_number(F.col(c), "double", c) for c in doubles})
    return demographics.select(
        "city",
        F.col("state_name").alias("state"),
        "state_code",
        "race",
        typed["median_age"].alias("median_age"),
        typed["male_population"].alias("male_population"),
        typed["female_population"].alias("female_population"),
        typed["total_population"].alias("total_population"),
        typed["number_of_veterans"].alias("number_of_veterans"),
        typed["foreign_born"].alias("foreign_born"),
        typed["average_household_size"].alias("average_household_size"),
        typed["count"].alias("count"),
    )


def decode_arrival_dates(rows: DataFrame) -> DataFrame:
    """Coded dates as whole-number text and as real dates; unreadable dates are null."""
    return rows.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        whole_number_text(F.col("arrdate")).alias("arrdate_text"),
        day_number_to_date(F.col("arrdate")).alias("arrival_date"),
        whole_number_text(F.col("depdate")).alias("depdate_text"),
        day_number_to_date(F.col("depdate")).alias("departure_date"),
        yyyymmdd(F.col("dtadfile")).alias("added_date"),
        mmddyyyy(F.col("dtaddto")).alias("admitted_until"),
    )


LATE_FILING_DAYS = 30


def late_arrival_records(arrivals: DataFrame, late_days: int = LATE_FILING_DAYS) -> DataFrame:
    """Records filed more than ``late_days`` after arrival, or sitting in another month's file."""
    dated = arrivals.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        F.col("i94yr").cast("int").alias("i94yr"),
        F.col("i94mon").cast("int").alias("i94mon"),
        day_number_to_date(F.col("arrdate")).alias("arrival_date"),
        yyyymmdd(F.col("dtadfile")).alias("added_date"),
    ).withColumn("lag_days", F.datediff("added_date", "arrival_date"))
    flagged = dated.select(
        "cicid",
        "i94mon",
        "arrival_date",
        "added_date",
        "lag_days",
        F.coalesce(F.col("lag_days") > late_days, F.lit(False)).alias("late"),
        F.coalesce(
            (F.month("arrival_date") != F.col("i94mon")) | (F.year("arrival_date") != F.col("i94yr")), F.lit(False)
        ).alias("misfiled"),
    )
    return flagged.where(F.col("late") | F.col("misfiled"))


def row_fingerprint(cols: list[str]) -> Column:
    """A 96-bit fingerprint of the given columns (64-bit xxHash and 32-bit Murmur3) that tells a null apart from any value.

    Fingerprints stand in for whole rows when counting distinct versions of
    one record id; two different versions of the same id would have to
    collide on both hashes (odds about 2^-96 per pair) to be counted once.
    """
    parts = [*[F.col(c).isNull() for c in cols], *[F.col(c) for c in cols]]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def repeated_arrival_records(arrivals: DataFrame) -> DataFrame:
    """Record ids delivered more than once: ``rows``, ``distinct_rows`` and ``copies_only``.

    Each row is reduced to its id and a fingerprint of all 28 columns, so only
    a few bytes per row are shuffled. Rows are first counted per (id,
    fingerprint), which spreads even an id with very many versions over tasks
    and collapses exact copies map-side; then the versions of each id are
    summed, again with map-side partial aggregation. No group is ever gathered
    into one task.
    """
    keyed = arrivals.select(F.col("cicid").cast("bigint").alias("cicid"), row_fingerprint(ARRIVAL_NAMES).alias("fp"))
    versions = keyed.groupBy("cicid", "fp").agg(F.count("*").alias("n"))
    per_id = versions.groupBy("cicid").agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
    return per_id.where(F.col("rows") > 1).select(
        "cicid", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"), (F.col("distinct_rows") == 1).alias("copies_only")
    )


def preview_rows(arrivals: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records ordered by ``cicid, dtadfile, depdate`` (nulls first): a top-n, not a full sort."""
    return preview(arrivals, n, ["cicid", "dtadfile", "depdate"]).select("cicid", "dtadfile", "depdate", "i94mon", "i94port", "arrdate")


# Quarantine rules for raw arrival records.
MAX_AGE = 120


def quarantine_reasons(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Each record with ``reasons``: the names of the rules it fails (empty when accepted)."""
    codes = broadcast_if_bounded(listed_port_codes(ports).withColumnRenamed("airport_code", "_listed"))
    checked = arrivals.join(codes, arrivals["i94port"] == codes["_listed"], "left")
    rules = [
        ("missing_port", F.col("i94port").isNull()),
        ("unlisted_port", F.col("i94port").isNotNull() & F.col("_listed").isNull()),
        ("departure_before_arrival", F.coalesce(F.col("depdate") < F.col("arrdate"), F.lit(False))),
        ("bad_age", F.coalesce((F.col("i94bir") < 0) | (F.col("i94bir") > MAX_AGE), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return checked.select(*[F.col(c) for c in arrivals.columns], reasons.alias("reasons"))


QUARANTINE_RULES = ["missing_port", "unlisted_port", "departure_before_arrival", "bad_age"]


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """``rule, rows_failed`` per rule, plus rule 'accepted' with the accepted rows, in one pass."""
    aggs = [F.count_if(F.array_contains("reasons", r)).alias(r) for r in QUARANTINE_RULES]
    aggs.append(F.count_if(F.size("reasons") == 0).alias("accepted"))
    wide = checked.agg(*aggs)
    names = QUARANTINE_RULES + ["accepted"]
    return wide.unpivot([], names, "rule", "rows_failed").select("rule", F.col("rows_failed").cast("bigint"))


def sanitize_column_mapping(df: DataFrame) -> DataFrame:
    """``position, original_name, sanitized_name`` for each column of ``df``; raises when two names collide."""
    names = df.columns
    clean = sanitize_names(names)
    rows = [(i + 1, o, c) for i, (o, c) in enumerate(zip(names, clean))]
    return df.sparkSession.createDataFrame(rows, "position int, original_name string, sanitized_name string")
