"""Travellers behind the arrival records: their visits, returns, and how many came over any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_number_to_date, yyyymmdd

# Size of a stored sketch: 2 to this power of registers, for an error of about 0.8 %.
SKETCH_BITS = 14


def identified(admissions: DataFrame) -> DataFrame:
    """``_adnum, traveller_id`` of admissions whose traveller is known, each once."""
    return admissions.where("adnum is not null and traveller_id is not null").select(F.col("adnum").cast("bigint").alias("_adnum"), "traveller_id").distinct()


def traveller_visits(arrivals: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each identified traveller's visits in order, with the days away since the last one.

    Returns ``traveller_id, visit_no, arrival_date, departure_date, days_away``.
    All records of a traveller with the same day of arrival are one visit; its
    departure is that of the record filed last, then a known one, then the latest.

    Records are reduced to one row per admission number and day before they meet
    the register, and to one per visit before they are numbered.
    """
    filed = F.struct(F.coalesce(yyyymmdd(F.col("dtadfile")), F.lit("0001-01-01").cast("date")).alias("filed"), F.col("depdate").alias("depdate"))
    records = arrivals.where("adnum is not null").groupBy(F.col("adnum").cast("bigint").alias("adnum"), F.col("arrdate").cast("int").alias("arrdate")).agg(F.max(filed).alias("last"))
    known = records.join(identified(admissions), F.col("adnum") == F.col("_adnum"))
    visits = known.groupBy("traveller_id", "arrdate").agg(F.max("last").alias("last")).select(
        "traveller_id", day_number_to_date(F.col("arrdate")).alias("arrival_date"), day_number_to_date(F.col("last.depdate")).alias("departure_date"))
    in_order = Window.partitionBy("traveller_id").orderBy("arrival_date")
    return visits.select(
        "traveller_id", F.row_number().over(in_order).alias("visit_no"), "arrival_date", "departure_date",
        F.datediff("arrival_date", F.lag("departure_date").over(in_order)).alias("days_away"))


def visitor_return_cohorts(visits: DataFrame) -> DataFrame:
    """How many first-time visitors of each month came in the months after: ``cohort, months_later, travellers, share``."""
    months = visits.select("traveller_id", F.trunc("arrival_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("traveller_id"))
    later = months.select(first.alias("cohort"), F.months_between("month", first).cast("int").alias("months_later"))
    counts = later.groupBy("cohort", "months_later").agg(F.count("*").alias("travellers"))
    whole = F.max(F.when(F.col("months_later") == 0, F.col("travellers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "travellers", (F.col("travellers") / whole).alias("share"))


def traveller_sketches(fact_all: DataFrame, admissions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``i94cit, month, travellers``: a sketch of the different travellers of each citizenship and file month.

    Every month of the fact also has a row without citizenship and sketch, so
    that the summary alone tells which months there are. Sketches of about
    ``2 ** bits`` bytes at most can be merged without counting anyone twice.
    """
    month = (F.col("i94yr") * 100 + F.col("i94mon")).alias("month")
    rows = fact_all.where("admnum is not null").select("i94cit", month, "admnum").distinct()
    known = rows.join(identified(admissions), F.col("admnum") == F.col("_adnum"))
    sketches = known.groupBy("i94cit", "month").agg(F.hll_sketch_agg("traveller_id", F.lit(bits)).alias("travellers"))
    return sketches.unionByName(fact_all.select(month).distinct(), allowMissingColumns=True)


def travellers_over_any_months(sketches: DataFrame) -> DataFrame:
    """Estimated different travellers of each citizenship over every span of months, from stored sketches alone.

    Returns ``i94cit, first_month, last_month, est_travellers`` for spans in
    which someone came. For each first month the sketches are merged month by
    month; a span that ends in a month without travellers has the estimate of
    the latest month that has some.
    """
    months = sketches.where("travellers is null").select(F.col("month").alias("first_month")).distinct()
    known = sketches.where("travellers is not null")
    pairs = known.join(F.broadcast(months), F.col("first_month") <= F.col("month"))  # a row for each month of the fact
    growing = Window.partitionBy("i94cit", "first_month").orderBy("month")
    so_far = growing.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = pairs.select(
        "i94cit", "first_month", "month", F.lead("month").over(growing).alias("_next"), F.hll_sketch_estimate(F.hll_union_agg("travellers").over(so_far)).cast("double").alias("est_travellers"))
    ends = months.withColumnRenamed("first_month", "last_month")
    within = (F.col("last_month") >= F.col("month")) & (F.col("_next").isNull() | (F.col("last_month") < F.col("_next")))
    return merged.join(F.broadcast(ends), within).select("i94cit", "first_month", "last_month", "est_travellers")
