"""Analytical questions over the arrival fact: who comes, from where, to which city, on which visa.

Every report aggregates the fact first (partial aggregation before the
shuffle, so a skewed port or country collapses to one row per task) and only
then joins the small aggregate to code lists or applies windows. Windows are
therefore evaluated over grouped rows, never over raw arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_number_to_date, mmddyyyy, yyyymmdd
from wayfarer.operators.cleaning import filled_mode
from wayfarer.operators.lookup import broadcast_each_if_bounded, broadcast_if_bounded

VISA_CATEGORIES = {1: "business", 2: "pleasure", 3: "student"}


def first_by_line(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key`` taking ``cols`` from its first line (smallest ``line_no``)."""
    picked = F.min(F.struct("line_no", *cols)).alias("_first")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def country_names(countries: DataFrame) -> DataFrame:
    """``country_code, country_name``; a code listed twice takes its first line's name."""
    return first_by_line(countries, "country_code", ["country_name"])


def monthly_arrivals_by_port(fact: DataFrame) -> DataFrame:
    """``i94yr, i94mon, i94port, arrivals`` counting fact rows per file month and port."""
    return fact.groupBy("i94yr", "i94mon", "i94port").agg(F.count("*").alias("arrivals"))


def most_visited_city(fact: DataFrame, ports: DataFrame, k: int = 1) -> DataFrame:
    """The top-``k`` port cities by arrivals in each month, ties kept.

    Arrivals are counted per month and port first; the small result is joined
    to the distinct (code, city, state) port entries and summed per city, so a
    code listed under two cities counts for both.
    """
    per_port = monthly_arrivals_by_port(fact)
    cities = broadcast_if_bounded(ports.select("airport_code", "city", "state_code").distinct())
    per_city = (
        per_port.join(cities, per_port["i94port"] == cities["airport_code"], "inner")
        .groupBy("i94yr", "i94mon", "city", "state_code")
        .agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    )
    ranked = per_city.withColumn("_rank", F.rank().over(Window.partitionBy("i94yr", "i94mon").orderBy(F.desc("arrivals"))))
    return ranked.where(F.col("_rank") <= k).drop("_rank")


def top_ports_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """Ports ranked by arrivals within each month (rank = 1 + ports strictly ahead), rank <= ``k``."""
    per_port = monthly_arrivals_by_port(fact)
    ranked = per_port.withColumn("rank", F.rank().over(Window.partitionBy("i94yr", "i94mon").orderBy(F.desc("arrivals"))))
    return ranked.where(F.col("rank") <= k).select("i94yr", "i94mon", "i94port", "arrivals", F.col("rank").cast("int"))


def arrivals_by_destination_state(fact: DataFrame, states: DataFrame) -> DataFrame:
    """``state_id, state_name, arrivals`` with unknown and missing states bucketed as '99'."""
    per_addr = fact.groupBy("i94addr").agg(F.count("*").alias("n"))
    names = broadcast_if_bounded(first_by_line(states, "state_id", ["state_name"]))
    mapped = per_addr.join(names, per_addr["i94addr"] == names["state_id"], "left").select(
        F.coalesce(F.col("state_id"), F.lit("99")).alias("state_id"), "n"
    )
    totals = mapped.groupBy("state_id").agg(F.sum("n").cast("bigint").alias("arrivals"))
    return totals.join(names, "state_id", "left").select("state_id", "state_name", "arrivals")


def arrivals_by_mode_month(fact: DataFrame, modes: DataFrame) -> DataFrame:
    """``i94mon, mode, transportation_mode, arrivals`` with a missing mode counted as 9."""
    counts = fact.groupBy("i94mon", filled_mode(F.col("i94mode")).alias("mode")).agg(F.count("*").alias("arrivals"))
    labels = broadcast_if_bounded(first_by_line(modes, "code", ["transportation_mode"]))
    return counts.join(labels, counts["mode"] == labels["code"], "left").select("i94mon", "mode", "transportation_mode", "arrivals")


def arrivals_by_origin(fact: DataFrame, countries: DataFrame, origin: str = "i94cit") -> DataFrame:
    """Arrivals per origin code (null included) with the country's name; unlisted codes get null."""
    counts = fact.groupBy(origin).agg(F.count("*").alias("arrivals"))
    names = broadcast_if_bounded(country_names(countries))
    joined = counts.join(names, counts[origin].cast("string") == names["country_code"], "left")
    return joined.select(origin, "country_name", "arrivals")


def origin_visa_crosstab(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals per citizenship country split into business, pleasure and student columns."""
    counts = fact.where(F.col("i94cit").isNotNull()).groupBy("i94cit").agg(
        *[F.count_if(F.col("i94visa") == code).cast("bigint").alias(name) for code, name in VISA_CATEGORIES.items()]
    )
    names = broadcast_if_bounded(country_names(countries))
    joined = counts.join(names, counts["i94cit"].cast("string") == names["country_code"], "left")
    return joined.select("i94cit", "country_name", *VISA_CATEGORIES.values())


def origin_visa_cells(fact: DataFrame) -> DataFrame:
    """Cell counts ``i94cit, i94visa, arrivals`` of rows with both values present."""
    return (
        fact.where(F.col("i94cit").isNotNull() & F.col("i94visa").isNotNull())
        .groupBy("i94cit", "i94visa")
        .agg(F.count("*").alias("arrivals"))
    )


def origin_visa_share(fact: DataFrame) -> DataFrame:
    """Each visa category's share of its citizenship country's arrivals."""
    cells = origin_visa_cells(fact)
    total = F.sum("arrivals").over(Window.partitionBy("i94cit"))
    return cells.select("i94cit", "i94visa", "arrivals", (F.col("arrivals") / total).alias("share"))


def origin_visa_association(fact: DataFrame, origin: str = "i94cit") -> DataFrame:
    """Cramer's V between origin and visa category, with the pair, origin and category counts.

    ``V = sqrt(max(0, sum(n_ij^2 / (r_i * c_j)) - 1) / (min(r, c) - 1))``, null
    when either side has a single level. The fact is scanned once; margins
    are windows over the cell table, which has one row per (origin,
    category).
    """
    cells = (
        fact.where(F.col(origin).isNotNull() & F.col("i94visa").isNotNull())
        .groupBy(origin, "i94visa")
        .agg(F.count("*").alias("n"))
    )
    return association_of_counts(cells, origin)


def association_of_counts(cells: DataFrame, origin: str = "i94cit") -> DataFrame:
    """Cramer's V from the counts ``n`` of each origin and visa category, as ``origin_visa_association`` returns it."""
    framed = cells.select(
        origin, "i94visa", "n",
        F.sum("n").over(Window.partitionBy(origin)).alias("row_total"),
        F.sum("n").over(Window.partitionBy("i94visa")).alias("col_total"),
    )
    summary = framed.agg(
        F.sum(F.col("n") / F.col("row_total") * F.col("n") / F.col("col_total")).alias("ratio"),
        F.sum("n").cast("bigint").alias("pairs"),
        F.count_distinct(origin).cast("bigint").alias("origins"),
        F.count_distinct("i94visa").cast("bigint").alias("categories"),
    )
    chi = F.greatest(F.col("ratio") - 1, F.lit(0.0))
    levels = F.least("origins", "categories") - 1
    v = F.when(levels >= 1, F.least(F.sqrt(chi / levels), F.lit(1.0)))
    return summary.select(v.alias("cramers_v"), F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"), "origins", "categories")


def citizenship_residence_pairs(fact: DataFrame) -> DataFrame:
    """``i94cit, i94res, arrivals`` for travellers residing outside their country of citizenship."""
    differ = F.col("i94cit").isNotNull() & F.col("i94res").isNotNull() & (F.col("i94cit") != F.col("i94res"))
    return fact.where(differ).groupBy("i94cit", "i94res").agg(F.count("*").alias("arrivals"))


def age_band(age: Column) -> Column:
    """Age band from years: '0-17', '18-34', '35-54', '55-74', '75+', or 'unknown'."""
    return (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age <= 17, "0-17")
        .when(age <= 34, "18-34")
        .when(age <= 54, "35-54")
        .when(age <= 74, "55-74")
        .otherwise("75+")
    )


def age_profile_by_origin(fact: DataFrame) -> DataFrame:
    """Arrivals per citizenship country and age band."""
    return fact.groupBy("i94cit", age_band(F.col("i94bir")).alias("age_band")).agg(F.count("*").alias("arrivals"))


def gender_mix_by_visa(fact_all: DataFrame) -> DataFrame:
    """Arrivals per visa category and recorded gender (null shown as 'unknown')."""
    gender = F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender")
    return fact_all.groupBy("i94visa", gender).agg(F.count("*").alias("arrivals"))


def airline_arrivals_by_port(fact_all: DataFrame) -> DataFrame:
    """Air arrivals (mode 1) per port and airline, for records naming an airline."""
    air = fact_all.where((F.col("i94mode") == 1) & F.col("airline").isNotNull())
    return air.groupBy("i94port", "airline").agg(F.count("*").alias("arrivals"))


def visa_class_mix_by_port(fact_all: DataFrame) -> DataFrame:
    """Arrivals per port and visa class (null its own class) with the share of the port's arrivals."""
    cells = fact_all.groupBy("i94port", "visatype").agg(F.count("*").alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy("i94port"))
    return cells.select("i94port", "visatype", "arrivals", (F.col("arrivals") / total).alias("share"))


def stay_days(fact: DataFrame) -> DataFrame:
    """Fact rows with ``stay`` = departure day minus arrival day, kept when both exist and stay >= 0."""
    stay = F.col("depdate").cast("bigint") - F.col("arrdate").cast("bigint")
    return fact.withColumn("stay", stay).where(F.col("stay").isNotNull() & (F.col("stay") >= 0))


def stay_length_by_visa(fact_all: DataFrame) -> DataFrame:
    """Per visa class: stays, mean, exact median (smallest s with half the stays at most s) and max.

    The exact median comes from a histogram: stays are whole days, so counts per
    (class, stay) are small and a running total over them finds the median
    without sorting any class's raw rows in one task.
    """
    hist = stay_days(fact_all).groupBy("visatype", "stay").agg(F.count("*").alias("n"))
    w = Window.partitionBy("visatype").orderBy("stay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hist.withColumn("below", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy("visatype")))
    return running.groupBy("visatype").agg(
        F.sum("n").cast("bigint").alias("stays"),
        (F.sum(F.col("n") * F.col("stay")) / F.sum("n")).alias("mean_stay"),
        F.min(F.when(F.col("below") * 2 >= F.col("total"), F.col("stay"))).cast("int").alias("median_stay"),
        F.max("stay").cast("int").alias("max_stay"),
    )


def overstays(staged: DataFrame, *keys: str | Column) -> DataFrame:
    """Per ``keys``: records with both a departure and an admitted-until date, overstays and their rate."""
    dated = staged.withColumns({"_departure": day_number_to_date(F.col("depdate")), "_until": mmddyyyy(F.col("dtaddto"))})
    counts = dated.where(F.col("_departure").isNotNull() & F.col("_until").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("checked"), F.count_if(F.col("_departure") > F.col("_until")).cast("bigint").alias("overstays")
    )
    return counts.withColumn("overstay_rate", F.col("overstays") / F.col("checked"))


def overstays_by_origin(staged: DataFrame) -> DataFrame:
    """Overstays per citizenship country."""
    return overstays(staged, F.col("i94cit").cast("int").alias("i94cit"))


def overstays_by_port(staged: DataFrame) -> DataFrame:
    """Overstays per file month and port of entry."""
    return overstays(staged, F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon"), "i94port")


def missing_departures_by_month(fact: DataFrame) -> DataFrame:
    """Per file month: arrivals, those without a departure, and their share."""
    counts = fact.groupBy("i94yr", "i94mon").agg(
        F.count("*").alias("arrivals"), F.count_if(F.col("depdate").isNull()).cast("bigint").alias("without_departure")
    )
    return counts.withColumn("share", F.col("without_departure") / F.col("arrivals"))


def filing_delay_by_port(staged: DataFrame, late_days: int = 30) -> DataFrame:
    """Per port: records with a readable filing date, their mean delay and the share filed late."""
    delay = F.datediff(yyyymmdd(F.col("dtadfile")), day_number_to_date(F.col("arrdate")))
    rows = staged.select("i94port", delay.alias("delay")).where(F.col("delay").isNotNull())
    return rows.groupBy("i94port").agg(
        F.count("*").alias("records"),
        F.avg("delay").alias("mean_delay"),
        (F.count_if(F.col("delay") > late_days) / F.count("*")).alias("late_share"),
    )


def invalid_code_usage(fact: DataFrame, code_status: DataFrame) -> DataFrame:
    """Fact arrivals per code field and code status (valid, invalid, collapsed, unassigned, unlisted, missing).

    The three fields are unpivoted and counted per distinct code in one scan of
    the fact; only those counts meet the (broadcast) status list.
    """
    fields = fact.select(
        F.col("i94cit").cast("string").alias("i94cit"), F.col("i94res").cast("string").alias("i94res"), "i94port"
    )
    codes = fields.unpivot([], ["i94cit", "i94res", "i94port"], "field", "code").groupBy("field", "code").agg(F.count("*").alias("n"))
    status = code_status.select(
        F.when(F.col("list_name") == "ports", "port").otherwise("country").alias("_list"), F.col("code").alias("_code"), "line_no", "status"
    )
    first = broadcast_if_bounded(
        status.groupBy("_list", "_code").agg(F.min(F.struct("line_no", "status")).alias("s")).select(
            F.col("_list").alias("_slist"), "_code", F.col("s.status").alias("status")
        )
    )
    tagged = codes.withColumn("_list", F.when(F.col("field") == "i94port", "port").otherwise("country")).join(
        first, (F.col("_list") == F.col("_slist")) & (F.col("code") == F.col("_code")), "left"
    )
    label = F.when(F.col("code").isNull(), "missing").when(F.col("status").isNull(), "unlisted").otherwise(F.col("status"))
    return tagged.groupBy("field", label.alias("status")).agg(F.sum("n").cast("bigint").alias("arrivals"))


def state_of_port(state_code: Column) -> Column:
    """A port's state: its state code cut before any '(' or '#'."""
    return F.regexp_extract(state_code, r"^([^(#]*)", 1)


def port_city_demographics(ports: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per port with a state: the demographics of its city, null when none matches.

    Cities match on upper-cased, space-stripped name and state code; a city's
    measures are taken once, and among several matching cities the one with
    the smallest population wins.
    """
    def num(name: str, kind: str):
        return F.trim(F.col(name)).try_cast(kind)

    cities = demographics.groupBy("city", "state_code").agg(
        F.min(num("total_population", "int")).alias("total_population"),
        F.min(num("median_age", "double")).alias("median_age"),
        F.min(num("foreign_born", "int")).alias("foreign_born"),
    )
    matchable = cities.groupBy(F.upper(F.trim("city")).alias("_city"), F.col("state_code").alias("_state")).agg(
        F.min(F.struct("total_population", "median_age", "foreign_born")).alias("m")
    )
    lookup = broadcast_if_bounded(matchable)
    with_state = ports.where(F.col("state_code").isNotNull()).select("line_no", "airport_code", "city", state_of_port(F.col("state_code")).alias("state"))
    joined = with_state.join(lookup, (with_state["city"] == lookup["_city"]) & (with_state["state"] == lookup["_state"]), "left")
    return joined.select(
        "line_no", "airport_code", "city", "state",
        F.col("m.total_population").alias("total_population"),
        F.col("m.median_age").alias("median_age"),
        F.col("m.foreign_born").alias("foreign_born"),
    )


def port_visitors_per_capita(fact: DataFrame, port_cities: DataFrame) -> DataFrame:
    """Arrivals per port city relative to its population (per thousand residents)."""
    known = port_cities.where(F.col("total_population").isNotNull())
    one_per_code = first_by_line(known, "airport_code", ["city", "state", "total_population"])
    counts = fact.groupBy("i94port").agg(F.count("*").alias("n"))
    lookup = broadcast_if_bounded(one_per_code)
    joined = lookup.join(counts, lookup["airport_code"] == counts["i94port"], "left")
    arrivals = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "airport_code", "city", "state", arrivals.alias("arrivals"), "total_population",
        (arrivals * 1000 / F.col("total_population")).alias("per_thousand"),
    )


def origin_country_temperature(by_origin: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Arrivals per named citizenship country beside the country's mean land temperature."""
    temps = temperatures.groupBy(F.upper("Country").alias("_country")).agg(
        F.avg(F.col("AverageTemperature").try_cast("double")).alias("average_temperature")
    )
    named = by_origin.where(F.col("country_name").isNotNull())
    lookup = broadcast_if_bounded(temps)
    joined = named.join(lookup, named["country_name"] == lookup["_country"], "left")
    return joined.select("i94cit", "country_name", "arrivals", "average_temperature")


def state_visitors_vs_temperature(state_ids: DataFrame, states_dim: DataFrame) -> DataFrame:
    """Arrivals per listed destination state beside the state's mean temperature."""
    counts = state_ids.where(F.col("state_id") != "99").groupBy("state_id").agg(F.count("*").alias("arrivals"))
    temps = broadcast_if_bounded(states_dim.select(F.col("state_id").alias("_sid"), "average_temperature"))
    joined = counts.join(temps, counts["state_id"] == temps["_sid"], "left")
    return joined.select("state_id", "arrivals", "average_temperature")


def star_join_arrivals(
    fact: DataFrame,
    ports: DataFrame,
    airports_dim: DataFrame,
    countries: DataFrame,
    states: DataFrame,
    modes_dim: DataFrame,
    visas_dim: DataFrame,
) -> DataFrame:
    """Every fact row decoded through all dimensions into readable text; the row count is kept.

    Each dimension is first reduced to one row per key, then broadcast (after a
    size check), so the fact streams through a chain of hash lookups with no
    shuffle.
    """
    port = first_by_line(ports, "airport_code", ["city", "state_code"]).select(
        F.col("airport_code").alias("_port"), F.col("city").alias("port_city"), F.col("state_code").alias("port_state"))
    airport = airports_dim.groupBy(F.col("airport_code").alias("_ap")).agg(
        F.min(F.struct(
            F.col("airport_name").isNull().alias("name_missing"), "airport_name",
            F.col("airport_type").isNull().alias("type_missing"), "airport_type",
        )).alias("best")
    ).select("_ap", F.col("best.airport_name").alias("airport_name"))
    names = country_names(countries)
    cit = names.select(F.col("country_code").alias("_cit"), F.col("country_name").alias("citizenship"))
    res = names.select(F.col("country_code").alias("_res"), F.col("country_name").alias("residence"))
    addr = first_by_line(states, "state_id", ["state_name"]).select(F.col("state_id").alias("_addr"))
    bucket = first_by_line(states, "state_id", ["state_name"]).select(F.col("state_id").alias("_sid"), F.col("state_name").alias("state_name"))
    mode = first_by_line(modes_dim, "code", ["transportation_mode"]).select(F.col("code").alias("_mode"), "transportation_mode")
    visa = first_by_line(visas_dim, "code", ["visa_type"]).select(F.col("code").alias("_visa"), "visa_type")
    port, airport, cit, res, addr, bucket, mode, visa = broadcast_each_if_bounded(port, airport, cit, res, addr, bucket, mode, visa)

    base = fact.select(
        "cicid",
        day_number_to_date(F.col("arrdate").cast("bigint")).alias("arrival_date"),
        "i94port",
        F.col("i94cit").cast("string").alias("cit_code"),
        F.col("i94res").cast("string").alias("res_code"),
        "i94addr",
        filled_mode(F.col("i94mode")).alias("mode"),
        F.col("i94visa").cast("string").alias("visa_code"),
    )
    out = (
        base.join(port, base["i94port"] == port["_port"], "left")
        .join(airport, base["i94port"] == airport["_ap"], "left")
        .join(cit, base["cit_code"] == cit["_cit"], "left")
        .join(res, base["res_code"] == res["_res"], "left")
        .join(addr, base["i94addr"] == addr["_addr"], "left")
        .withColumn("_bucket", F.coalesce(F.col("_addr"), F.lit("99")))
        .join(bucket, F.col("_bucket") == bucket["_sid"], "left")
        .join(mode, F.col("mode") == mode["_mode"], "left")
        .join(visa, F.col("visa_code") == visa["_visa"], "left")
    )
    return out.select(
        "cicid", "arrival_date", "port_city", "port_state", "airport_name", "citizenship", "residence",
        "state_name", "transportation_mode", "visa_type",
    )


def arrivals_by_airline_month(fact_all: DataFrame) -> DataFrame:
    """Monthly air arrivals per airline and each airline's share of the month's named-airline air arrivals."""
    air = fact_all.where((F.col("i94mode") == 1) & F.col("airline").isNotNull())
    cells = air.groupBy("i94yr", "i94mon", "airline").agg(F.count("*").alias("arrivals"))
    month_total = F.sum("arrivals").over(Window.partitionBy("i94yr", "i94mon"))
    return cells.select("i94yr", "i94mon", "airline", "arrivals", (F.col("arrivals") / month_total).alias("share"))


def origin_port_flows(fact: DataFrame) -> DataFrame:
    """Arrivals per citizenship country and port of entry, with the port's share of the country's arrivals."""
    cells = fact.where(F.col("i94cit").isNotNull()).groupBy("i94cit", "i94port").agg(F.count("*").alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy("i94cit"))
    return cells.select("i94cit", "i94port", "arrivals", (F.col("arrivals") / total).alias("share"))


def overstay_days_by_visa(staged: DataFrame) -> DataFrame:
    """Per visa class: records with both a departure and an admitted-until date, overstays, and days overstayed.

    ``median_days_over`` is the exact median of days past the admitted-until
    date among overstays (the smallest d with at least half of them at most
    d), found from a per-day histogram; ``max_days_over`` is the largest.
    """
    dated = staged.select(
        "visatype",
        F.datediff(day_number_to_date(F.col("depdate")), mmddyyyy(F.col("dtaddto"))).alias("over"),
    ).where(F.col("over").isNotNull())
    hist = dated.groupBy("visatype", "over").agg(F.count("*").alias("n"))
    late = F.col("over") > 0
    w = Window.partitionBy("visatype").orderBy("over").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged_hist = hist.select(
        "visatype", "over", "n",
        F.sum(F.when(late, F.col("n")).otherwise(0)).over(w).alias("late_below"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).over(Window.partitionBy("visatype")).alias("late_total"),
    )
    out = staged_hist.groupBy("visatype").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("bigint").alias("overstays"),
        F.min(F.when(late & (F.col("late_below") * 2 >= F.col("late_total")), F.col("over"))).cast("int").alias("median_days_over"),
        F.max(F.when(late, F.col("over"))).cast("int").alias("max_days_over"),
    )
    return out.select("visatype", "checked", "overstays", (F.col("overstays") / F.col("checked")).alias("overstay_rate"), "median_days_over", "max_days_over")


def demographics_coverage(fact: DataFrame, port_cities: DataFrame) -> DataFrame:
    """Per port state: ports and fact arrivals, and how many of them have city demographics behind them.

    Shows where reports that lean on city demographics (visitors per capita,
    the state dimension) rest on thin data. A port counts as covered when its
    city matched a demographics city.
    """
    ports = port_cities.groupBy("state", "airport_code").agg(F.max(F.col("total_population").isNotNull()).alias("covered"))
    counts = fact.groupBy("i94port").agg(F.count("*").alias("n"))
    joined = ports.join(counts, ports["airport_code"] == counts["i94port"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    out = joined.groupBy("state").agg(
        F.count("*").alias("ports"),
        F.count_if("covered").cast("bigint").alias("covered_ports"),
        F.sum("n").cast("bigint").alias("arrivals"),
        F.sum(F.when(F.col("covered"), F.col("n")).otherwise(0)).cast("bigint").alias("covered_arrivals"),
    )
    return out.withColumn("coverage", F.when(F.col("arrivals") > 0, F.col("covered_arrivals") / F.col("arrivals")))


def arrivals_by_entry_flags(staged: DataFrame) -> DataFrame:
    """Records per file month and (arrival, departure, update) flag combination, with departures matched.

    Audits how records are closed: ``matched`` counts records whose departure
    was matched (``matflag`` 'M'); ``share`` is the combination's share of the
    month's records. Null flags form their own combinations.
    """
    cells = staged.groupBy(
        F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon"), "entdepa", "entdepd", "entdepu"
    ).agg(F.count("*").alias("records"), F.count_if(F.col("matflag") == "M").cast("bigint").alias("matched"))
    month_total = F.sum("records").over(Window.partitionBy("i94yr", "i94mon"))
    return cells.select("i94yr", "i94mon", "entdepa", "entdepd", "entdepu", "records", "matched", (F.col("records") / month_total).alias("share"))
