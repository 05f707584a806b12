"""Star-schema loads: the immigrations fact and its five dimensions.

No model table reads another, so they can be built in any order. Every
dimension is bounded by a code list or by the number of states, and the fact
is a narrow projection of staged arrivals (no shuffle at all).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.casts import cast_to_schema, strict_number
from wayfarer.operators.cleaning import HOME_COUNTRY, us_temperature_readings
from wayfarer.operators.lookup import broadcast_if_bounded
from wayfarer.operators.relational import filter_equals, project_rename
from wayfarer.schemas import FACT_COLUMNS, FACT_LOADED


def fact_immigrations(staged: DataFrame, all_columns: bool = False) -> DataFrame:
    """The 23-column fact from staged arrivals, one row per staged row (no deduplication).

    Numbers become int or bigint (fractions truncate toward zero), arrival and
    departure days become whole-number text, and the ten columns outside the
    load list stay null unless ``all_columns`` is set, in which case ``admnum``
    comes from ``adnum`` as a bigint so an 11-digit number survives.
    """
    schema = FACT_COLUMNS if all_columns else [(n, t) for n, t in FACT_COLUMNS if n in FACT_LOADED]
    loaded = cast_to_schema(staged, schema, {"admnum": "adnum"})
    return loaded.select([F.col(n) if n in loaded.columns else F.lit(None).cast(t).alias(n) for n, t in FACT_COLUMNS])


def dim_country(countries: DataFrame) -> DataFrame:
    """``country_code, country_name`` for every parsed country line, invalid codes included."""
    return countries.select("country_code", "country_name")


def dim_transportation_mode(enums: DataFrame) -> DataFrame:
    """``code int, transportation_mode`` from the modes list."""
    modes = enums.where(F.col("list_name") == "modes")
    return modes.select(F.col("code").try_cast("int").alias("code"), F.col("label").alias("transportation_mode"))


def dim_visa_status(enums: DataFrame) -> DataFrame:
    """``code, visa_type`` from the visas list; the code stays text."""
    visas = enums.where(F.col("list_name") == "visas")
    return visas.select(F.col("code"), F.col("label").alias("visa_type"))


def dim_airport(ports: DataFrame, airports: DataFrame, country: str = "US") -> DataFrame:
    """Parsed ports paired with the airports of ``country`` whose IATA code equals the port code.

    Ports with no such airport drop out, and a code shared by two airports (or
    listed twice) gives two rows. The port list is the bounded side and is
    broadcast; the airport table, which grows with the data, is only scanned.
    """
    port_side = broadcast_if_bounded(ports.select("airport_code", "city", "state_code"))
    home = filter_equals(airports, "iso_country", country).select("iata_code", "name", "type")
    joined = home.join(port_side, home["iata_code"] == port_side["airport_code"], "inner")
    return project_rename(
        joined,
        {"iata_code": "airport_code", "city": "city", "state_code": "state_code", "name": "airport_name", "type": "airport_type"},
    )


def avg_temperature_by_state(temperatures: DataFrame) -> DataFrame:
    """``State, Country, average_temperature, readings``: mean reading per exact region text.

    Readings are read as doubles (unreadable text is skipped like a null);
    repeated rows count each time. Partial aggregation runs before the shuffle.
    """
    reading = F.col("AverageTemperature").try_cast("double")
    return temperatures.groupBy("State", "Country").agg(
        F.avg(reading).alias("average_temperature"), F.count(reading).alias("readings")
    )


def home_state_temperatures(temperatures: DataFrame) -> DataFrame:
    """``state_name, average_temperature`` over all home-country readings of each state name."""
    home = us_temperature_readings(temperatures, HOME_COUNTRY)
    return avg_temperature_by_state(home).select(F.col("State").alias("state_name"), "average_temperature")


def dim_state(demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """The state dimension at source grain: one row per demographics row.

    Each row carries its state's typed measures and the mean home-country
    temperature of the state name (null when there is no reading).
    """
    temps = broadcast_if_bounded(home_state_temperatures(temperatures).withColumnRenamed("state_name", "_t_state"))
    joined = demographics.join(temps, demographics["state_name"] == temps["_t_state"], "left")
    return joined.select(
        F.col("state_code").alias("state_id"),
        "state_name",
        strict_number(F.col("male_population"), "int", "male_population").alias("male_population"),
        strict_number(F.col("foreign_born"), "int", "foreign_born").alias("foreign_born"),
        strict_number(F.col("median_age"), "double", "median_age").alias("median_age"),
        strict_number(F.col("average_household_size"), "double", "average_household_size").alias("avg_household_size"),
        "average_temperature",
    )


def distinct_cities(demographics: DataFrame) -> DataFrame:
    """One row per exact ``(city, state_code)`` with its measures taken once.

    Measures repeat on each race row of a city; the smallest value is taken so
    the choice is deterministic even when rows disagree.
    """
    def num(name: str, kind: str):
        return strict_number(F.col(name), kind, name)

    return demographics.groupBy("city", "state_code").agg(
        F.min("state_name").alias("state_name"),
        F.min(num("male_population", "int")).alias("male_population"),
        F.min(num("foreign_born", "int")).alias("foreign_born"),
        F.min(num("total_population", "int")).alias("total_population"),
        F.min(num("median_age", "double")).alias("median_age"),
        F.min(num("average_household_size", "double")).alias("average_household_size"),
    )


def dim_state_by_state(demographics: DataFrame, temperatures: DataFrame) -> DataFrame:
    """The state dimension at one row per state code, built from its distinct cities.

    Counts are summed over cities; median age and household size are means
    weighted by city population (an approximation of the state's median).
    """
    cities = distinct_cities(demographics)

    def weighted(name: str):
        has = F.col(name).isNotNull() & F.col("total_population").isNotNull()
        return F.sum(F.when(has, F.col(name) * F.col("total_population"))) / F.sum(F.when(has, F.col("total_population")))

    states = cities.groupBy("state_code").agg(
        F.min("state_name").alias("state_name"),
        F.sum("male_population").cast("bigint").alias("male_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        weighted("median_age").alias("median_age"),
        weighted("average_household_size").alias("avg_household_size"),
    )
    temps = broadcast_if_bounded(home_state_temperatures(temperatures).withColumnRenamed("state_name", "_t_state"))
    joined = states.join(temps, states["state_name"] == temps["_t_state"], "left")
    return joined.select(
        F.col("state_code").alias("state_id"),
        "state_name",
        "male_population",
        "foreign_born",
        "median_age",
        "avg_household_size",
        "average_temperature",
    )
