"""Matching without equal keys: the latest earlier reading, cities spelt differently, and airports that lie in a port's city."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import day_number_to_date
from wayfarer.operators.analytics import first_by_line, state_of_port
from wayfarer.operators.cleaning import us_temperature_readings
from wayfarer.operators.lookup import broadcast_if_bounded


def temperature_on_arrival(fact: DataFrame, states: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each arrival with the newest earlier reading for its state and calendar month.

    Returns ``cicid, i94addr, arrival_date, reading_date, temperature``, one row
    per fact row; without a reading the last two are null.

    Arrivals are reduced to their different states and days. These and the
    readings are put in one line by date, where each day takes over the last
    reading before it, so no day is paired with more than one reading.
    """
    names = first_by_line(states, "state_id", ["state_name"]).select(F.col("state_id").alias("i94addr"), F.upper(F.trim("state_name")).alias("state"))
    arrived = day_number_to_date(F.col("arrdate"))
    days = fact.where("i94addr is not null").select("i94addr", arrived.alias("date")).distinct()
    days = days.join(broadcast_if_bounded(names), "i94addr").select("i94addr", "state", "date", F.lit(None).cast("double").alias("temperature"))

    home = us_temperature_readings(temperatures)
    date = F.when(F.col("dt").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("dt", "yyyy-MM-dd"))
    degrees = F.col("AverageTemperature").try_cast("double")
    readings = home.select(F.upper(F.trim("State")).alias("state"), date.alias("date"), degrees.alias("temperature"))
    readings = readings.where(F.col("date").isNotNull() & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    readings = readings.groupBy("state", "date").agg(F.max("temperature").alias("temperature")).select(F.lit(None).cast("string").alias("i94addr"), "state", "date", "temperature")

    # A reading comes before the arrivals of its own day.
    line = Window.partitionBy("state", F.month("date")).orderBy("date", F.col("i94addr").asc_nulls_first())
    reading = F.when(F.col("i94addr").isNull(), F.struct(F.col("date").alias("reading_date"), "temperature"))
    found = days.union(readings).withColumn("reading", F.last(reading, ignorenulls=True).over(line)).where("i94addr is not null")
    found = found.select(F.col("i94addr").alias("_addr"), F.col("date").alias("_date"), "reading.reading_date", "reading.temperature")
    rows = fact.select("cicid", "i94addr", arrived.alias("arrival_date"))
    joined = rows.join(broadcast_if_bounded(found), (F.col("i94addr") == F.col("_addr")) & (F.col("arrival_date") == F.col("_date")), "left")
    return joined.select("cicid", "i94addr", "arrival_date", "reading_date", "temperature")


# Letters with accents, and the letters that they are without.
ACCENTED = [c for c in map(chr, range(0xC0, 0x2000)) if c.isalpha() and unicodedata.normalize("NFD", c)[0] != c and len(unicodedata.normalize("NFD", c)[0]) == 1]
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def letters_only(name: Column) -> Column:
    """Letters and digits in upper case, those with accents as their base letters."""
    return F.upper(F.regexp_replace(F.translate(name, "".join(ACCENTED), PLAIN), r"[^\p{L}\p{Nd}]", ""))


def match_port_cities(ports: DataFrame, demographics: DataFrame) -> DataFrame:
    """The demographics city of each port, though the two may be spelt differently.

    Returns ``line_no, airport_code, city, state, matched_city, distance`` for
    every port with a state. A city matches within the same state if at most a
    fifth of the longer name's characters have to be inserted, deleted or
    replaced; the nearest one counts, then the first in order. Only names of the
    same state and a similar length are compared.
    """
    listed = ports.where(F.col("state_code").isNotNull()).select("line_no", "airport_code", "city", state_of_port(F.col("state_code")).alias("state"))
    named = listed.select("line_no", "state", letters_only(F.col("city")).alias("name")).where("name != ''")
    cities = demographics.select(F.trim("city").alias("matched_city"), F.col("state_code").alias("_state"), letters_only(F.col("city")).alias("other")).where("other != ''").distinct()
    longer = F.greatest(F.length("name"), F.length("other"))
    near = F.abs(F.length("name") - F.length("other")) * 5 <= longer
    pairs = cities.join(broadcast_if_bounded(named), (F.col("state") == F.col("_state")) & near)
    pairs = pairs.withColumn("distance", F.levenshtein("name", "other")).where(F.col("distance") * 5 <= longer)
    best = pairs.groupBy("line_no").agg(F.min(F.struct("distance", "matched_city")).alias("best"))
    return listed.join(best, "line_no", "left").select("line_no", "airport_code", "city", "state", "best.matched_city", "best.distance")


def port_airport_agreement(ports: DataFrame, airports: DataFrame, country: str = "US") -> DataFrame:
    """Whether the airport with a port's code lies in the port's city, for every port line.

    Returns ``line_no, airport_code, city, state, status, local_airports``. The
    status is 'confirmed' if an airport of the port's city has its code,
    'conflict' if only others have it, 'city_only' if none has it but the city has
    an airport, else 'none'. The port list is the bounded side of both joins.
    """
    listed = ports.select("line_no", "airport_code", "city", state_of_port(F.col("state_code")).alias("state"))
    lookup = broadcast_if_bounded(listed)
    home = airports.where(F.col("iso_country") == country).select("iata_code", F.upper(F.trim("municipality")).alias("_city"), "iso_region")
    local = home.join(lookup, (F.col("_city") == F.col("city")) & (F.col("iso_region") == F.concat(F.lit(f"{country}-"), F.col("state"))))
    local = local.groupBy("line_no").agg(F.count("*").alias("local_airports"), F.max(F.coalesce(F.col("iata_code") == F.col("airport_code"), F.lit(False))).alias("confirmed"))
    coded = home.join(lookup, F.col("iata_code") == F.col("airport_code")).select("line_no").distinct().withColumn("coded", F.lit(True))
    found = listed.join(local, "line_no", "left").join(coded, "line_no", "left")
    status = F.when(F.col("confirmed"), "confirmed").when(F.col("coded"), "conflict").when(F.col("local_airports") > 0, "city_only").otherwise("none")
    return found.select("line_no", "airport_code", "city", "state", status.alias("status"), F.coalesce("local_airports", F.lit(0)).cast("bigint").alias("local_airports"))
