"""The model's data dictionary: what every column means, where it comes from and how well it is filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.lookup import broadcast_if_bounded
from wayfarer.schemas import MODEL_DDL

# Per model table and column: the raw table and column its values come from, and what they mean.
COLUMN_NOTES: dict[str, dict[str, tuple[str, str]]] = {
    "immigrations": {
        "cicid": ("arrivals.cicid", "Number of the arrival record; corrections repeat it"),
        "i94yr": ("arrivals.i94yr", "Year of the file that delivered the record"),
        "i94mon": ("arrivals.i94mon", "Month of the file that delivered the record"),
        "i94cit": ("arrivals.i94cit", "Code of the country of citizenship"),
        "i94res": ("arrivals.i94res", "Code of the country of residence"),
        "i94port": ("arrivals.i94port", "Code of the port of entry"),
        "arrdate": ("arrivals.arrdate", "Day of arrival, in days since 1960-01-01"),
        "i94mode": ("arrivals.i94mode", "Code of the mode of transport"),
        "i94addr": ("arrivals.i94addr", "Code of the state of destination"),
        "depdate": ("arrivals.depdate", "Day of departure, in days since 1960-01-01; empty if none is known"),
        "i94bir": ("arrivals.i94bir", "Age of the traveller in years"),
        "i94visa": ("arrivals.i94visa", "Code of the visa category"),
        "visapost": ("arrivals.visapost", "Post that issued the visa"),
        "occup": ("arrivals.occup", "Occupation to be performed"),
        "entdepa": ("arrivals.entdepa", "Flag set on arrival"),
        "entdepd": ("arrivals.entdepd", "Flag set on departure"),
        "entdepu": ("arrivals.entdepu", "Flag set by an update"),
        "biryear": ("arrivals.biryear", "Year of birth"),
        "gender": ("arrivals.gender", "Gender as recorded"),
        "airline": ("arrivals.airline", "Airline of the arriving flight"),
        "admnum": ("arrivals.adnum", "Admission number"),
        "fltno": ("arrivals.fltno", "Flight number"),
        "visatype": ("arrivals.visatype", "Visa class, such as B2"),
    },
    "airport": {
        "airport_code": ("airport_codes.iata_code", "Airport code that is also the code of a port of entry"),
        "city": ("code_lines.value (ports)", "City of the port"),
        "state_code": ("code_lines.value (ports)", "State of the port, as the port list writes it"),
        "airport_name": ("airport_codes.name", "Name of the airport"),
        "airport_type": ("airport_codes.type", "Kind of airport, such as small_airport"),
    },
    "transportation_mode": {
        "code": ("code_lines.value (modes)", "Code of the mode of transport"),
        "transportation_mode": ("code_lines.value (modes)", "Name of the mode of transport"),
    },
    "country": {
        "country_code": ("code_lines.value (countries)", "Code of the country"),
        "country_name": ("code_lines.value (countries)", "Name of the country, or why its code is invalid"),
    },
    "state": {
        "state_id": ("city_demographics.state_code", "Code of the state"),
        "state_name": ("city_demographics.state_name", "Name of the state"),
        "male_population": ("city_demographics.male_population", "Male inhabitants of a city of the state"),
        "foreign_born": ("city_demographics.foreign_born", "Inhabitants of the city born abroad"),
        "median_age": ("city_demographics.median_age", "Median age of the city's inhabitants"),
        "avg_household_size": ("city_demographics.average_household_size", "People per household in the city"),
        "average_temperature": ("land_temperatures.AverageTemperature", "Mean of all monthly readings for the state, in degrees Celsius"),
    },
    "visa_status": {
        "code": ("code_lines.value (visas)", "Code of the visa category"),
        "visa_type": ("code_lines.value (visas)", "Name of the visa category"),
    },
}


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, rows`` for each different value of ``columns``, as text, from one pass over ``df``."""
    as_text = df.select([F.col(c).cast("string").alias(c) for c in columns])
    return as_text.unpivot([], columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def model_data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for every column of the model ``tables``, with its type, exact fill and number of different values.

    Each table is read once: values are counted by column, which combines
    repeats before the shuffle, and the counts are summed up. A table without
    rows still has its columns, with zeros.
    """
    known = []
    for table in tables:
        for position, column in enumerate(MODEL_DDL[table].split(", "), 1):
            name, kind = column.split()
            known.append((table, name, position, kind, *COLUMN_NOTES[table][name]))
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(known, "table_name string, column_name string, position int, data_type string, source string, description string")
    filled = []
    for table, df in tables.items():
        per_column = value_counts(df, df.columns).groupBy("column_name").agg(
            F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"), F.count("value").alias("distinct_values"))
        filled.append(per_column.withColumn("table_name", F.lit(table)))
    found = listed.join(reduce(DataFrame.unionByName, filled), ["table_name", "column_name"], "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return found.select("table_name", "column_name", "position", "data_type", count("rows"), count("nulls"), count("distinct_values"), "source", "description")


# The links of the star schema: the fact's column, and the dimension column that it points to.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("i94port", "airport", "airport_code"),
    ("i94mode", "transportation_mode", "code"),
    ("i94cit", "country", "country_code"),
    ("i94res", "country", "country_code"),
    ("i94addr", "state", "state_id"),
    ("i94visa", "visa_status", "code"),
]


def check_foreign_keys(tables: dict[str, DataFrame], links: list[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """One row per link: fact rows whose value has no counterpart in the dimension, passing at 0.

    The fact is read once for all links and reduced to its different values;
    these are looked up, not the rows. Nulls break no link.
    """
    spark = tables["immigrations"].sparkSession
    listed = spark.createDataFrame([(column, f"{table}.{key}") for column, table, key in links], "column_name string, target string")
    used = value_counts(tables["immigrations"], [column for column, _, _ in links]).where("value is not null")
    targets = [tables[table].select(F.lit(column).alias("_column"), F.col(key).cast("string").alias("_value")) for column, table, key in links]
    known = reduce(DataFrame.union, targets).where("_value is not null").distinct()
    missing = used.join(broadcast_if_bounded(known), (F.col("column_name") == F.col("_column")) & (F.col("value") == F.col("_value")), "left_anti")
    found = listed.join(missing.groupBy("column_name").agg(F.sum("rows").alias("n")), "column_name", "left")
    observed = F.coalesce("n", F.lit(0)).cast("bigint")
    return found.select(
        F.lit("foreign_key").alias("check_name"), F.lit("immigrations").alias("table_name"), "column_name", "target", observed.alias("observed"), (observed == 0).alias("passed"))
