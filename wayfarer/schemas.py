"""Declared columns of the raw arrival records and of the star-schema model tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of a raw arrival record, in file order. Numbers are doubles
# holding whole numbers; everything else is text.
ARRIVAL_COLUMNS: list[tuple[str, str]] = [
    ("cicid", "double"),
    ("i94yr", "double"),
    ("i94mon", "double"),
    ("i94cit", "double"),
    ("i94res", "double"),
    ("i94port", "string"),
    ("arrdate", "double"),
    ("i94mode", "double"),
    ("i94addr", "string"),
    ("depdate", "double"),
    ("i94bir", "double"),
    ("i94visa", "double"),
    ("count", "double"),
    ("dtadfile", "string"),
    ("visapost", "string"),
    ("occup", "string"),
    ("entdepa", "string"),
    ("entdepd", "string"),
    ("entdepu", "string"),
    ("matflag", "string"),
    ("biryear", "double"),
    ("dtaddto", "string"),
    ("gender", "string"),
    ("isnum", "string"),
    ("airline", "string"),
    ("adnum", "double"),
    ("fltno", "string"),
    ("visatype", "string"),
]

ARRIVAL_NAMES: list[str] = [name for name, _ in ARRIVAL_COLUMNS]

ARRIVAL_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType() if kind == "double" else T.StringType()) for name, kind in ARRIVAL_COLUMNS]
)

# The immigrations fact table: 23 columns. The first thirteen are loaded from
# staged arrivals by default; the other ten only when all columns are requested.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("cicid", "bigint"),
    ("i94yr", "int"),
    ("i94mon", "int"),
    ("i94cit", "int"),
    ("i94res", "int"),
    ("i94port", "string"),
    ("arrdate", "string"),
    ("i94mode", "int"),
    ("i94addr", "string"),
    ("depdate", "string"),
    ("i94bir", "int"),
    ("i94visa", "int"),
    ("visapost", "string"),
    ("occup", "string"),
    ("entdepa", "string"),
    ("entdepd", "string"),
    ("entdepu", "string"),
    ("biryear", "int"),
    ("gender", "string"),
    ("airline", "string"),
    ("admnum", "bigint"),
    ("fltno", "string"),
    ("visatype", "string"),
]

FACT_LOADED = [name for name, _ in FACT_COLUMNS[:13]]

# Model table DDL as typed Spark schemas (text widths are audited separately,
# see MODEL_WIDTHS, rather than enforced on write).
MODEL_DDL: dict[str, str] = {
    "immigrations": ", ".join(f"{name} {kind}" for name, kind in FACT_COLUMNS),
    "airport": "airport_code string, city string, state_code string, airport_name string, airport_type string",
    "transportation_mode": "code int, transportation_mode string",
    "country": "country_code string, country_name string",
    "state": (
        "state_id string, state_name string, male_population int, foreign_born int, "
        "median_age double, avg_household_size double, average_temperature double"
    ),
    "visa_status": "code string, visa_type string",
}

# Declared varchar widths of the model tables: (table, column, width).
MODEL_WIDTHS: list[tuple[str, str, int]] = [
    ("immigrations", "i94port", 5),
    ("immigrations", "i94addr", 5),
    ("immigrations", "depdate", 10),
    ("immigrations", "visapost", 5),
    ("immigrations", "occup", 10),
    ("immigrations", "entdepa", 5),
    ("immigrations", "entdepd", 5),
    ("immigrations", "entdepu", 5),
    ("immigrations", "gender", 2),
    ("immigrations", "airline", 5),
    ("immigrations", "fltno", 10),
    ("immigrations", "visatype", 5),
    ("airport", "airport_code", 5),
    ("airport", "city", 40),
    ("airport", "state_code", 10),
    ("airport", "airport_name", 40),
    ("airport", "airport_type", 40),
    ("transportation_mode", "transportation_mode", 10),
    ("country", "country_code", 5),
    ("country", "country_name", 25),
    ("state", "state_id", 5),
    ("state", "state_name", 20),
    ("visa_status", "code", 10),
    ("visa_status", "visa_type", 20),
]

# Declared NOT NULL columns of the model tables.
MODEL_NOT_NULL: list[tuple[str, str]] = [
    ("immigrations", "cicid"),
    ("airport", "airport_code"),
    ("transportation_mode", "code"),
]

# Declared primary keys of the model tables (visa_status declares none).
MODEL_KEYS: list[tuple[str, str]] = [
    ("immigrations", "cicid"),
    ("airport", "airport_code"),
    ("transportation_mode", "transportation_mode"),
    ("country", "country_code"),
    ("state", "state_id"),
]

MODEL_TABLES = ["immigrations", "airport", "transportation_mode", "country", "state", "visa_status"]

# Raw tables of the arrival data lake.
RAW_TABLES = ["arrivals", "code_lines", "land_temperatures", "city_demographics", "airport_codes"]

# The five code lists kept in code_lines.
CODE_LISTS = ["countries", "ports", "states", "modes", "visas"]
