"""Model tables: airport pairing, the fact's casts and the state dimension's grains.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from wayfarer.operators import model
from tests.test_cleaning import arrivals


def test_dim_airport_pairs_ports_with_home_airports_only(spark):
    ports = spark.createDataFrame(
        [(1, "AAA", "ALPHA", "AK"), (2, "BBB", "BETA", "BC"), (3, "CCC", "GAMMA", "CG"), (4, "DDD", "DELTA", "DD")],
        "line_no int, airport_code string, city string, state_code string",
    )
    airports = spark.createDataFrame(
        [("1", "small_airport", "A one", "US", "AAA"), ("2", "heliport", "A two", "US", "AAA"), ("3", "closed", "B one", "CA", "BBB"),
         ("4", "small_airport", "D one", "US", None)],
        "id string, type string, name string, iso_country string, iata_code string",
    )
    got = sorted(tuple(r) for r in model.dim_airport(ports, airports).collect())
    assert got == [("AAA", "ALPHA", "AK", "A one", "small_airport"), ("AAA", "ALPHA", "AK", "A two", "heliport")]


def test_fact_casts_and_leaves_unloaded_columns_empty(spark):
    staged = arrivals(spark, [{"cicid": 7.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "depdate": 20550.0, "i94bir": 33.9,
                               "adnum": 55512345678.0, "visatype": "B2", "gender": "F"}])
    fact = model.fact_immigrations(staged).collect()[0]
    assert (fact.cicid, fact.arrdate, fact.depdate, fact.i94bir) == (7, "20545", "20550", 33)
    assert fact.admnum is None and fact.visatype is None and fact.gender is None
    full = model.fact_immigrations(staged, all_columns=True).collect()[0]
    assert full.admnum == 55512345678 and full.visatype == "B2" and full.gender == "F"
    assert len(model.fact_immigrations(staged).columns) == 23


def test_average_temperature_skips_nulls_and_keeps_padded_names_apart(spark):
    temps = spark.createDataFrame(
        [("2000-01-01", "1.5", None, "S", "C"), ("2000-02-01", None, None, "S", "C"), ("2000-03-01", "2", None, "S", "C"),
         ("2000-01-01", None, None, "T", "C"), ("2000-01-01", "4", None, "S ", "C")],
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, State string, Country string",
    )
    got = {(r.State, r.Country): (r.average_temperature, r.readings) for r in model.avg_temperature_by_state(temps).collect()}
    assert got == {("S", "C"): (1.75, 2), ("T", "C"): (None, 0), ("S ", "C"): (4.0, 1)}


def demographics(spark):
    cols = "city string, state_name string, median_age string, male_population string, female_population string, total_population string, number_of_veterans string, foreign_born string, average_household_size string, state_code string, race string, count string"
    rows = [
        ("A", "Alpha", "30", "100", "100", "200", "1", "10", "2.0", "AA", "R1", "5"),
        ("A", "Alpha", "30", "100", "100", "200", "1", "10", "2.0", "AA", "R2", "6"),
        ("B", "Alpha", "40", "300", "300", "600", "1", None, "3.0", "AA", "R1", "7"),
    ]
    return spark.createDataFrame(rows, cols)


def test_state_dimension_grains(spark):
    temps = spark.createDataFrame(
        [("2000-01-01", "10", None, "Alpha", "United States"), ("2000-01-01", "30", None, "Alpha", "Elsewhere")],
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, State string, Country string",
    )
    source = model.dim_state(demographics(spark), temps).collect()
    assert len(source) == 3 and all(r.average_temperature == 10.0 for r in source)
    by_state = model.dim_state_by_state(demographics(spark), temps).collect()
    assert len(by_state) == 1
    row = by_state[0]
    assert (row.male_population, row.foreign_born) == (400, 10)
    assert abs(row.median_age - (30 * 200 + 40 * 600) / 800) < 1e-9
    assert abs(row.avg_household_size - (2 * 200 + 3 * 600) / 800) < 1e-9
