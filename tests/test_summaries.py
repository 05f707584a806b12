"""Groupings, patterns, presence, dictionary and travellers on small tables. All rows built here are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.conftest import plan_text
from wayfarer.operators import dictionary, matching, presence, summaries, travellers
from wayfarer.plans.lake import Lake

FACT = "cicid long, i94yr int, i94mon int, i94port string, i94cit int, i94visa int"


def test_summary_tells_nulls_from_totals_and_counts_records_once(spark):
    rows = [(1, 2016, 1, "A", None, 1), (1, 2016, 1, "A", None, 1), (1, 2016, 2, "A", 5, 1), (2, 2016, 1, None, 5, 2), (None, 2016, 1, "A", 5, 2)]
    got = {tuple(r)[:6]: (r.arrivals, r.records) for r in summaries.arrival_summary(spark.createDataFrame(rows, FACT)).collect()}
    assert got[("all", None, None, None, None, None)] == (5, 2)
    assert got[("citizenship", None, None, None, None, None)] == (2, 1) and got[("citizenship", None, None, None, 5, None)] == (3, 2)
    assert got[("port", None, None, "A", None, None)] == (4, 1) and got[("port", None, None, None, None, None)] == (1, 1)
    assert got[("month,visa", 2016, 1, None, None, 1)] == (2, 1)
    assert summaries.arrival_summary(spark.createDataFrame([], FACT)).isEmpty()


def test_patterns_of_a_small_table(spark):
    rows = [(1, "A", "X", 1)] * 6 + [(1, "B", "X", None)] * 2 + [(2, "A", None, 1)] * 2
    got = {tuple(r)[:5]: tuple(r)[5:] for r in summaries.traveller_patterns(spark.createDataFrame(rows, "i94cit int, i94port string, airline string, i94visa int"), 0.5).collect()}
    assert got[(1, "A", None, None, "i94port")] == (6, 0.6, 0.75, 0.75 / 0.8) and got[(1, "A", "X", 1, "i94cit")] == (6, 0.6, 1.0, 1.25)
    assert {k[:4] for k in got if k[1] == "B" or k[0] == 2} == set() and len(got) == 6 * 2 + 4 * 3 + 4


def test_presence_needs_no_row_per_day(spark):
    day = lambda *d: str((datetime.date(*d) - datetime.date(1960, 1, 1)).days)
    rows = [("NY", day(2015, 12, 1), day(2017, 2, 1))] * 3 + [("NY", day(2016, 3, 1), day(2016, 3, 1)), ("NY", day(2016, 3, 2), day(2016, 3, 1)), ("ny", day(2016, 12, 31), None), (None, day(2017, 1, 1), None)]
    fact = spark.createDataFrame(rows, "i94addr string, arrdate string, depdate string")
    result = presence.visitors_present_by_state(fact, spark.createDataFrame([("NY",), ("NY",), ("TX",)], "state_id string"))
    got = {(r.state_id, r.day): (r.present, r.no_departure) for r in result.collect()}
    assert len(got) == 2 * 366
    assert got[("NY", datetime.date(2016, 2, 29))] == got[("NY", datetime.date(2016, 3, 2))] == (3, 0) and got[("NY", datetime.date(2016, 3, 1))] == (4, 0)
    assert got[("99", datetime.date(2016, 12, 30))] == (0, 0) and got[("99", datetime.date(2016, 12, 31))] == (0, 1)


def test_dictionary_reads_each_table_once_and_lists_empty_ones(spark, lake_root):
    visas = spark.createDataFrame([("1", "a"), ("1 ", "A"), (None, "")], "code string, visa_type string")
    tables = {"visa_status": visas, "country": spark.createDataFrame([], "country_code string, country_name string")}
    got = {(r.table_name, r.column_name): (r.position, r.rows, r.nulls, r.distinct_values) for r in dictionary.model_data_dictionary(tables).collect()}
    assert got == {("visa_status", "code"): (1, 3, 1, 2), ("visa_status", "visa_type"): (2, 3, 0, 3), ("country", "country_code"): (1, 0, 0, 0), ("country", "country_name"): (2, 0, 0, 0)}
    fact = Lake(spark, lake_root).fact
    whole = dictionary.model_data_dictionary({"immigrations": fact})
    assert plan_text(whole).count("FileScan parquet") == plan_text(fact).count("FileScan parquet")
    exact = fact.agg(*[F.count_distinct(c).alias(c) for c in fact.columns]).first()
    assert {r.column_name: r.distinct_values for r in whole.collect()} == exact.asDict()


def test_every_model_column_has_a_note():
    for table, ddl in dictionary.MODEL_DDL.items():
        assert [c.split()[0] for c in ddl.split(", ")] == list(dictionary.COLUMN_NOTES[table])


def test_merged_sketches_count_travellers_once(spark):
    rows = [(i, 1 if i % 2 else None, 2016, month) for i in range(12_000) for month in (1 + i % 4, 6) if month != 6 or i % 3]
    fact = spark.createDataFrame(rows, "admnum long, i94cit int, i94yr int, i94mon int").union(spark.createDataFrame([(None, 1, 2016, 9)], "admnum long, i94cit int, i94yr int, i94mon int"))
    register = spark.range(12_000).select(F.col("id").alias("adnum"), F.when(F.col("id") != 7, F.col("id") / 2).cast("long").alias("traveller_id"))
    sketches = travellers.traveller_sketches(fact, register.union(register))
    got = {tuple(r)[:3]: r.est_travellers for r in travellers.travellers_over_any_months(sketches).collect()}
    people = {}
    for i, cit, _, month in rows:
        if i != 7:
            people.setdefault((cit, month), set()).add(i // 2)
    months = [1, 2, 3, 4, 6, 9]
    for cit in (None, 1):
        for low in months:
            for high in months:
                exact = len(set().union(*[p for (c, m), p in people.items() if c == cit and low <= m <= high]))
                estimate = got.get((cit, 201600 + low, 201600 + high))
                assert (estimate is None) == (exact == 0 or low > high) and (not estimate or abs(estimate - exact) <= 0.05 * exact)


def test_cities_match_within_a_fifth_of_their_length(spark):
    ports = spark.createDataFrame([(1, "A", "SAN JOSÉ", "CA"), (2, "B", "ST. PAUL", "MN(BPS)"), (3, "C", "SPARKS", "NV"), (4, "D", "...", "NV"), (5, "E", "X", None)], "line_no int, airport_code string, city string, state_code string")
    cities = spark.createDataFrame([("San  Jse ", "CA"), ("San Joso", "CA"), ("San Jose", "TX"), ("Saint Paul", "MN"), ("St Pau", "MN"), ("Parks", "NV"), ("Sprks", "NV"), ("--", "NV")], "city string, state_code string")
    got = {r.line_no: (r.state, r.matched_city, r.distance) for r in matching.match_port_cities(ports, cities).collect()}
    assert got == {1: ("CA", "San  Jse", 1), 2: ("MN", "St Pau", 1), 3: ("NV", "Parks", 1), 4: ("NV", None, None)}
