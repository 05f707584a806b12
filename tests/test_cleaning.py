"""Record-level cleaning: the port semi join, state buckets, modes, casts, dates and names.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from wayfarer.functions.names import sanitize_name, sanitize_names
from wayfarer.operators import cleaning
from wayfarer.schemas import ARRIVAL_SCHEMA


def arrivals(spark, rows):
    """Arrival rows from partial dicts; missing columns are null."""
    names = [f.name for f in ARRIVAL_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ARRIVAL_SCHEMA)


def ports(spark, codes):
    return spark.createDataFrame([(i, c, "CITY", "ST") for i, c in enumerate(codes)], "line_no int, airport_code string, city string, state_code string")


def test_semi_join_keeps_repeats_drops_nulls_and_never_duplicates(spark):
    rows = [{"cicid": 1.0, "i94port": "NYC"}, {"cicid": 1.0, "i94port": "NYC"}, {"cicid": 2.0, "i94port": None}, {"cicid": 3.0, "i94port": "ZZZ"}]
    kept = cleaning.semi_join_valid_ports(arrivals(spark, rows), ports(spark, ["NYC", "NYC", None, "LAX"]))
    assert sorted(r.cicid for r in kept.collect()) == [1.0, 1.0]


def test_unlisted_ports_count_non_null_codes_missing_from_the_list(spark):
    rows = [{"i94port": "ZZZ"}, {"i94port": "ZZZ"}, {"i94port": "NYC"}, {"i94port": None}, {"i94port": ""}]
    got = {r.i94port: r.arrivals for r in cleaning.unlisted_port_arrivals(arrivals(spark, rows), ports(spark, ["NYC"])).collect()}
    assert got == {"ZZZ": 2, "": 1}


def test_unknown_states_go_to_99_case_sensitively(spark):
    rows = [{"cicid": 1.0, "i94addr": "NY"}, {"cicid": 2.0, "i94addr": "ny"}, {"cicid": 3.0, "i94addr": None}, {"cicid": 4.0, "i94addr": "99"}]
    states = spark.createDataFrame([(1, "NY", "NEW YORK"), (2, "99", "OTHER")], "line_no int, state_id string, state_name string")
    got = {r.cicid: r.state_id for r in cleaning.bucket_unknown_states(arrivals(spark, rows), states).collect()}
    assert got == {1: "NY", 2: "99", 3: "99", 4: "99"}


def test_missing_mode_becomes_9(spark):
    rows = [{"cicid": 1.0, "i94mode": None}, {"cicid": 2.0, "i94mode": 2.0}, {"cicid": 3.0, "i94mode": 7.0}]
    got = {r.cicid: r.i94mode for r in cleaning.fill_unreported_mode(arrivals(spark, rows)).collect()}
    assert got == {1: 9, 2: 2, 3: 7}


def test_dates_decode_and_placeholders_become_null(spark):
    rows = [
        {"cicid": 1.0, "arrdate": 20545.0, "depdate": None, "dtadfile": "20160401", "dtaddto": "D/S"},
        {"cicid": 2.0, "arrdate": 20545.0, "depdate": 20550.0, "dtadfile": "20160230", "dtaddto": "99999999"},
        {"cicid": 3.0, "arrdate": 20545.0, "depdate": 20550.0, "dtadfile": None, "dtaddto": "06302016"},
    ]
    got = {r.cicid: r for r in cleaning.decode_arrival_dates(arrivals(spark, rows)).collect()}
    assert got[1].arrdate_text == "20545" and got[1].arrival_date == datetime.date(2016, 4, 1)
    assert got[1].departure_date is None and got[1].admitted_until is None
    assert got[1].added_date == datetime.date(2016, 4, 1)
    assert got[2].added_date is None and got[2].admitted_until is None
    assert got[3].admitted_until == datetime.date(2016, 6, 30)


def test_typed_demographics_fail_on_text_that_is_not_a_number(spark):
    cols = "city string, state_name string, median_age string, male_population string, female_population string, total_population string, number_of_veterans string, foreign_born string, average_household_size string, state_code string, race string, count string"
    ok = spark.createDataFrame([("A", "S", " 30.5 ", "10", None, "20", "1", "2", "2.5", "SS", "R", "5")], cols)
    row = cleaning.typed_demographics(ok).collect()[0]
    assert row.median_age == 30.5 and row.female_population is None and row["count"] == 5
    bad = spark.createDataFrame([("A", "S", "thirty", "10", None, "20", "1", "2", "2.5", "SS", "R", "5")], cols)
    with pytest.raises(Exception):
        cleaning.typed_demographics(bad).collect()


def test_sanitize_names():
    assert sanitize_name("Median Age") == "median_age"
    assert sanitize_name("Foreign-born") == "foreign-born"
    assert sanitize_name("A (b)=c-d;") == "a_bc-d"
    assert sanitize_names(["count", "city"]) == ["count", "city"]
    with pytest.raises(ValueError):
        sanitize_names(["A B", "a_b"])


def test_repeated_records_tell_copies_from_versions(spark):
    rows = [
        {"cicid": 1.0, "depdate": 5.0}, {"cicid": 1.0, "depdate": 5.0},
        {"cicid": 2.0, "depdate": 5.0}, {"cicid": 2.0, "depdate": None}, {"cicid": 2.0, "depdate": None},
        {"cicid": 3.0},
    ]
    got = {r.cicid: (r.rows, r.distinct_rows, r.copies_only) for r in cleaning.repeated_arrival_records(arrivals(spark, rows)).collect()}
    assert got == {1: (2, 1, True), 2: (3, 2, False)}


def test_late_and_misfiled_records(spark):
    rows = [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": "20160401"},
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": "20160601"},
        {"cicid": 3.0, "i94yr": 2016.0, "i94mon": 5.0, "arrdate": 20545.0, "dtadfile": None},
    ]
    got = {r.cicid: (r.late, r.misfiled, r.lag_days) for r in cleaning.late_arrival_records(arrivals(spark, rows)).collect()}
    assert got == {2: (True, False, 61), 3: (False, True, None)}


def test_quarantine_counts_each_rule_and_accepted_rows(spark):
    rows = [
        {"i94port": None, "arrdate": 10.0, "depdate": 5.0},
        {"i94port": "ZZZ", "i94bir": -1.0},
        {"i94port": "NYC", "i94bir": 30.0},
        {"i94port": "NYC", "i94bir": 130.0},
    ]
    checked = cleaning.quarantine_reasons(arrivals(spark, rows), ports(spark, ["NYC"]))
    got = {r.rule: r.rows_failed for r in cleaning.quarantine_summary(checked).collect()}
    assert got == {"missing_port": 1, "unlisted_port": 1, "departure_before_arrival": 1, "bad_age": 2, "accepted": 1}
