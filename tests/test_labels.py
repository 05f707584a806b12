"""Code-list parsing on hand-written lines, including malformed and odd ones.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import pytest

from wayfarer.operators import labels

TAB = "\t"


@pytest.fixture()
def lines(spark):
    rows = [
        ("countries", 1, "country_code =country_name"),
        ("countries", 2, "687 =  'ARGENTINA '"),
        ("countries", 3, "245 =  'CHINA, PRC'"),
        ("countries", 4, "574 =  'INVALID: CANADA'"),
        ("countries", 5, ""),
        ("countries", 6, "   "),
        ("countries", 7, "136 =  'Collapsed (X)'"),
        ("countries", 8, "157 =  'No Country Code (157)'"),
        ("countries", 9, "245 =  'DUPLICATE'"),
        ("states", 1, "'AL'='ALABAMA'"),
        ("states", 2, "'99'='OTHER, UNKNOWN'"),
        ("ports", 1, f"'airport_code'{TAB}={TAB}'port city, state code'"),
        ("ports", 2, f"'ALC'{TAB}={TAB}'ALCAN, AK '"),
        ("ports", 3, f"'LIA'{TAB}={TAB}'LITTLE ROCK, AR (BPS)'"),
        ("ports", 4, f"'BLT'{TAB}={TAB}'PACIFIC, HWY. STATION, CA '"),
        ("ports", 5, "stray text"),
        ("ports", 6, f"'INT'{TAB}={TAB}'INT''L FALLS, MN'"),
        ("ports", 7, f"'DUR'{TAB}={TAB}'LOUIS BOTHA, SOUTH AFRICA'"),
        ("ports", 8, f"'060'{TAB}={TAB}'No PORT Code (60)'"),
        ("ports", 9, f"'CP '{TAB}={TAB}'No PORT Code (CP)'"),
        ("ports", 10, f"'EQ'{TAB}={TAB}'A=B, XY'"),
        ("modes", 1, f"1 ={TAB}'Air' "),
        ("modes", 2, f"9 ={TAB}'Not reported'  ;"),
        ("visas", 1, "1 =  Business"),
        ("visas", 2, "3 =  Student "),
    ]
    return spark.createDataFrame(rows, "list_name string, line_no int, value string")


def test_countries_keep_codes_and_turn_commas_into_spaces(lines):
    got = {r.line_no: (r.country_code, r.country_name) for r in labels.parse_country_labels(lines).collect()}
    assert got == {
        2: ("687", "ARGENTINA"),
        3: ("245", "CHINA  PRC"),
        4: ("574", "INVALID: CANADA"),
        7: ("136", "Collapsed (X)"),
        8: ("157", "No Country Code (157)"),
        9: ("245", "DUPLICATE"),
    }


def test_states_first_line_is_data(lines):
    got = {r.line_no: (r.state_id, r.state_name) for r in labels.parse_state_labels(lines).collect()}
    assert got == {1: ("AL", "ALABAMA"), 2: ("99", "OTHER  UNKNOWN")}


def test_ports_follow_the_one_comma_rule(lines):
    got = {r.line_no: (r.airport_code, r.city, r.state_code) for r in labels.parse_port_labels(lines).collect()}
    assert got == {
        2: ("ALC", "ALCAN", "AK"),
        3: ("LIA", "LITTLE ROCK", "AR(BPS)"),
        4: ("BLT", "PACIFIC", None),
        6: ("INT", "INTL FALLS", "MN"),
        7: ("DUR", "LOUIS BOTHA", "SOUTHAFRICA"),
        8: ("060", "No PORT Code (60)", None),
        9: ("CP", "No PORT Code (CP)", None),
        10: ("EQ", "A=B", "XY"),
    }


def test_enum_labels_drop_terminator_and_accept_unquoted(lines):
    got = {(r.list_name, r.line_no): (r.code, r.label) for r in labels.parse_enum_labels(lines).collect()}
    assert got == {
        ("modes", 1): ("1", "Air"),
        ("modes", 2): ("9", "Not reported"),
        ("visas", 1): ("1", "Business"),
        ("visas", 2): ("3", "Student"),
    }


def test_malformed_lines_are_reported_and_later_lines_survive(lines):
    bad = [(r.list_name, r.line_no, r.value) for r in labels.reject_malformed_labels(lines).collect()]
    assert bad == [("ports", 5, "stray text")]
    assert any(r.line_no == 10 for r in labels.parse_port_labels(lines).collect())


def test_line_kinds_add_up(lines):
    counts = {r.list_name: r for r in labels.line_kind_counts(lines, ["countries", "ports", "states", "modes", "visas"]).collect()}
    assert (counts["countries"].parsed, counts["countries"].blank, counts["countries"].header) == (6, 2, 1)
    assert (counts["ports"].parsed, counts["ports"].rejected, counts["ports"].header) == (8, 1, 1)
    totals = {r.list_name: r[0] for r in lines.groupBy("list_name").count().select("count", "list_name").collect()}
    for name, row in counts.items():
        assert row.parsed + row.rejected + row.blank + row.header == totals[name]


def test_classify_codes(lines):
    got = {(r.list_name, r.code): r.status for r in labels.classify_codes(lines).collect()}
    assert got[("countries", "574")] == "invalid"
    assert got[("countries", "136")] == "collapsed"
    assert got[("countries", "157")] == "unassigned"
    assert got[("countries", "687")] == "valid"
    assert got[("ports", "060")] == "unassigned"
    assert got[("ports", "ALC")] == "valid"
