"""Readers and writers: round trips keep rows and types; overwrite, create-only and partition modes behave.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import plan_text
from wayfarer.plans import pipeline
from wayfarer.sources import arrivals as arrivals_source
from wayfarer.sources import codelists, delimited, sinks
from wayfarer.sources.arrivals import MissingColumnError
from tests.test_cleaning import arrivals


def test_code_list_text_handles_every_line_ending(spark, scratch):
    folder = os.path.join(scratch, "lists")
    os.makedirs(folder)
    with open(os.path.join(folder, "crlf.txt"), "w", newline="") as fh:
        fh.write("a = 'x'\r\n\r\n b\t= 'y' ")
    with open(os.path.join(folder, "lf.txt"), "w", newline="") as fh:
        fh.write("1 = one\n2 = two\n")
    with open(os.path.join(folder, "cr.txt"), "w", newline="") as fh:
        fh.write("p\rq")
    got = sorted(tuple(r) for r in codelists.read_code_list_text(spark, folder).collect())
    assert got == [
        ("cr", 1, "p"), ("cr", 2, "q"),
        ("crlf", 1, "a = 'x'"), ("crlf", 2, ""), ("crlf", 3, " b\t= 'y' "),
        ("lf", 1, "1 = one"), ("lf", 2, "2 = two"),
    ]


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark, scratch):
    rows = [("a, b", ' "q" ', None, "padded  "), ("plain", "x;y", "", "z")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    path = os.path.join(scratch, "csv")
    sinks.write_csv(df.coalesce(1), path)
    back = delimited.read_csv_with_header(spark, path)
    assert back.columns == ["c1", "c2", "c3", "c4"]
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == ("a, b", ' "q" ', None, "padded  ")
    assert got[1][:2] == ("plain", "x;y") and got[1][3] == "z"
    headerless = delimited.read_headerless_csv(spark, path).collect()
    assert len(headerless) == 3 and tuple(headerless[0]) == ("c1", "c2", "c3", "c4")


def test_headerless_csv_with_names_keeps_all_fields_after_a_short_first_line(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w") as fh:
        fh.write('a\n"b ""x""",2,3\nc,4\n')
    got = delimited.read_headerless_csv(spark, path, columns=["k", "m", "n"])
    assert [tuple(r) for r in got.collect()] == [("a", None, None), ('b "x"', "2", "3"), ("c", "4", None)]


def test_semicolon_csv_keeps_non_ascii(spark, scratch):
    df = spark.createDataFrame([("Zürich", "a;b")], "city string, note string")
    path = os.path.join(scratch, "semi")
    sinks.write_csv(df, path, sep=";")
    assert [tuple(r) for r in delimited.read_semicolon_csv(spark, path).collect()] == [("Zürich", "a;b")]


def test_create_only_refuses_an_existing_folder_and_overwrite_replaces(spark, scratch):
    path = os.path.join(scratch, "pq")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    sinks.write_parquet_create_only(first, path)
    with pytest.raises(Exception):
        sinks.write_parquet_create_only(spark.createDataFrame([(9,)], "x int"), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]
    sinks.write_parquet_overwrite(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]


def test_monthly_refresh_replaces_only_the_named_month(spark, scratch):
    path = os.path.join(scratch, "months")
    base = spark.createDataFrame([(2016, 1, "a"), (2016, 2, "b"), (2016, 2, "c")], "i94yr int, i94mon int, v string")
    sinks.write_monthly_partitions(base, path)
    sinks.write_monthly_partitions(spark.createDataFrame([(2016, 2, "z")], "i94yr int, i94mon int, v string"), path, replace_all=False)
    sinks.write_monthly_partitions(spark.createDataFrame([(2016, 2, "z")], "i94yr int, i94mon int, v string"), path, replace_all=False)
    got = sorted((r.i94mon, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "z")]
    plan = plan_text(spark.read.parquet(path).where("i94mon = 2"))
    assert "PartitionFilters: [isnotnull(i94mon" in plan


def test_checked_read_fails_on_a_missing_declared_column(spark, scratch):
    path = os.path.join(scratch, "arr")
    df = arrivals(spark, [{"cicid": 1.0, "i94port": "NYC"}])
    df.withColumnRenamed("cicid", "CICID").withColumn("extra", df["i94port"]).write.parquet(path)
    back = arrivals_source.read_arrivals_checked(spark, path)
    assert back.columns[0] == "cicid" and back.collect()[0].cicid == 1.0
    broken = os.path.join(scratch, "broken")
    df.drop("visatype").write.parquet(broken)
    with pytest.raises(MissingColumnError):
        arrivals_source.read_arrivals_checked(spark, broken)


def test_staging_catalog_registers_and_drops_without_losing_files(spark, lake_root, scratch):
    from wayfarer.plans.lake import Lake

    staged = os.path.join(scratch, "staging")
    counts = {r.dataset: r.rows for r in pipeline.stage_sources(spark, Lake(spark, lake_root), staged).collect()}
    assert len(counts) == 9
    registered = {r.table_name: r.rows for r in pipeline.register_staging_catalog(spark, staged, namespace="staging_t").collect()}
    assert registered == {f"staging_{k}": v for k, v in counts.items()}
    assert spark.table("staging_t.staging_immigration").schema["cicid"].dataType.simpleString() == "double"
    dropped = pipeline.drop_staging_tables(spark, staged, namespace="staging_t").collect()
    assert all(not r.registered for r in dropped)
    assert {r.table_name: r.rows for r in dropped} == registered
    again = pipeline.drop_staging_tables(spark, staged, namespace="staging_t").collect()
    assert len(again) == 9


def test_insert_select_appends_and_leaves_other_columns_null(spark, scratch):
    from wayfarer.operators import model

    staged = arrivals(spark, [{"cicid": 1.0, "i94mon": 3.0, "visatype": "B2"}, {"cicid": 2.0, "i94mon": 3.0}])
    got = pipeline.insert_select_append(spark, model.fact_immigrations(staged, all_columns=True), scratch, namespace="append_t").collect()
    assert [(r.i94mon, r.rows, r.null_visatype) for r in got] == [(3, 4, 4)]


def test_registering_a_table_binds_by_name_and_fails_on_a_missing_column(spark, scratch):
    from wayfarer.operators import catalog

    path = os.path.join(scratch, "ports")
    spark.createDataFrame([("NYC", "NEW YORK")], "Airport_Code string, city string").write.parquet(path)
    catalog.create_namespace(spark, "bind_t", os.path.join(scratch, "_bind_t"))
    catalog.register_external_table(spark, "bind_t", "ports", [("airport_code", "string"), ("city", "string")], path)
    assert [tuple(r) for r in spark.table("bind_t.ports").collect()] == [("NYC", "NEW YORK")]
    with pytest.raises(MissingColumnError):
        catalog.register_external_table(spark, "bind_t", "ports2", [("airport_code", "string"), ("state_code", "string")], path)
    assert not spark.catalog.tableExists("bind_t.ports2")


def test_ordinary_csv_with_doubled_quotes_and_short_lines(spark, scratch):
    folder = os.path.join(scratch, "airports")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('id,name,code\n1,"The ""Big"" field, north",NA\n2,short\n')
    got = sorted(tuple(r) for r in delimited.read_csv_with_header(spark, folder).collect())
    assert got == [("1", 'The "Big" field, north', "NA"), ("2", "short", None)]


def test_blank_last_line_of_a_code_list_is_kept(spark, scratch):
    folder = os.path.join(scratch, "lists")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.txt"), "w", newline="") as fh:
        fh.write("x = 1\n\n")
    assert sorted(tuple(r) for r in codelists.read_code_list_text(spark, folder).collect()) == [("x", 1, "x = 1"), ("x", 2, "")]


def test_files_of_a_month_follow_its_size_not_the_tasks(spark, scratch):
    rows = spark.range(1200, numPartitions=8).selectExpr("2016 AS i94yr", "cast(id % 3 AS int) AS i94mon", "id")
    sinks.write_monthly_partitions(rows, f"{scratch}/months")
    files = [f for _, _, names in os.walk(f"{scratch}/months") for f in names if f.endswith(".parquet")]
    assert len(files) <= 6
