"""General building blocks: filters, renames, counts, SQL over named frames, model table DDL.

All rows built here are made up for the tests.
"""

from __future__ import annotations

from wayfarer.operators import catalog, relational
from wayfarer.schemas import MODEL_DDL


def test_filters_renames_and_counts(spark):
    df = spark.createDataFrame([("US", "a"), ("us", None), (None, "c")], "iso string, name string")
    assert [r.name for r in relational.filter_equals(df, "iso", "US").collect()] == ["a"]
    assert [r.iso for r in relational.filter_is_null(df, "name").collect()] == ["us"]
    assert relational.drop_missing_codes(df, ["iso", "name"]).count() == 1
    assert relational.project_rename(df, {"name": "airport_name"}).columns == ["airport_name"]
    assert relational.count_rows(df).collect()[0].rows == 3
    assert tuple(relational.count_nulls(df, ["iso", "name"]).collect()[0]) == (1, 1)


def test_sql_over_named_frames_semi_join(spark):
    arrivals = spark.createDataFrame([("NYC",), ("NYC",), ("ZZZ",), (None,)], "i94port string")
    ports = spark.createDataFrame([("NYC",), ("NYC",)], "airport_code string")
    out = relational.sql_over_views(
        spark, "SELECT * FROM arrivals WHERE i94port IN (SELECT airport_code FROM ports)", arrivals=arrivals, ports=ports
    )
    assert [r.i94port for r in out.collect()] == ["NYC", "NYC"]
    assert not spark.catalog.tableExists("arrivals")


def test_sql_over_named_frames_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("arrivals")
    frame = spark.createDataFrame([("b",), ("a",), ("c",)], "port string")
    out = relational.sql_over_views(spark, "WITH kept AS (SELECT * FROM arrivals WHERE port < 'c') SELECT * FROM kept ORDER BY port DESC;", arrivals=frame)
    assert [r.port for r in out.collect()] == ["b", "a"]
    assert spark.table("arrivals").count() == 3 and not [t for t in spark.catalog.listTables() if t.name.startswith("_frame")]
    spark.catalog.dropTempView("arrivals")


def test_model_tables_are_created_typed_and_dropped(spark, scratch):
    catalog.create_model_tables(spark, "model_ddl_t", scratch, MODEL_DDL)
    schema = spark.table("model_ddl_t.immigrations").schema
    assert schema["admnum"].dataType.simpleString() == "bigint" and schema["arrdate"].dataType.simpleString() == "string"
    assert spark.table("model_ddl_t.state").schema["median_age"].dataType.simpleString() == "double"
    catalog.create_model_tables(spark, "model_ddl_t", scratch, MODEL_DDL)
    for name in MODEL_DDL:
        catalog.drop_model_table(spark, "model_ddl_t", name)
        assert not spark.catalog.tableExists(f"model_ddl_t.{name}")
