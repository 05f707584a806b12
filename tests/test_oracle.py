"""Every library query with checking SQL returns exactly what the SQL states, on the smallest and the odd lake."""

from __future__ import annotations

import os

import duckdb
import pytest

from wayfarer.plans import jobs, runs, sqlfiles
from wayfarer.schemas import RAW_TABLES
from tests.conftest import bag



def library_job(name):
    """The job of that name defined in the library's job modules, if any."""
    for module in (jobs, runs):
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", None) == module.__name__:
            return fn
    return None


LIBRARY_QUERIES = sorted(n for n in sqlfiles.oracle_queries() if library_job(n) is not None)


# The smallest lake, and a small lake with nulls, repeated rows and repeated keys.
LAKES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_dir):
    cons = {}
    for lake in LAKES:
        con = duckdb.connect()
        for t in [*RAW_TABLES, "admissions"]:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, lake)}/{t}.parquet')")
        cons[lake] = con
    return cons


@pytest.mark.parametrize("lake", LAKES)
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_checking_sql(spark, data_dir, ducks, name, lake):
    df = library_job(name)(spark, os.path.join(data_dir, lake))
    rel = ducks[lake].sql(sqlfiles.query_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(df.collect()) == bag(rel.fetchall())
