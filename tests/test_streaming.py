"""Streaming jobs: a restart from the checkpoint neither loses nor repeats a record.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.schemas import ARRIVAL_SCHEMA
from wayfarer.sources.arrivals import MissingColumnError
from wayfarer.streaming import jobs as streams
from tests.conftest import bag
from tests.test_cleaning import arrivals


def deliveries(spark):
    first = [{"cicid": float(i), "i94yr": 2016.0, "i94mon": 1.0 + i % 3, "i94port": ["NYC", "LAX", None, "ZZZ"][i % 4], "depdate": None if i % 5 == 0 else 1.0} for i in range(40)]
    copies = first[:6]
    second = [{"cicid": float(i), "i94yr": 2016.0, "i94mon": 1.0, "i94port": "NYC"} for i in range(40, 50)] + copies
    return arrivals(spark, first), arrivals(spark, second)


def ports(spark):
    return spark.createDataFrame([(1, "NYC", "NEW YORK", "NY"), (2, "LAX", "LOS ANGELES", "CA"), (3, "NYC", "NEW YORK", "NY")], "line_no int, airport_code string, city string, state_code string")


def land_and_run(spark, scratch, run):
    landing = os.path.join(scratch, "landing")
    for part in deliveries(spark):
        part.repartition(3).write.mode("append").parquet(landing)
        run(landing)


def test_port_filter_is_exactly_once_across_a_restart(spark, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land_and_run(spark, scratch, lambda landing: streams.port_filter(spark, landing, ports(spark), sink, ckpt))
    first, second = deliveries(spark)
    everything = first.unionByName(second)
    want = everything.where(F.col("i94port").isin("NYC", "LAX"))
    assert bag(streams.sink_rows(spark, sink, ARRIVAL_SCHEMA).collect()) == bag(want.collect())


def test_dedup_drops_copies_from_earlier_batches(spark, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land_and_run(spark, scratch, lambda landing: streams.dedup_arrivals(spark, landing, sink, ckpt))
    first, second = deliveries(spark)
    assert bag(streams.sink_rows(spark, sink, ARRIVAL_SCHEMA).collect()) == bag(first.unionByName(second).distinct().collect())


def test_running_counts_equal_the_batch_counts(spark, scratch):
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    land_and_run(spark, scratch, lambda landing: streams.quality_counts(spark, landing, ports(spark), sink, ckpt))
    first, second = deliveries(spark)
    everything = first.unionByName(second)
    want = everything.groupBy(F.col("i94yr").cast("int"), F.col("i94mon").cast("int")).agg(
        F.count("*"), F.count_if(F.col("i94port").isNull()), F.count_if(F.col("i94port") == "ZZZ"), F.count_if(F.col("depdate").isNull())
    )
    assert bag(streams.sink_rows(spark, sink).collect()) == bag(want.collect())


def test_late_records_go_to_their_own_sink_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    main, late, ckpt = (os.path.join(scratch, n) for n in ("main", "late", "ckpt"))
    first = arrivals(spark, [
        {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": "20160401"},
        {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": "20160601"},
    ])
    second = arrivals(spark, [
        {"cicid": 3.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": None},
        {"cicid": 4.0, "i94yr": 2016.0, "i94mon": 4.0, "arrdate": 20545.0, "dtadfile": "20160502"},
    ])
    for part in (first, second):
        part.write.mode("append").parquet(landing)
        streams.late_record_routing(spark, landing, main, late, ckpt)
    assert sorted(r.cicid for r in streams.sink_rows(spark, main, ARRIVAL_SCHEMA).collect()) == [1.0, 3.0]
    assert sorted(r.cicid for r in streams.sink_rows(spark, late, ARRIVAL_SCHEMA).collect()) == [2.0, 4.0]


def test_most_visited_city_is_recomputed_as_records_arrive(spark, scratch):
    landing = os.path.join(scratch, "landing")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    waves = [
        [{"i94yr": 2016.0, "i94mon": 1.0, "i94port": "NYC"}] * 2 + [{"i94yr": 2016.0, "i94mon": 1.0, "i94port": "LAX"}],
        [{"i94yr": 2016.0, "i94mon": 1.0, "i94port": "LAX"}] * 2,
    ]
    results = []
    for wave in waves:
        arrivals(spark, wave).write.mode("append").parquet(landing)
        streams.most_visited_city(spark, landing, ports(spark), sink, ckpt)
        results.append(sorted((r.city, r.arrivals) for r in streams.sink_rows(spark, sink).collect()))
    assert results == [[("NEW YORK", 2)], [("LOS ANGELES", 3)]]


def test_every_landed_file_must_have_all_columns(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first, second = deliveries(spark)
    first.coalesce(1).write.parquet(landing)
    assert streams.arrival_stream(spark, landing).columns == first.columns
    second.drop("depdate").coalesce(1).write.mode("append").parquet(landing)
    first.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(MissingColumnError):
        streams.arrival_stream(spark, landing)


def test_dedup_compares_values_and_keeps_only_fingerprints(spark, scratch):
    """Zero has one value whatever its sign, a null is told apart from its neighbour's, and the state holds 12 bytes a row."""
    landing, sink, ckpt = (os.path.join(scratch, n) for n in ("landing", "sink", "ckpt"))
    rows = arrivals(spark, [{"cicid": 1.0, "count": 0.0}, {"cicid": 1.0, "count": -0.0}, {"cicid": 2.0, "i94yr": 5.0}, {"cicid": 2.0, "i94mon": 5.0}])
    rows.coalesce(1).write.parquet(landing)
    streams.dedup_arrivals(spark, landing, sink, ckpt)
    assert sorted(r.cicid for r in streams.sink_rows(spark, sink, ARRIVAL_SCHEMA).collect()) == [1.0, 2.0, 2.0]
    state = spark.read.format("statestore").load(ckpt).select("key._fingerprint.*")
    assert [kind for _, kind in state.dtypes] == ["bigint", "int"] and state.count() == 3
