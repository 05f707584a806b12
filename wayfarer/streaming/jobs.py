"""Streaming ingestion of arrival records landing as Parquet files.

Every job reads the landing folder as a file stream, keeps its progress in a
checkpoint folder, and writes to a sink that makes a restart exactly-once:

* appends go to Parquet file sinks, whose commit log lets readers see each
  micro-batch's files exactly once even when a batch is replayed;
* running aggregates keep their state in the checkpoint and rewrite a small
  result table from each micro-batch's complete output, which is idempotent.

No watermark is set: late records must update old months, and the state of
every aggregate here is bounded by ports x months (or by distinct record
fingerprints for deduplication).

Jobs run with ``availableNow``: each call processes every file present, in
one micro-batch or, with ``files_per_batch``, in batches of so many files, and
stops; calling again with the same checkpoint resumes with the files that
arrived since.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.dates import day_number_to_date, yyyymmdd
from wayfarer.operators.cleaning import LATE_FILING_DAYS, listed_port_codes, row_fingerprint
from wayfarer.operators.lookup import broadcast_if_bounded
from wayfarer.schemas import ARRIVAL_COLUMNS, ARRIVAL_NAMES, ARRIVAL_SCHEMA
from wayfarer.sources.arrivals import select_declared


def arrival_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Arrival records as a stream over the Parquet files in ``landing``.

    Raises MissingColumnError if any file there lacks a declared column, which
    the stream would read as nulls. Only the files' footers are read for that.
    """
    files = spark.read.schema(ARRIVAL_SCHEMA).parquet(landing).inputFiles()
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda file: select_declared(spark.read.parquet(file), ARRIVAL_COLUMNS), files))
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_files(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return _run(stream.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint))


def _replace_each_batch(result: DataFrame, sink: str, checkpoint: str, shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Run a complete-mode aggregate, rewriting ``sink`` with the full result after every micro-batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(sink)

    return _run(result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint))


def port_filter(spark: SparkSession, landing: str, ports: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the records at listed ports to the staging sink, all 28 columns unchanged."""
    codes = broadcast_if_bounded(listed_port_codes(ports))
    stream = arrival_stream(spark, landing, files_per_batch)
    kept = stream.join(codes, stream["i94port"] == codes["airport_code"], "left_semi")
    return _append_files(kept, sink, checkpoint)


def dedup_arrivals(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append each distinct arrival row once, dropping identical copies seen in any earlier batch.

    The deduplication state holds one 96-bit fingerprint per distinct row, not the
    rows themselves; differing versions of a record id are all kept. Spark refuses
    to resume from a checkpoint whose state has keys of another kind, such as the
    256-bit digests of earlier versions: start those streams anew, with a new sink.
    """
    stream = arrival_stream(spark, landing, files_per_batch).withColumn("_fingerprint", row_fingerprint(ARRIVAL_NAMES))
    return _append_files(stream.dropDuplicates(["_fingerprint"]).drop("_fingerprint"), sink, checkpoint)


def late_record_routing(spark: SparkSession, landing: str, main_sink: str, late_sink: str, checkpoint: str, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Route records filed more than 30 days after arrival to ``late_sink`` and the rest to ``main_sink``.

    A record without a readable filing date is on time. Each sink is its own
    exactly-once file-sink query with its own checkpoint.
    """
    stream = arrival_stream(spark, landing, files_per_batch)
    lag = F.datediff(yyyymmdd(F.col("dtadfile")), day_number_to_date(F.col("arrdate")))
    late = F.coalesce(lag > LATE_FILING_DAYS, F.lit(False))
    return [
        _append_files(stream.where(~late), main_sink, f"{checkpoint}/main"),
        _append_files(stream.where(late), late_sink, f"{checkpoint}/late"),
    ]


def monthly_port_counts(spark: SparkSession, landing: str, ports: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running arrivals per (year, file month, port) for records at listed ports; late records update old months."""
    codes = broadcast_if_bounded(listed_port_codes(ports))
    stream = arrival_stream(spark, landing, files_per_batch)
    kept = stream.join(codes, stream["i94port"] == codes["airport_code"], "left_semi")
    counts = kept.groupBy(F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon"), "i94port").agg(
        F.count("*").alias("arrivals")
    )
    return _replace_each_batch(counts, sink, checkpoint)


def quality_counts(spark: SparkSession, landing: str, ports: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running data-quality counts per (year, file month): records, null ports, unlisted ports, no departure."""
    codes = broadcast_if_bounded(listed_port_codes(ports).withColumnRenamed("airport_code", "_listed"))
    stream = arrival_stream(spark, landing, files_per_batch)
    checked = stream.join(codes, stream["i94port"] == codes["_listed"], "left")
    counts = checked.groupBy(F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("i94port").isNull()).cast("bigint").alias("null_port"),
        F.count_if(F.col("i94port").isNotNull() & F.col("_listed").isNull()).cast("bigint").alias("unlisted_port"),
        F.count_if(F.col("depdate").isNull()).cast("bigint").alias("no_departure"),
    )
    return _replace_each_batch(counts, sink, checkpoint)


def top_cities(counts: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose arrivals equal the month's highest, ties kept."""
    best = F.max("arrivals").over(Window.partitionBy("i94yr", "i94mon"))
    return counts.withColumn("_best", best).where(F.col("arrivals") == F.col("_best")).drop("_best")


def most_visited_city(spark: SparkSession, landing: str, ports: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running arrivals per (month, city, state) with the month's most visited city recomputed after each batch.

    The checkpointed state holds the per-city counts (bounded by months x port
    cities); after every micro-batch the sink is rewritten with the ranking of
    the complete counts.
    """
    cities = broadcast_if_bounded(ports.select("airport_code", "city", "state_code").distinct())
    stream = arrival_stream(spark, landing, files_per_batch)
    located = stream.join(cities, stream["i94port"] == cities["airport_code"], "inner")
    counts = located.groupBy(
        F.col("i94yr").cast("int").alias("i94yr"), F.col("i94mon").cast("int").alias("i94mon"), "city", "state_code"
    ).agg(F.count("*").alias("arrivals"))
    return _replace_each_batch(counts, sink, checkpoint, shape=top_cities)


def sink_rows(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """The committed content of a sink folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(sink)
