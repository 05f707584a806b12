"""Visitors present per destination state and day, by a sweep over arrivals and departures."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import DAY_ZERO
from wayfarer.operators.cleaning import UNKNOWN_STATE
from wayfarer.operators.lookup import broadcast_if_bounded


def visitors_present_by_state(fact: DataFrame, states: DataFrame, year: int = 2016) -> DataFrame:
    """For every state in the fact and day of ``year``: ``state_id, day, present, no_departure``.

    A visitor is present from the day of arrival to that of departure. One
    without a departure isn't counted as present but, from the day of arrival
    on, in ``no_departure``.

    Each stay adds one at its start and takes one off after its end; a running
    sum over these changes gives the visitors of a day. The changes are summed
    up by state and day first, so there are at most a year's days for each
    state, however long people stay.
    """
    first = (datetime.date(year, 1, 1) - DAY_ZERO).days
    last = (datetime.date(year, 12, 31) - DAY_ZERO).days
    stays = fact.groupBy("i94addr", F.col("arrdate").cast("int").alias("start"), F.col("depdate").cast("int").alias("end")).agg(F.count("*").alias("n"))
    listed = broadcast_if_bounded(states.select(F.col("state_id").alias("_listed")).where("_listed is not null").distinct())
    stays = stays.join(listed, F.col("i94addr") == F.col("_listed"), "left").withColumn("state_id", F.coalesce("_listed", F.lit(UNKNOWN_STATE)))

    left, none = F.col("end").isNotNull() & (F.col("end") >= F.col("start")), F.lit(0).cast("bigint")
    change = lambda day, present, open_: F.struct(day.alias("day_no"), present.alias("present"), open_.alias("no_departure"))
    start = F.greatest("start", F.lit(first))
    changes = F.array(
        change(start, F.when(left, F.col("n")).otherwise(none), F.when(F.col("end").isNull(), F.col("n")).otherwise(none)),
        change(F.greatest(F.col("end") + 1, F.lit(first)), F.when(left, -F.col("n")).otherwise(none), none),
    )
    changes = stays.select("state_id", F.inline(changes)).where(F.col("day_no") <= last)
    changes = changes.groupBy("state_id", "day_no").agg(F.sum("present").alias("present"), F.sum("no_departure").alias("no_departure"))

    calendar = stays.select("state_id").distinct().select("state_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day_no"))
    so_far = Window.partitionBy("state_id").orderBy("day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, ["state_id", "day_no"], "left").select(
        "state_id", F.date_add(F.lit(DAY_ZERO), F.col("day_no")).alias("day"),
        F.coalesce(F.sum("present").over(so_far), none).alias("present"), F.coalesce(F.sum("no_departure").over(so_far), none).alias("no_departure"))
