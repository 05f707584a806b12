"""Decoding of the arrival record's coded dates.

Arrival and departure days are counted from 1960-01-01 and stored as doubles;
``dtadfile`` is ``YYYYMMDD`` text and ``dtaddto`` is ``MMDDYYYY`` text, both
possibly holding placeholders such as ``D/S`` or ``99999999``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_ZERO = datetime.date(1960, 1, 1)


def day_number_to_date(c: Column) -> Column:
    """1960-01-01 plus ``c`` days; null stays null."""
    return F.date_add(F.lit(DAY_ZERO), c.cast("int"))


def whole_number_text(c: Column) -> Column:
    """A whole-number double as text without decimals (20545.0 gives '20545')."""
    return c.cast("bigint").cast("string")


def yyyymmdd(c: Column) -> Column:
    """``YYYYMMDD`` text as a date; null when it is not a real date."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def mmddyyyy(c: Column) -> Column:
    """``MMDDYYYY`` text as a date; null when it is not a real date."""
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))
