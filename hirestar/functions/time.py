"""Time literals and the date helpers of the run clock.

A run never reads the wall clock: ``as_of`` is always an argument.  Literals
are built from text so they mean the same wall-clock time whatever the time
zone of the Python process or the Spark session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_lit(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def month_id(date_col: Column) -> Column:
    """yyyyMM of a date, as an int (the serving tables' month partition)."""
    return F.date_format(date_col, "yyyyMM").cast("int")
