"""Time-window predicates and calendar arithmetic on TIMESTAMP_NTZ samples.

Bounds are literals of the column's own type, so Catalyst folds them and the
Parquet scan receives them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(day: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for midnight of ``day`` (or the given instant)."""
    if isinstance(day, dt.datetime):
        text = day.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = day.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


def since(col: str | Column, start: dt.date) -> Column:
    """``col >= start 00:00``: a trailing window with no upper bound."""
    return F.col(col) >= ntz(start) if isinstance(col, str) else col >= ntz(start)


def day_range(col: str | Column, first_day: dt.date, last_day: dt.date) -> Column:
    """Calendar days ``first_day`` to ``last_day`` inclusive, gap free: [first 00:00, last+1 00:00)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(first_day)) & (c < ntz(last_day + dt.timedelta(days=1)))


def utc_day_bounds_in_zone(first_day: dt.date, last_day: dt.date, zone: str) -> tuple[Column, Column]:
    """UTC wall-clock bounds of local calendar days ``first_day``..``last_day`` in ``zone``.

    The bounds are computed by Spark's ``convert_timezone`` on literals, so the
    daylight-saving rules are Spark's and the result folds to constants.
    """
    lo = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz(first_day))
    hi = F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz(last_day + dt.timedelta(days=1)))
    return lo, hi


def local_date(col: str | Column, zone: str) -> Column:
    """Calendar date in ``zone`` of a UTC wall-clock TIMESTAMP_NTZ."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), c))


def week_start(col: str | Column) -> Column:
    """Monday of the ISO week containing the date of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def floor_minutes(col: str | Column, minutes: int) -> Column:
    """Truncate a TIMESTAMP_NTZ down to a multiple of ``minutes`` within its day."""
    c = F.col(col) if isinstance(col, str) else col
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    bucket = (minute_of_day - minute_of_day % minutes).cast("int")
    return F.timestamp_add("MINUTE", bucket, F.to_date(c).cast("timestamp_ntz"))
