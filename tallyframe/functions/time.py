"""Calendar helpers that give the same answer whatever the session time zone.

Timestamps are instants; the jobs bucket them by UTC calendar. Going through
epoch seconds keeps the arithmetic inside generated code and independent of
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Monday of the week of a date (ISO weeks start on Monday)."""
    # dayofweek: Sunday = 1 .. Saturday = 7; days since Monday = (dow + 5) % 7.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour that holds a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
