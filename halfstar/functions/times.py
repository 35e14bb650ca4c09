"""Calendar features derived from timestamps in epoch seconds.

They use only date arithmetic, so results are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
    year,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_DAY = 86400


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor(col(ts_col) / SECONDS_PER_DAY).try_cast("int"))


def utc_year(ts_col: str) -> Column:
    """Return the UTC year of the timestamp."""
    return year(utc_date(ts_col))


def midnight_seconds(date_col: Column | str) -> Column:
    """Return the start of a UTC date in epoch seconds."""
    return unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def nearest_month(ts_col: str) -> Column:
    """Round the timestamp to the nearest UTC month start. The exact midpoint of a month rounds up."""
    month_start = trunc(utc_date(ts_col), "month")
    next_month_start = add_months(month_start, 1)
    midpoint = (midnight_seconds(month_start) + midnight_seconds(next_month_start)) / 2
    return when(col(ts_col) >= midpoint, next_month_start).otherwise(month_start)


def minute_start(ts_col: str) -> Column:
    """Round epoch seconds down to the minute and return a timestamp column."""
    return timestamp_seconds(col(ts_col) - pmod(ts_col, lit(SECONDS_PER_MINUTE)))
