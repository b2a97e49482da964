"""Date and time expressions. Warehouse timestamps are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    localtimestamp,
    substring_index,
    to_date,
    trunc,
)

TIMESTAMP = "timestamp_ntz"

# Sentinels: the high-water mark of a table with no timestamps, and the end date of a current SCD version.
BEGINNING_OF_TIME = "1900-01-01"
END_OF_TIME = "9999-12-31"


def timestamp_or_now(value: datetime | date | str | None = None) -> Column:
    """Return `value` as a timestamp literal, defaulting to the current timestamp (evaluated once per query)."""
    if value is None:
        return localtimestamp()
    return lit(str(value)).cast(TIMESTAMP)


def fill_null_timestamp(timestamp: Column) -> Column:
    """Replace null timestamps with `BEGINNING_OF_TIME`, preserving the column's type."""
    return coalesce(timestamp, to_date(lit(BEGINNING_OF_TIME)))


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, for clients such as pandas that cannot represent `END_OF_TIME`."""
    return substring_index(col(timestamp_col).cast("string"), ".", 1)
