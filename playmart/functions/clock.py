"""Conversions between epoch milliseconds and calendar values, in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, hour, month, weekofyear, year

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# The maximum supported timestamp: the last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def millis_to_timestamp(millis: str) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ, truncated to seconds; null if out of range."""
    return expr(
        f"{_EPOCH_SQL} + try_multiply(INTERVAL '1' SECOND, ({millis}) DIV {SECOND_MS})"
    )


def epoch_millis(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds."""
    return expr(f"timestampdiff(MILLISECOND, {_EPOCH_SQL}, {timestamp})")


def utc_date(millis: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return expr(f"date_from_unix_date(CAST({millis} DIV {DAY_MS} AS INT))")


def week_start(column: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the Monday of its week."""
    return expr(f"trunc(CAST({column} AS DATE), 'WEEK')")


def month_start(column: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return expr(f"trunc(CAST({column} AS DATE), 'MONTH')")


def weekday_text(column: str) -> Column:
    """Return the weekday in the time dimension's format: '0' for Sunday to '6' for Saturday."""
    return expr(f"CAST(dayofweek({column}) - 1 AS STRING)")


def calendar_fields(timestamp: str) -> dict[str, Column]:
    """Return the time dimension attributes. `week` is the ISO week, but `year` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp).cast("string"),
        "year": year(timestamp),
        "weekday": weekday_text(timestamp),
    }
