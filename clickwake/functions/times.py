"""Tracker timestamp parsing and windowing. Dates and windows are UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.scalars import is_full_match, parse_integer_between

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_SERVER_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_MAX_CLIENT_MILLIS = 9_999_999_999_999


def parse_server_time(text: Column) -> Column:
    """Parse a valid UTC timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(
        is_full_match(text, _SERVER_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_client_millis(text: Column) -> Column:
    """Parse epoch milliseconds of up to 13 digits, which rejects micro- and nanosecond values."""
    return parse_integer_between(text, 1, _MAX_CLIENT_MILLIS)


def window_index(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Return the index of the tumbling window containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def window_end(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Return the exclusive end of the epoch-aligned window containing the timestamp."""
    return F.timestamp_seconds(
        (window_index(timestamp, window_seconds) + 1) * window_seconds
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def gap_exceeds(start: Column | str, end: Column | str, seconds: float) -> Column:
    """Return whether ``end`` is more than ``seconds`` after ``start``."""
    return micros_between(start, end) > int(seconds * 1_000_000)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def format_utc_date(timestamp: Column | str, separator: str = "-") -> Column:
    """Format the UTC date as ``yyyy-MM-dd``, optionally with a different separator."""
    return F.translate(utc_date(timestamp).cast("string"), "-", separator)


def archive_partition_values(timestamp: Column | str) -> dict[str, Column]:
    """Return the archive partition columns ``days``, ``hours`` and ``ten_min``, e.g. 20240503, 07 and 40."""
    hour = F.pmod(window_index(timestamp, HOUR), 24)
    minute = F.pmod(window_index(timestamp, 10 * MINUTE), 6) * 10
    return {
        "days": format_utc_date(timestamp, separator=""),
        "hours": F.lpad(hour.cast("string"), 2, "0"),
        "ten_min": F.lpad(minute.cast("string"), 2, "0"),
    }
