"""UTC timestamp expressions. They use epoch arithmetic, so they are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    concat,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}"


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        microseconds=1
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(moment)))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(time: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of ``period_micros`` from the epoch to ``time``, rounded down."""
    return floor_div(unix_micros(time), period_micros)


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_micros(epoch_hour * HOUR)


def floor_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return hour_start(period_number(time, HOUR))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(period_number(time, DAY))


def add_hours(time: Column | str, hours: int) -> Column:
    """Shift ``time`` by a number of elapsed hours."""
    return timestamp_micros(unix_micros(time) + hours * HOUR)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def from_epoch_ms(millis: Column) -> Column:
    """Convert an exchange's epoch milliseconds to a timestamp."""
    return timestamp_millis(millis.cast("long"))


def parse_second(text: Column) -> Column:
    """Parse a UTC timestamp formatted exactly like ``2024-08-05 13:00:00``, or return null."""
    return when(
        text.rlike(rf"\A{_DATE} {_TIME}\z"), try_to_timestamp(concat(text, lit("Z")))
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp like ``2024-08-05T13:00:00Z``, with optional milliseconds, or return null."""
    return when(
        text.rlike(rf"\A{_DATE}T{_TIME}(\.\d{{3}})?Z\z"), try_to_timestamp(text)
    )


def format_utc(time: Column | str, pattern: str) -> Column:
    """Format ``time`` in UTC using the en-US locale.

    Uses the JSON writer because it accepts a time zone, whereas ``date_format`` always uses the session's.
    """
    json_array = to_json(
        array(time), {"timestampFormat": pattern, "timeZone": "UTC", "locale": "en-US"}
    )
    return when(isnotnull(time), btrim(json_array, lit('["]')))


def format_second(time: Column | str) -> Column:
    """Format ``time`` to second precision, e.g. ``2024-08-05 13:47:10``."""
    return format_utc(time, "yyyy-MM-dd HH:mm:ss")


def format_display(time: Column | str) -> Column:
    """Format ``time`` for display, e.g. ``August 05, 2024 at 01:00 PM``."""
    return format_utc(time, "MMMM dd, yyyy 'at' hh:mm a")
