"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    struct,
    timestamp_micros,
    to_csv,
    trunc,
    try_multiply,
    try_subtract,
    unix_date,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
GRAINS = ("hour", "day", "week", "month")

# Wire format for sale timestamps: UTC, microsecond precision and no time zone suffix.
WIRE_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(value: date | datetime) -> datetime:
    """Return a timezone-aware datetime, treating dates as midnight and naive values as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Return the result of `as_utc` as a timestamp literal."""
    return lit(as_utc(value))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def first_day(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its "day", "week" (Monday) or "month"."""
    return day if grain == "day" else trunc(day, grain)


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day, week or month, returning null on underflow."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if grain == "hour":
        return timestamp_micros(
            try_multiply(time_bucket(timestamp, HOUR), lit(micros(HOUR)))
        )
    return timestamp_micros(
        try_multiply(unix_date(first_day(utc_date(timestamp), grain)), lit(micros(DAY)))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds, saturating on 64-bit overflow."""
    start = unix_micros(start)
    end = unix_micros(end)
    return coalesce(
        try_subtract(end, start),
        when(end > start, 2**63 - 1).when(end < start, 1 - 2**63),
    )


def to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / 1e6


def format_wire_time(timestamp: Column) -> Column:
    """A timestamp as messages spell it, such as 2024-07-02T03:04:05.000000."""
    # Unlike `date_format`, `to_csv` accepts an explicit time zone.
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), WIRE_TIME_OPTIONS))
