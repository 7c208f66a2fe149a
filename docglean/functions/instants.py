"""Timestamp and duration functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\dT{_HOURS_MINUTES}:[0-5]\d(?:\.\d{{1,6}})?"
    rf"(?:Z|[+-]{_HOURS_MINUTES})\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff]`` followed by ``Z``, ``+hh:mm`` or ``-hh:mm``.

    Returns null for any other input.
    """
    text = as_column(text)
    # Spark only parses offsets of up to 18 hours, so subtract the offset as an interval.
    local_ts = F.regexp_replace(text, r".{6}\z", "Z").try_cast("timestamp_ltz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    utc_ts = F.when(text.endswith("Z"), text.try_cast("timestamp_ltz")).otherwise(
        local_ts - offset
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_ts)


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_units(micros: Column, unit: int) -> Column:
    """Convert microseconds to whole units, using exact division rounded toward negative infinity."""
    unit = F.lit(unit)
    return F.call_function("div", micros - F.pmod(micros, unit), unit)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count 24-hour days from ``start`` to ``end``, rounding down: minus one hour returns -1."""
    return floor_to_units(elapsed(start, end), DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_to_units(F.unix_micros(timestamp), DAY).cast("int")
    )
