"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
)

from ranktide.domain import WINDOW_HOURS
from ranktide.functions.columns import ColumnOrName

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _periods_since_epoch(instant, _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(_periods_since_epoch(instant, _SECONDS_PER_HOUR), 24)


def window_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its collection window: 00:00, 06:00, 12:00 or 18:00 UTC."""
    window_seconds = WINDOW_HOURS * _SECONDS_PER_HOUR
    return timestamp_seconds(
        _periods_since_epoch(instant, window_seconds) * window_seconds
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def format_iso_timestamp(instant: ColumnOrName) -> Column:
    """Format a timestamp as an ISO 8601 UTC string that round-trips exactly through ``parse_instant``."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("+00:00"))


def date_partition_columns(instant: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a timestamp."""
    day = utc_day(instant)
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: date_format(day, pattern) for name, pattern in patterns.items()}


def _periods_since_epoch(instant: ColumnOrName, period_seconds: int) -> Column:
    return floor(unix_seconds(instant) / period_seconds)
