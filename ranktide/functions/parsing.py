"""Strict parsers for date, timestamp and count strings. Malformed input returns null and never raises an error.

A plain cast is too lenient: it trims whitespace, completes partial dates and interprets timestamps without an
offset in the session time zone. Each parser therefore validates the exact format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from ranktide.functions.columns import ColumnOrName, as_column

_WHOLE_NUMBER = r"-?\d{1,15}"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"


def parse_count(text: ColumnOrName) -> Column:
    """Parse 1 to 15 ASCII digits with an optional minus sign as a bigint."""
    return _cast_if_matches(text, _WHOLE_NUMBER, "bigint")


def parse_rank(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matches(text, _WHOLE_NUMBER, "int")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` timestamp with optional fractional seconds and a required ``Z`` or offset."""
    return _cast_if_matches(text, _TIMESTAMP, "timestamp")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
