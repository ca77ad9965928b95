"""Tests for parsing, date arithmetic and rounding. The malformed strings are synthetic."""

import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest

from ranktide.functions.numbers import log_bucket, rounded_quotient
from ranktide.functions.parsing import (
    parse_count,
    parse_date,
    parse_instant,
    parse_rank,
)
from ranktide.functions.times import (
    format_iso_timestamp,
    utc_day,
    week_start,
    window_start,
)
from tests.support.results import collect_records
from tests.support.spark import settings
from tests.support.tables import timestamp_at, date_at


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Yield a helper that applies a column function to lists of values, with and without ANSI mode."""

    def apply_column_function(function, *columns):
        df = spark.createDataFrame(
            pa.table({f"c{index}": column for index, column in enumerate(columns)})
        )
        return [
            row["out"]
            for row in collect_records(df.select(function(*df.columns).alias("out")))
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_column_function


def test_parse_count_accepts_only_digits_with_optional_minus(apply):
    assert apply(parse_count, ["0", "007", "-5", "9" * 15]) == [0, 7, -5, 10**15 - 1]
    invalid_inputs = [
        None,
        "",
        "-",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1,204",
        "1.0",
        "1e3",
        "٣",
        "9" * 16,
    ]
    assert apply(parse_count, invalid_inputs) == [None] * len(invalid_inputs)


def test_parse_rank_returns_null_on_int32_overflow(apply):
    assert apply(parse_rank, ["2147483647", "2147483648", "-1"]) == [
        2147483647,
        None,
        -1,
    ]


def test_parse_date_requires_complete_valid_date(apply):
    inputs = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-7",
        "2025-01",
        "2025-01-07T00",
        "0000-01-01",
        " 2025-01-07",
    ]
    assert apply(parse_date, inputs) == [date(2024, 2, 29)] + [None] * 6


def test_parse_instant_normalizes_utc_offsets(apply):
    inputs = [
        "2025-01-06T06:00:00Z",
        "2025-01-06T11:30:00.0+05:30",
        "2025-01-05T22:00:00.000000-08:00",
    ]
    assert apply(parse_instant, inputs) == [timestamp_at(6)] * 3


def test_parse_instant_requires_offset_and_valid_time(apply):
    times = [
        "06:00:00",
        "06:00Z",
        "24:00:00Z",
        "06:60:00Z",
        "06:00:60Z",
        "06:00:00.1234567Z",
        "06:00:00+25:00",
    ]
    invalid_inputs = [
        *(f"2025-01-06T{time}" for time in times),
        "2025-01-06 06:00:00Z",
        "2025-02-30T06:00:00Z",
    ]
    assert apply(parse_instant, invalid_inputs) == [None] * len(invalid_inputs)


def test_day_window_and_week_boundaries_use_utc(apply):
    timestamps = [
        timestamp_at(-0.001),
        timestamp_at(0),
        timestamp_at(5.999),
        timestamp_at(6),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert apply(utc_day, timestamps) == [
        date_at(-1),
        date_at(0),
        date_at(0),
        date_at(0),
        date(1969, 12, 31),
    ]
    assert apply(window_start, timestamps[:4]) == [
        timestamp_at(-6),
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(6),
    ]
    assert apply(week_start, [date_at(-1), date_at(0), date_at(6)]) == [
        date_at(-7),
        date_at(0),
        date_at(0),
    ]


def test_iso_timestamp_round_trips_across_session_dst_transition(apply):
    timestamps = [
        datetime(2024, 11, 3, hour, 45, 0, micros, UTC)
        for hour, micros in [(3, 0), (4, 120), (5, 999999)]
    ]
    assert (
        apply(lambda column: parse_instant(format_iso_timestamp(column)), timestamps)
        == timestamps
    )


@pytest.mark.parametrize("digits", [0, 3])
def test_rounded_quotient_matches_exact_fraction_rounding(apply, digits):
    rng = random.Random(1)
    cases = [
        (dividend, divisor)
        for dividend in range(-9, 10)
        for divisor in (1, 2, 16, 2000)
    ]
    cases += [(rng.randrange(2 * 10**17), rng.randrange(1, 10**15)) for _ in range(50)]
    cases += [(2 * 10**17, 1), (499_999_999_999, 999_999_999_997_999), (2**63 - 1, 2)]
    actual = apply(lambda a, b: rounded_quotient(a, b, digits), *map(list, zip(*cases)))
    assert list(map(Fraction, actual)) == [
        round(Fraction(*case), digits) for case in cases
    ]


def test_log_bucket_preserves_order(apply):
    sorted_values = [-1e308, -3.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 3.0, 1e308]
    buckets = apply(lambda column: log_bucket(column, 8), sorted_values)
    assert buckets == sorted(set(buckets))
