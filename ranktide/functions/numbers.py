"""Safe arithmetic expressions that return null instead of raising an error or producing NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log2,
    pmod,
    signum,
    try_divide,
    when,
)

from ranktide.functions.columns import ColumnOrName, as_column


def divide_if_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return when(divisor > 0, try_divide(dividend, divisor))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, or null if the total is 0."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 0
) -> Column:
    """Divide two integers and return a decimal rounded half to even at ``scale`` decimal places.

    Rounding uses the exact remainder, so floating-point error cannot affect ties. The divisor must be
    positive.
    """
    scaled = as_column(dividend).cast("decimal(19,0)") * 10**scale
    divisor = as_column(divisor)
    remainder = pmod(scaled, divisor)
    floor_quotient = ((scaled - remainder) / divisor).cast("decimal(25,0)")
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (floor_quotient % 2 != 0)
    )
    return (floor_quotient + round_up.cast("int")) / 10**scale


def sign_label(value: ColumnOrName, positive: str, negative: str, zero: str) -> Column:
    """Return the label matching the sign of ``value``, or null if the value is null."""
    value = as_column(value)
    return when(value > 0, positive).when(value < 0, negative).when(value == 0, zero)


def log_bucket(value: ColumnOrName, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing across negative and positive values."""
    # The smallest positive double is 2 ** -1074, so the offset keeps the bucket index of every magnitude positive.
    magnitude = floor((log2(F.abs(value)) + 1_100) * buckets_per_doubling)
    return coalesce(signum(value).cast("bigint") * magnitude, lit(0))
