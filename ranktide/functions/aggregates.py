"""Aggregate functions with well-defined results for ties, nulls and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    percentile,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ranktide.functions.columns import ColumnOrName, as_column


def first_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the first non-null value when sorted ascending by ``order_by``."""
    return min_by(value, when(isnotnull(value), struct(*order_by)))


def last_non_null(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the last non-null value when sorted ascending by ``order_by``."""
    return max_by(value, when(isnotnull(value), struct(*order_by)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def collect_ordered_list(
    value: ColumnOrName, order_by: ColumnOrName = "position"
) -> Column:
    """Collect values into an array sorted by ``order_by``. Intended for small groups, such as a top ten."""
    entries = collect_list(named_struct(lit("position"), order_by, lit("value"), value))
    return sort_array(entries)["value"]


def median_from_counts(value: ColumnOrName, count_col: str = "count") -> Column:
    """Compute the exact median from pre-aggregated value counts.

    This keeps one counter per distinct value, so use it for low-cardinality integers such as chart positions, day
    counts or records per chart. Use ``operators.quantiles`` for high-cardinality values.
    """
    return percentile(value, 0.5, col(count_col))


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null, or null if either is constant."""
    both_non_null = isnotnull(left) & isnotnull(right)
    x, y = (when(both_non_null, as_column(column)) for column in (left, right))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), coefficient)))
