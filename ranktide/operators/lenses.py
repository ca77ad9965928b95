"""Lens columns for computing a report across all of its filter options in one pass.

A lens column explodes each row into one copy per matching filter option. As with a rollup, grouping by it
produces both overall metrics and metrics per region, category or period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, datediff, explode, lit, when

from ranktide.functions.columns import ColumnOrName, as_column

# Labels for the filter options that match all rows.
ALL_REGIONS = "All regions"
ALL_CATEGORIES = "All categories"
FULL_HISTORY = "Full history"

# Trailing periods and their length in days, shortest first.
TRAILING_PERIODS = {"Latest week": 7, "Last 2 weeks": 14, "Last 4 weeks": 28}


def with_lens(
    df: DataFrame, lens_col: str, value_col: ColumnOrName, all_label: str
) -> DataFrame:
    """Emit each row with ``lens_col`` set to ``all_label``, and again with its ``value_col`` value if not null."""
    value_col = as_column(value_col)
    label_col = lit(all_label)
    lens_values = when(value_col != label_col, array(label_col, value_col)).otherwise(
        array(label_col)
    )
    return df.withColumn(lens_col, explode(lens_values))


def with_region_lens(df: DataFrame) -> DataFrame:
    """Add ``region_lens``, emitting each row for both ``ALL_REGIONS`` and its own region."""
    return with_lens(df, "region_lens", "region_code", ALL_REGIONS)


def with_category_lens(df: DataFrame, category_col: str = "category_name") -> DataFrame:
    """Add ``category_lens``, emitting each row for both ``ALL_CATEGORIES`` and its own category."""
    return with_lens(df, "category_lens", category_col, ALL_CATEGORIES)


def with_time_window(df: DataFrame, end_date: Column) -> DataFrame:
    """Add ``time_window``, emitting each row for the full history and for every matching trailing period.

    Periods end on ``end_date`` and match if they contain the row's ``fetch_date``.
    """
    age_days = datediff(end_date, "fetch_date")
    labels = [*TRAILING_PERIODS, FULL_HISTORY]
    cases = [
        when(age_days < days, lit(labels[index:]))
        for index, days in enumerate(TRAILING_PERIODS.values())
    ]
    with_windows = df.withColumn("time_window", coalesce(*cases, lit([FULL_HISTORY])))
    return with_windows.withColumn("time_window", explode("time_window"))


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Keep rows that match all column equality filters, skipping any filter set to ``None``."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df
