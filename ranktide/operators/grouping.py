"""Skew-tolerant helpers for joins, top-N selection and date gap filling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from ranktide.functions.columns import ColumnOrName
from ranktide.sources.storage import stage

# Lookups with more keys than this use a shuffle join.
_MAX_BROADCAST_KEYS = 500_000


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed keys across tasks.
    Skew join optimisation requires both sides to come directly from a shuffle, which is not the case for an
    aggregate joined on its grouping keys. The null-safe condition forces that shuffle on the lookup side.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def stage_lookup(lookup: DataFrame) -> DataFrame:
    """Stage a narrow lookup table and add a broadcast hint if its row count is within the limit.

    Without the hint, Spark only knows the size of an aggregate after it has also shuffled the other side of the join.
    """
    staged = stage(lookup)
    return broadcast(staged) if staged.count() <= _MAX_BROADCAST_KEYS else staged


def global_aggregate(rows: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery."""
    return rows.agg(agg_expr).scalar()


def with_figures(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Append the columns of ``figures`` (at most one row) to every row, with null values if it is empty."""
    with_struct = rows.withColumn("_figures", figures.select(struct("*")).scalar())
    return with_struct.select(*rows.columns, "_figures.*")


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task writes at most ``count`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= count)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return get_top_n_per_group(rows, keys, order_by, 1).drop("position")


def get_top_n(
    rows: DataFrame, order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows, with a 1-based ``position`` column computed after the limit."""
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Fill gaps between each key's first and last ``fetch_date``, setting ``count_cols`` to 0 in the added rows.

    ``daily`` has one row per key and day, so the date range bounds the size of each window partition.
    """
    next_date = lead("fetch_date").over(Window.partitionBy(*keys).orderBy("fetch_date"))
    date_ranges = daily.withColumn(
        "_until", coalesce(date_sub(next_date, 1), "fetch_date")
    )
    offsets = sequence(lit(0), datediff("_until", "fetch_date"))
    return date_ranges.withColumn("_offset", explode(offsets)).select(
        *keys,
        date_add("fetch_date", "_offset").alias("fetch_date"),
        *[
            when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ],
    )


def create_labels_table(
    spark: SparkSession, col_name: str, labels: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame of labels, for reports that include rows with a zero count."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels)).cast("array<string>")).alias(col_name)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
