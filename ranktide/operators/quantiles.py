"""Exact quantiles, medians and ranks for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module first builds a
histogram with logarithmic buckets to find the few buckets that contain the quantile positions. Only the values
in those buckets are then shuffled and sorted, using range partitioning if a bucket exceeds the skew threshold.
The input is read twice, so stage it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, posexplode

from ranktide.functions.numbers import log_bucket
from ranktide.operators.grouping import attach
from ranktide.operators.ordering import (
    with_window_measures_by_group_size,
    running_total_measure,
)
from ranktide.sources.storage import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_BUCKETS_PER_DOUBLING = 8


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Return one row per group that has non-null values, with a quantile column for each named probability ``p``.

    A quantile is the value at zero-based position ``p * (n - 1)`` among the ``n`` sorted non-null values, using
    linear interpolation.
    """
    values_df = (
        df.select(*keys, col(column).cast("double").alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("band", log_bucket("value", _BUCKETS_PER_DOUBLING))
    )
    bucket_keys = [*keys, "band"]
    # Stage the target buckets so that Spark knows how few there are and can join them without a shuffle.
    target_buckets_df = stage(
        _find_quantile_buckets(values_df, keys, list(probabilities.values()))
    )
    max_bucket_size = target_buckets_df.agg(F.max("count")).first()[0] or 0
    value_counts_df = (
        attach(values_df, target_buckets_df, bucket_keys, "inner")
        .groupBy(*bucket_keys, "below", "size", "value")
        .count()
    )
    cumulative_df = with_window_measures_by_group_size(
        value_counts_df,
        bucket_keys,
        ["value"],
        max_bucket_size,
        cumulative=running_total_measure("count"),
    )
    return cumulative_df.groupBy(*keys).agg(
        *[_interpolate(p).alias(name) for name, p in probabilities.items()]
    )


def compute_medians(df: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Compute exact medians of several columns per group, using each keyword as the output column name."""
    values = array(*[col(column).cast("double") for column in columns.values()])
    unpivoted_df = df.select(*keys, posexplode(values).alias("slot", "value"))
    medians_df = compute_quantiles(unpivoted_df, [*keys, "slot"], "value", median=0.5)
    return medians_df.groupBy(*keys).agg(
        *[
            expr(f"max(median) FILTER (WHERE slot = {index}) AS {name}")
            for index, name in enumerate(columns)
        ]
    )


def describe(
    df: DataFrame, columns: Sequence[str], label_column: str = "metric"
) -> DataFrame:
    """Return one row per column with counts, mean, sample standard deviation, min, max and exact quartiles."""
    stats_structs = [
        expr(
            f"""struct({index} AS slot, '{column}' AS {label_column},
                       count({column}) AS value_count, count_if({column} IS NULL) AS missing_count,
                       avg({column}) AS mean, stddev_samp({column}) AS std,
                       double(min({column})) AS min_value, double(max({column})) AS max_value)"""
        )
        for index, column in enumerate(columns)
    ]
    summary_df = df.agg(array(*stats_structs).alias("moments")).select(
        inline("moments")
    )
    values = array(*[col(column).cast("double") for column in columns])
    quartiles_df = compute_quantiles(
        df.select(posexplode(values).alias("slot", "value")),
        ["slot"],
        "value",
        **QUARTILES,
    )
    return summary_df.join(quartiles_df, "slot", "left").select(
        label_column,
        "value_count",
        "missing_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def with_cumulative_weight(
    weights_df: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Add ``cumulative``: the inclusive running total of weights over each group's sorted distinct values."""
    weights_df = stage(weights_df)
    return with_window_measures_by_group_size(
        weights_df,
        keys,
        [value_column],
        weights_df.count(),
        cumulative=running_total_measure(weight_column),
    )


def with_average_rank(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``rank``: the ascending rank of ``value_column`` within its group, giving ties their average rank."""
    cumulative_df = with_cumulative_weight(
        df.groupBy(*keys, value_column).count(), keys, value_column, "count"
    )
    ranks_df = cumulative_df.select(
        *keys, value_column, (col("cumulative") - (col("count") - 1) / 2).alias("rank")
    )
    return attach(df, ranks_df, [*keys, value_column])


def _find_quantile_buckets(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the buckets containing a quantile position, with the count of values ``below`` and the group ``size``."""
    group_window = Window.partitionBy(*keys).orderBy("band")
    histogram_df = values_df.groupBy(*keys, "band").count()
    bucket_offsets_df = histogram_df.withColumns(
        {
            "below": F.sum("count").over(group_window) - col("count"),
            "size": F.sum("count").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    predicates = [
        f"(ceil({_quantile_position_sql(p)}) >= below AND floor({_quantile_position_sql(p)}) < below + count)"
        for p in probabilities
    ]
    return bucket_offsets_df.filter(" OR ".join(predicates))


def _interpolate(probability: float) -> Column:
    position = _quantile_position_sql(probability)
    lower = f"min(value) FILTER (WHERE below + cumulative > floor({position}))"
    upper = f"min(value) FILTER (WHERE below + cumulative > ceil({position}))"
    return expr(f"{lower} + max({position} - floor({position})) * ({upper} - {lower})")


def _quantile_position_sql(probability: float) -> str:
    return f"{float(probability)!r}D * (size - 1)"
