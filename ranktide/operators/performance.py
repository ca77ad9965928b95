"""Chart presence and performance metrics shared by channels, categories and markets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    isnotnull,
    lag,
    when,
    zeroifnull,
)

from ranktide.functions.aggregates import median_from_counts
from ranktide.functions.numbers import percentage
from ranktide.operators.cleaning import filter_valid_dates
from ranktide.operators.grouping import attach, fill_missing_dates
from ranktide.sources.storage import stage

MARKET_DAY = ("region_code", "fetch_date")

# Source columns for the distinct counts and averages. Each metric ignores nulls in its own column.
_DISTINCT_COUNT_COLUMNS = {
    "unique_videos": "id",
    "unique_channels": "channel_name",
    "active_days": "fetch_date",
}
_AVERAGE_COLUMNS = {
    "average_rank": "trending_rank",
    "average_view_growth": "view_growth",
    "average_view_velocity": "view_velocity",
    "average_like_velocity": "like_velocity",
    "average_comment_velocity": "comment_velocity",
    "average_engagement_rate": "engagement_rate",
}
_METRIC_EXPRESSIONS = {
    "observations": "count(*)",
    "best_rank": "min(trending_rank)",
    **{
        name: f"count(DISTINCT {column})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    },
    **{name: f"avg({column})" for name, column in _AVERAGE_COLUMNS.items()},
}
_MEDIAN_RANK = "median_rank"

PRESENCE_METRICS = ("observations", "unique_videos", "active_days")
GROWTH_METRICS = ("average_view_velocity", "average_engagement_rate")


def build_aggregates(*metrics: str) -> list[Column]:
    """Build the aggregate expressions for the named metrics."""
    return [F.expr(f"{_METRIC_EXPRESSIONS[name]} AS {name}") for name in metrics]


def aggregate_metrics(df: DataFrame, keys: Sequence[str], *metrics: str) -> DataFrame:
    """Compute the named metrics, which may include ``median_rank``, for each group in a single pass.

    Combining a median with distinct counts would stop Spark from using code-generated hash aggregation, which
    is several times faster. The median is therefore computed last, once each group has one row per rank.
    """
    if _MEDIAN_RANK not in metrics:
        return df.groupBy(*keys).agg(*build_aggregates(*metrics))
    final_aggregates = {
        "observations": F.sum("count"),
        "best_rank": F.min("rank"),
        _MEDIAN_RANK: median_from_counts("rank"),
        **{name: F.sum(name) for name in _DISTINCT_COUNT_COLUMNS if name in metrics},
        **{
            name: F.expr(f"try_divide(sum({name}_sum), sum({name}_count))")
            for name in _AVERAGE_COLUMNS
            if name in metrics
        },
    }
    return (
        _compute_partial_aggregates(df, keys, metrics)
        .groupBy(*keys)
        .agg(*[final_aggregates[name].alias(name) for name in metrics])
    )


def count_rank_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows for each group and rank."""
    return df.groupBy(*keys, "trending_rank").count()


def compute_rank_stats(rank_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, mean rank and median rank of each group.

    The input is the output of ``count_rank_frequencies`` at the same or a finer grain.
    """
    ranked_row_count = F.sum(when(isnotnull("trending_rank"), col("count")))
    return rank_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("observations"),
        (F.sum(col("trending_rank") * col("count")) / ranked_row_count).alias(
            "average_rank"
        ),
        median_from_counts("trending_rank").alias(_MEDIAN_RANK),
    )


def with_market_share_and_rank(
    metrics_df: DataFrame, dimension: str, rank_column: str
) -> DataFrame:
    """Add each channel's or category's market share and its dense rank by ``observations`` within the market.

    ``metrics_df`` has one row per ``dimension`` value and market. Rows with a null dimension count towards the
    market total and are then dropped. Only a market's distinct counts are ranked: ``n`` observations produce
    at most ``sqrt(2 * n)`` of them, regardless of the dimension's cardinality.
    """
    metrics_df = stage(metrics_df).withColumn(
        "_level", when(isnotnull(dimension), col("observations"))
    )
    market_window = Window.partitionBy("region_code")
    ranked_counts_df = (
        metrics_df.groupBy("region_code", "_level")
        .agg(F.sum("observations").alias("rows"))
        .select(
            "region_code",
            "_level",
            F.sum("rows").over(market_window).alias("total_region_observations"),
            percentage("_level", F.sum("rows").over(market_window)).alias(
                "dominance_pct"
            ),
            dense_rank().over(market_window.orderBy(desc("_level"))).alias(rank_column),
        )
    )
    return attach(
        metrics_df.filter(isnotnull(dimension)),
        ranked_counts_df,
        ["region_code", "_level"],
    ).drop("_level")


def aggregate_daily_metrics(
    observations: DataFrame, dimension: str, *metrics: str
) -> DataFrame:
    """Compute the named metrics per ``dimension`` value, market and day. Null values form their own group."""
    return aggregate_metrics(
        filter_valid_dates(observations), [dimension, *MARKET_DAY], *metrics
    )


def with_daily_change(
    daily_df: DataFrame, dimension: str, output_column: str
) -> DataFrame:
    """Fill missing dates in ``aggregate_daily_metrics`` output and add the day-over-day change in observations."""
    keys = [dimension, "region_code"]
    metric_columns = [
        column for column in daily_df.columns if column not in (dimension, *MARKET_DAY)
    ]
    filled_df = fill_missing_dates(
        daily_df.filter(isnotnull(dimension)), keys, metric_columns
    )
    previous_day_count = lag("observations").over(
        Window.partitionBy(*keys).orderBy("fetch_date")
    )
    return filled_df.withColumn(output_column, col("observations") - previous_day_count)


def with_daily_share(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add the daily market total from ``aggregate_daily_metrics``, and ``observations`` as a percentage of it."""
    total_column = "total_region_observations"
    totals_df = daily_df.groupBy(*MARKET_DAY).agg(
        F.sum("observations").alias(total_column)
    )
    return attach(df, totals_df, MARKET_DAY).withColumns(
        {
            total_column: zeroifnull(total_column),
            "dominance_pct": percentage("observations", total_column),
        }
    )


def _compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute additive partial aggregates per group and ``rank``. All except ``count`` are on the null-rank row.

    One grouping set counts rows per rank, one holds the group-level sums, and each remaining set holds one
    column's distinct values. A task sees few rows per group and rank, so per-rank sums would gain little from
    map-side aggregation.
    """
    distinct_columns = {
        name: column
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
        if name in metrics
    }
    partial_exprs = {}
    for name in (name for name in metrics if name in _AVERAGE_COLUMNS):
        partial_exprs |= {
            f"{name}_sum": f"sum(double({_AVERAGE_COLUMNS[name]}))",
            f"{name}_count": f"count({_AVERAGE_COLUMNS[name]})",
        }
    grouping_columns = ["rank", *distinct_columns.values()]
    is_group_total = " AND ".join(
        f"grouping({column}) = 1" for column in grouping_columns
    )
    grouping_sets_df = (
        df.withColumn("rank", col("trending_rank"))
        .groupingSets(
            [list(keys), *([*keys, column] for column in grouping_columns)],
            *keys,
            *grouping_columns,
        )
        .agg(
            F.expr("IF(grouping(rank) = 0, count(*), 0) AS count"),
            *[
                F.expr(f"{expr} FILTER (WHERE {is_group_total}) AS {name}")
                for name, expr in partial_exprs.items()
            ],
        )
    )
    return grouping_sets_df.groupBy(*keys, "rank").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in ("count", *partial_exprs)],
        *[
            F.expr(f"count({column}) AS {name}")
            for name, column in distinct_columns.items()
        ],
    )
