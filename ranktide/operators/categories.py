"""Category trends by region and over time.

Window functions in this module run on data already aggregated by category, or by category and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
)

from ranktide.functions.numbers import percentage
from ranktide.functions.times import week_start
from ranktide.operators.cleaning import filter_valid_dates
from ranktide.operators.lenses import with_region_lens
from ranktide.operators.performance import (
    PRESENCE_METRICS,
    aggregate_daily_metrics,
    aggregate_metrics,
    with_daily_change,
    with_daily_share,
    with_market_share_and_rank,
)
from ranktide.operators.quantiles import QUARTILES, compute_medians
from ranktide.sources.storage import stage

CATEGORY = "category_name"

# Minimum sample size for reliable category metrics, and the number of categories named in each of the two charts.
MIN_RELIABLE_VIDEOS = 20
LABELLED_CATEGORIES = 8
MIX_CATEGORIES = 6

# Matches blank names and "unknown" (case-insensitive), ignoring surrounding whitespace.
_BLANK_OR_UNKNOWN_PATTERN = r"(?iU)\A[\s\x1c-\x1f]*+(?:unknown)?[\s\x1c-\x1f]*+\z"

_CONTENT_METRICS = ["view_velocity", "engagement_rate"]


def get_category_names(observations: DataFrame) -> DataFrame:
    """Return the sorted, distinct, non-null category names used as category lens options."""
    return observations.select(CATEGORY).dropna().distinct().orderBy(CATEGORY)


def category_daily_trends(observations: DataFrame) -> DataFrame:
    """Compute daily counts, change and share per category and region."""
    daily = stage(
        aggregate_daily_metrics(observations, CATEGORY, "observations", "unique_videos")
    )
    return with_daily_share(
        with_daily_change(daily, CATEGORY, "observation_change"), daily
    )


def category_region_share(observations: DataFrame) -> DataFrame:
    """Compute frequency, share and popularity rank per category and region."""
    metrics = aggregate_metrics(
        observations, [CATEGORY, "region_code"], *PRESENCE_METRICS
    )
    return with_market_share_and_rank(metrics, CATEGORY, "popularity_rank")


def category_trends(history: DataFrame) -> DataFrame:
    """Aggregate rank, growth and engagement per category and region, flagging whether the sample size is sufficient."""
    trends = aggregate_metrics(
        history.filter(isnotnull(CATEGORY)),
        [CATEGORY, "region_code"],
        *PRESENCE_METRICS,
        "average_rank",
        "median_rank",
        "best_rank",
        "average_view_growth",
        "average_view_velocity",
        "average_like_velocity",
        "average_comment_velocity",
        "average_engagement_rate",
    )
    return trends.withColumn(
        "sufficient_sample", col("unique_videos") >= MIN_RELIABLE_VIDEOS
    )


def filter_categorised(observations: DataFrame) -> DataFrame:
    """Keep observations with a valid date and a category that is not null, blank or unknown."""
    return filter_valid_dates(observations).filter(
        ~col(CATEGORY).rlike(_BLANK_OR_UNKNOWN_PATTERN)
    )


def get_leading_categories(history: DataFrame) -> DataFrame:
    """Compute category metrics and flag the leaders by share and median view velocity, overall and per region."""
    keys = ["region_lens", CATEGORY]
    staged = stage(
        filter_categorised(history).select("region_code", CATEGORY, *_CONTENT_METRICS)
    )
    exploded = with_region_lens(staged)
    counts = with_region_lens(staged.groupBy("region_code", CATEGORY).count())
    medians = compute_medians(
        exploded,
        keys,
        median_velocity="view_velocity",
        median_engagement="engagement_rate",
    )
    metrics = (
        counts.groupBy(*keys)
        .agg(F.sum("count").alias("observations"))
        .join(medians, keys, "left")
    )
    lens_window = Window.partitionBy("region_lens")

    def is_top_n(count: int, metric: str, is_eligible: Column) -> Column:
        return is_eligible & (
            row_number().over(lens_window.orderBy(~is_eligible, desc(metric), CATEGORY))
            <= count
        )

    has_velocity = isnotnull("median_velocity")
    has_both_medians = has_velocity & isnotnull("median_engagement")
    return metrics.select(
        *keys,
        "observations",
        (col("observations") / F.sum("observations").over(lens_window)).alias("share"),
        "median_velocity",
        "median_engagement",
        is_top_n(1, "observations", lit(True)).alias("is_share_leader"),
        is_top_n(1, "median_velocity", has_velocity).alias("is_velocity_leader"),
        is_top_n(LABELLED_CATEGORIES, "observations", has_both_medians).alias(
            "is_labelled"
        ),
    )


def compute_category_mix(observations: DataFrame) -> DataFrame:
    """Compute the top categories' daily and weekly shares of all categorised observations, overall and per region."""
    daily = with_region_lens(
        filter_categorised(observations)
        .groupBy("region_code", CATEGORY, "fetch_date")
        .count()
    )
    periods = create_map(
        lit("Daily"), "fetch_date", lit("Weekly"), week_start("fetch_date")
    )
    series_keys = ["region_lens", "grain"]
    counts = (
        daily.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy(*series_keys, "period_start", CATEGORY)
        .agg(F.sum("count").alias("observations"))
    )
    # Repartition by the series keys so all three windows share one shuffle.
    with_totals = counts.repartition(*series_keys).withColumns(
        {
            "period_total": F.sum("observations").over(
                Window.partitionBy(*series_keys, "period_start")
            ),
            "category_total": F.sum("observations").over(
                Window.partitionBy(*series_keys, CATEGORY)
            ),
        }
    )
    size_rank = dense_rank().over(
        Window.partitionBy(*series_keys).orderBy(desc("category_total"), CATEGORY)
    )
    top_categories = with_totals.withColumn("size_rank", size_rank).filter(
        col("size_rank") <= MIX_CATEGORIES
    )
    share = percentage("observations", "period_total").alias("share_pct")
    return top_categories.select(*counts.columns, "period_total", share)


def approx_category_quantiles(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate view velocity and engagement quartiles per category in one pass, with rank error ``1 / accuracy``."""
    unpivoted = (
        filter_categorised(history)
        .unpivot(CATEGORY, _CONTENT_METRICS, "metric", "value")
        .dropna()
    )
    stats = unpivoted.groupBy(CATEGORY, "metric").agg(
        F.count("*").alias("value_count"),
        percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
    )
    quartile_cols = {
        name: col("quartiles")[index] for index, name in enumerate(QUARTILES)
    }
    return stats.withColumns(quartile_cols).drop("quartiles")
