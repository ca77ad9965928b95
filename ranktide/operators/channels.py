"""Channel trending performance and its relationship to channel size. Channels are keyed by exact name."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.functions.aggregates import (
    correlation,
    first_non_null,
    last_non_null,
    sum_or_zero,
)
from ranktide.functions.numbers import sign_label
from ranktide.operators.cleaning import chronological_order, filter_valid_dates
from ranktide.operators.grouping import (
    attach,
    get_first_per_group,
    get_top_n_per_group,
    with_figures,
)
from ranktide.operators.lenses import with_region_lens
from ranktide.operators.momentum import video_history
from ranktide.operators.performance import (
    GROWTH_METRICS,
    MARKET_DAY,
    PRESENCE_METRICS,
    aggregate_daily_metrics,
    build_aggregates,
    compute_rank_stats,
    count_rank_frequencies,
    aggregate_metrics,
    with_daily_change,
    with_daily_share,
    with_market_share_and_rank,
)
from ranktide.operators.quantiles import describe, compute_quantiles, with_average_rank
from ranktide.sources.storage import stage

CHANNEL = "channel_name"

# Size classes mapped to their inclusive upper bound (a subscriber quartile), and the class for anything larger.
SIZE_CLASSES = {"small": "q1", "medium": "q2", "large": "q3"}
LARGEST_CLASS = "very_large"

# The rows and columns of the correlation matrix.
CORRELATED_METRICS = (
    "subscriber_count",
    "unique_videos",
    "observations",
    "average_rank",
    "best_rank",
)

_SUBSCRIBERS = "channel_subscriber_count"
_PROFILE_METRICS = (*PRESENCE_METRICS, "average_rank", "best_rank", *GROWTH_METRICS)


def channel_trends(history: DataFrame) -> DataFrame:
    """Compute trending frequency, performance, share and dominance rank per channel and region."""
    metrics = aggregate_metrics(history, [CHANNEL, "region_code"], *_PROFILE_METRICS)
    return with_market_share_and_rank(metrics, CHANNEL, "dominance_rank").drop(
        "total_region_observations"
    )


def channel_daily_momentum(observations: DataFrame) -> DataFrame:
    """Compute the daily change in observation count per channel and region."""
    trend = sign_label("channel_momentum", "positive", "negative", "stable")
    daily = aggregate_daily_metrics(
        observations, CHANNEL, "observations", "unique_videos"
    )
    return with_daily_change(daily, CHANNEL, "channel_momentum").withColumn(
        "momentum_trend", trend
    )


def channel_daily_dominance(observations: DataFrame) -> DataFrame:
    """Compute each channel's daily share of a region's observations and flag the top ten channel-days per region."""
    join_keys = [CHANNEL, *MARKET_DAY]
    daily = stage(aggregate_daily_metrics(observations, CHANNEL, "observations"))
    shares = with_daily_share(_filter_named_channels(daily), daily).withColumnRenamed(
        "observations", "channel_observations"
    )
    top_ten = get_top_n_per_group(
        shares, ["region_code"], [desc("dominance_pct"), "fetch_date", CHANNEL], 10
    )
    joined = shares.join(top_ten.select(*join_keys, "position"), join_keys, "left")
    return joined.withColumn("in_region_top_ten", isnotnull("position")).drop(
        "position"
    )


def classify_channels_by_size(observations: DataFrame) -> DataFrame:
    """Assign each channel a size class based on subscriber count quartiles across all channels.

    Each channel is counted once, using its first non-null subscriber count ordered by video, region and time.
    """
    first_count = first_non_null(
        _SUBSCRIBERS, *VIDEO_REGION_KEY, *chronological_order()
    ).alias("subscriber_count")
    subscribers = stage(
        observations.dropna(subset=[CHANNEL, _SUBSCRIBERS])
        .groupBy(CHANNEL)
        .agg(first_count)
    )
    quartiles = compute_quantiles(
        subscribers, [], "subscriber_count", q1=0.25, q2=0.5, q3=0.75
    )
    size_cases = [
        when(col("subscriber_count") <= col(limit), size)
        for size, limit in SIZE_CLASSES.items()
    ]
    size = coalesce(*size_cases, lit(LARGEST_CLASS))
    return with_figures(subscribers, quartiles).withColumn("channel_size", size)


def profile_channel_sizes(channel_sizes: DataFrame) -> DataFrame:
    """Return a single row with subscriber count statistics and the number of channels in each size class."""
    sizes = [*SIZE_CLASSES, LARGEST_CLASS]
    counts = channel_sizes.agg(
        *[
            count_if(col("channel_size") == size).alias(f"{size}_channels")
            for size in sizes
        ]
    )
    return with_figures(describe(channel_sizes, ["subscriber_count"]), counts)


def channel_size_performance(observations: DataFrame) -> DataFrame:
    """Compute trending performance per size class across all observations of its channels.

    Observations are pre-aggregated to distinct videos and rank frequencies per channel before joining the size classes.
    """
    channel_sizes = stage(
        classify_channels_by_size(observations).select(CHANNEL, "channel_size")
    )
    videos = attach(
        observations.select(CHANNEL, "id").distinct(), channel_sizes, [CHANNEL], "inner"
    )
    rank_frequencies = attach(
        count_rank_frequencies(observations, [CHANNEL]),
        channel_sizes,
        [CHANNEL],
        "inner",
    )
    distinct_counts = aggregate_metrics(
        videos, ["channel_size"], "unique_channels", "unique_videos"
    )
    return distinct_counts.join(
        compute_rank_stats(rank_frequencies, ["channel_size"]), "channel_size"
    )


def compute_channel_performance(observations: DataFrame) -> DataFrame:
    """Compute each channel's subscriber count and performance, ignoring rows with a null subscriber count or rank."""
    valid_df = observations.dropna(subset=[CHANNEL, _SUBSCRIBERS, "trending_rank"])
    return valid_df.groupBy(CHANNEL).agg(
        _last_subscriber_count(), *build_aggregates(*CORRELATED_METRICS[1:])
    )


def subscriber_rank_correlation(observations: DataFrame) -> DataFrame:
    """Compute the Spearman correlation for every ordered pair of ``compute_channel_performance`` metrics."""
    performance = stage(compute_channel_performance(observations))
    unpivoted = performance.unpivot(
        CHANNEL, list(CORRELATED_METRICS), "metric", "value"
    )
    ranks = (
        with_average_rank(unpivoted, ["metric"], "value")
        .groupBy(CHANNEL)
        .agg(
            *[
                expr(f"max(rank) FILTER (WHERE metric = '{name}') AS {name}")
                for name in CORRELATED_METRICS
            ]
        )
    )
    cells = []
    for first, second in combinations_with_replacement(CORRELATED_METRICS, 2):
        coefficient = correlation(first, second).alias("spearman")
        for a, b in sorted({(first, second), (second, first)}):
            cells.append(
                struct(lit(a).alias("metric_a"), lit(b).alias("metric_b"), coefficient)
            )
    matrix = ranks.agg(array(*cells).alias("cells"), F.count("*").alias("channels"))
    return matrix.select(inline("cells"), "channels")


def get_most_observed_channels(observations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` channels by observation count across all regions."""
    counts = aggregate_metrics(
        _filter_named_channels(observations), [CHANNEL], "observations"
    )
    return counts.orderBy(desc("observations"), CHANNEL).limit(count)


def compare_channels(
    observations: DataFrame, channel_names: Sequence[str]
) -> DataFrame:
    """Compute comparison metrics for the given channels.

    History is built only for video-region pairs involving these channels, but from all rows of each pair,
    because the previous observation may have a different channel name.
    """
    is_selected = col(CHANNEL).isin(list(channel_names))
    video_keys = observations.filter(is_selected).select(*VIDEO_REGION_KEY).distinct()
    history = video_history(attach(observations, video_keys, VIDEO_REGION_KEY, "semi"))
    return (
        history.filter(is_selected)
        .groupBy(CHANNEL)
        .agg(_last_subscriber_count(), *build_aggregates(*_PROFILE_METRICS))
    )


def compute_channel_concentration(observations: DataFrame) -> DataFrame:
    """Compute the share of observations held by the top channel and the top ten, overall and per region.

    Channels are keyed by ID, falling back to name only when no row in the region lens has an ID.
    """
    keys = ["region_lens", "channel_key"]
    keyed = (
        filter_valid_dates(observations)
        .filter("category_name IS NOT NULL")
        .withColumns(
            {
                "channel_key": when(isnotnull("channel_id"), "channel_id").otherwise(
                    CHANNEL
                ),
                "channel": coalesce("channel_id", CHANNEL),
            }
        )
    )
    counts = (
        with_region_lens(keyed)
        .groupBy(*keys, "channel")
        .agg(F.count("channel").alias("rows"))
    )
    totals = counts.groupBy(*keys).agg(
        F.count("channel").alias("unique_channels"),
        sum_or_zero("rows").alias("observations"),
    )
    top_counts = (
        get_top_n_per_group(counts, keys, [desc("rows"), "channel"], 10)
        .groupBy(*keys)
        .agg(F.max("rows").alias("top1"), F.sum("rows").alias("top10"))
    )
    preferred = get_first_per_group(
        totals.join(top_counts, keys), ["region_lens"], [col("channel_key") == CHANNEL]
    )
    shares = [
        zeroifnull(try_divide(name, "observations")).alias(f"{name}_share")
        for name in ("top1", "top10")
    ]
    return preferred.select(*totals.columns, *shares)


def _filter_named_channels(observations: DataFrame) -> DataFrame:
    return observations.filter(isnotnull(CHANNEL))


def _last_subscriber_count() -> Column:
    return last_non_null(_SUBSCRIBERS, *VIDEO_REGION_KEY, *chronological_order()).alias(
        "subscriber_count"
    )
