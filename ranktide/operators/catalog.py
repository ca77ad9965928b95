"""Build the video catalog, deduplicated to each video's first loaded row, and the reports based on it."""

from functools import reduce

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    count_distinct,
    datediff,
    desc,
    explode,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    rint,
    row_number,
    sequence,
    substring,
    trunc,
    when,
    width_bucket,
    zeroifnull,
)

from ranktide.functions.numbers import rounded_quotient
from ranktide.functions.parsing import parse_count, parse_date, parse_instant
from ranktide.functions.times import utc_day
from ranktide.operators.cleaning import VIDEO_COUNTS, filter_parsed_not_null
from ranktide.operators.grouping import (
    attach,
    get_first_per_group,
    get_top_n,
    with_figures,
)
from ranktide.operators.lenses import ALL_CATEGORIES
from ranktide.operators.quantiles import (
    QUARTILES,
    describe,
    compute_medians,
    compute_quantiles,
)

# Settings for flattening raw video records.
OTHER_CATEGORY = "Other"
DESCRIPTION_LENGTH = 300
TAG_SEPARATOR = "|"
ENGAGEMENT_DIGITS = 3

# Default number of top channels and histogram bins.
TOP_CHANNEL_COUNT = 8
HISTOGRAM_BINS = 40

# R-squared thresholds above which a trend fit is classified as strong or moderate.
STRONG_FIT_THRESHOLD = 0.7
MODERATE_FIT_THRESHOLD = 0.4

# The only catalog columns the reports need; excludes the long text columns.
ANALYSIS_COLUMNS = (
    "channel_title",
    "category",
    "published_at",
    *VIDEO_COUNTS,
    "engagement_pct",
)

_CHANNEL = "channel_title"


def video_catalog(
    raw_df: DataFrame, categories: DataFrame, load_order: Sequence[str]
) -> DataFrame:
    """Keep each video's first loaded row with a valid publication time, then drop rows with no views.

    The ``load_order`` columns are retained. Null text defaults to an empty string, and null or unparseable counts to 0.
    """
    text_cols = {
        "title": F.col("snippet.title"),
        "channel_title": F.col("snippet.channel_title"),
        "channel_id": F.col("snippet.channel_id"),
        "category_id": F.col("snippet.category_id"),
        "duration": F.col("content_details.duration"),
        "description": substring("snippet.description", 1, DESCRIPTION_LENGTH),
        "tags": array_join("snippet.tags", TAG_SEPARATOR),
    }
    flattened = raw_df.select(
        *load_order,
        F.col("id").alias("video_id"),
        *[col.alias(name) for name, col in text_cols.items()],
        "statistics.*",
        parse_instant("snippet.published_at").alias("published_at"),
        "fetch_date",
    )
    deduplicated = get_first_per_group(
        filter_parsed_not_null(flattened, "published_at"), ["video_id"], load_order
    )
    count_cols = {name: zeroifnull(parse_count(name)) for name in VIDEO_COUNTS}
    viewed = deduplicated.withColumns(
        {**count_cols, "fetch_date": parse_date("fetch_date")}
    ).filter("view_count > 0")
    enriched = attach(
        viewed, categories.withColumnRenamed("title", "category"), ["category_id"]
    )
    scaled_interactions = (F.col("like_count") + F.col("comment_count")) * 100
    return enriched.fillna(
        {**dict.fromkeys(text_cols, ""), "category": OTHER_CATEGORY}
    ).select(
        "video_id",
        *load_order,
        *text_cols,
        *count_cols,
        "category",
        "published_at",
        "fetch_date",
        datediff("fetch_date", utc_day("published_at")).alias("days_since_publish"),
        rounded_quotient(scaled_interactions, "view_count", ENGAGEMENT_DIGITS)
        .cast("double")
        .alias("engagement_pct"),
    )


def get_top_channels(catalog: DataFrame, count: int = TOP_CHANNEL_COUNT) -> DataFrame:
    """Return aggregate metrics for the top ``count`` channels by total views."""
    totals = catalog.groupBy(_CHANNEL).agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        _average_engagement(),
        avg("comment_count").alias("average_comments"),
    )
    return get_top_n(totals, [desc("total_views"), _CHANNEL], count)


def top_channels(catalog: DataFrame, count: int = TOP_CHANNEL_COUNT) -> DataFrame:
    """Return the top channels by total views, with per-video statistics and their most frequent category."""
    videos = _filter_to_top_channels(catalog, count)
    category_counts = videos.groupBy(
        _CHANNEL, F.col("category").alias("main_category")
    ).count()
    main_category = get_first_per_group(
        category_counts, [_CHANNEL], [desc("count"), "main_category"]
    )
    channel_stats = (
        get_top_channels(catalog, count)
        .join(
            compute_quantiles(videos, [_CHANNEL], "view_count", median_views=0.5),
            _CHANNEL,
            "left",
        )
        .join(main_category, _CHANNEL, "left")
    )
    per_video_cols = [
        rounded_quotient(f"total_{name}", "video_count")
        .cast("bigint")
        .alias(f"{name}_per_video")
        for name in ("views", "likes")
    ]
    return channel_stats.select(
        _CHANNEL,
        "position",
        "video_count",
        "total_views",
        "total_likes",
        "median_views",
        "average_engagement_pct",
        "average_comments",
        "main_category",
        *per_video_cols,
    )


def top_channel_monthly(
    catalog: DataFrame, count: int = TOP_CHANNEL_COUNT
) -> DataFrame:
    """Compute each top channel's video count and median views by publication month."""
    keys = [_CHANNEL, "month_start"]
    month = trunc(utc_day("published_at"), "month")
    videos = _filter_to_top_channels(catalog, count).withColumn("month_start", month)
    counts = videos.groupBy(*keys).agg(F.count("*").alias("video_count"))
    return counts.join(
        compute_quantiles(videos, keys, "view_count", median_views=0.5), keys, "left"
    )


def engagement_leaders(
    catalog: DataFrame, min_videos: int = 5, count: int = 3
) -> DataFrame:
    """Return the top channels by mean engagement among those with at least ``min_videos`` videos."""
    channels = catalog.groupBy(_CHANNEL).agg(
        F.count("*").alias("video_count"), _average_engagement()
    )
    eligible = channels.filter(F.col("video_count") >= min_videos)
    leaders = get_top_n(eligible, [desc("average_engagement_pct"), _CHANNEL], count)
    return leaders.select(_CHANNEL, "position", "video_count", "average_engagement_pct")


def compute_category_engagement_distribution(catalog: DataFrame) -> DataFrame:
    """Compute the video count and engagement box plot statistics for each category."""
    stats = catalog.groupBy("category").agg(
        F.count("*").alias("video_count"),
        F.min("engagement_pct").alias("min_value"),
        F.max("engagement_pct").alias("max_value"),
    )
    # An unpartitioned window is safe because the category list is small and fixed.
    position = (
        row_number()
        .over(Window.orderBy(desc("video_count"), "category"))
        .alias("position")
    )
    box_stats = stats.join(
        compute_quantiles(catalog, ["category"], "engagement_pct", **QUARTILES),
        "category",
        "left",
    )
    return box_stats.select(
        "category", "video_count", position, "min_value", *QUARTILES, "max_value"
    )


def compute_log_views_histogram(
    catalog: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count videos in equal-width bins of ``ln(1 + views)``, including empty bins."""
    log_views = catalog.select(log1p("view_count").alias("x"))
    # If all values are equal, pad the range by 0.5 on each side and assign them to the middle bin.
    bounds = log_views.agg(F.min("x").alias("low"), F.max("x").alias("high")).dropna()
    bin_index = coalesce(width_bucket("x", "low", "high", bins), lit(bins // 2 + 1))
    counts = (
        with_figures(log_views, bounds)
        .groupBy(least(bin_index, lit(bins)).cast("int").alias("bin"))
        .agg(F.count("*").alias("video_count"))
    )
    padding = when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
    start = F.col("low") - padding
    width = (F.col("high") + padding - start) / bins
    edges = bounds.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "bin",
        (start + width * (F.col("bin") - 1)).alias("lower_edge"),
        (start + width * F.col("bin")).alias("upper_edge"),
    )
    return edges.join(counts, "bin", "left").fillna({"video_count": 0})


def catalog_profile(catalog: DataFrame) -> DataFrame:
    """Compute summary statistics for per-video views, likes, comments and engagement."""
    return describe(catalog, [*VIDEO_COUNTS, "engagement_pct"])


def summarise_catalog(
    catalog: DataFrame, channels: DataFrame, fit: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return a single-row summary of the catalog's key metrics, top channel and overall view trend."""
    published_date = utc_day("published_at")
    totals = catalog.agg(
        F.count("*").alias("total_videos"),
        count_distinct(_CHANNEL).alias("total_channels"),
        F.min(published_date).alias("first_published"),
        F.max(published_date).alias("last_published"),
    )
    is_overall = F.col("category_lens") == ALL_CATEGORIES
    r2 = F.max("views_r2")
    fit_class = (
        when(r2 > STRONG_FIT_THRESHOLD, "strong")
        .when(r2 > MODERATE_FIT_THRESHOLD, "moderate")
        .when(r2.isNotNull(), "weak")
    )
    is_rising = max_by("forecast_views", "weeks_ahead") > min_by(
        "forecast_views", "weeks_ahead"
    )
    category_counts = catalog.groupBy(F.col("category").alias("top_category")).count()
    summaries = [
        compute_medians(
            catalog, [], median_views="view_count", median_likes="like_count"
        ),
        catalog.agg(_average_engagement()),
        channels.filter("position = 1").select(F.col(_CHANNEL).alias("top_channel")),
        category_counts.orderBy(desc("count"), "top_category").limit(1).drop("count"),
        fit.filter(is_overall).agg(
            r2.alias("view_trend_r2"), fit_class.alias("fit_class")
        ),
        forecast.filter(is_overall).agg(
            F.min("forecast_views").alias("forecast_min"),
            F.max("forecast_views").alias("forecast_max"),
            when(is_rising, "upward").when(~is_rising, "downward").alias("direction"),
        ),
    ]
    return reduce(with_figures, summaries, totals)


def _filter_to_top_channels(catalog: DataFrame, count: int) -> DataFrame:
    # Safe to broadcast: at most ``count`` rows.
    return catalog.join(
        broadcast(get_top_channels(catalog, count).select(_CHANNEL)), _CHANNEL, "semi"
    )


def _average_engagement() -> Column:
    """Average the rounded percentages, scaling them to whole numbers so floating-point error cannot break ties."""
    scale = 10**ENGAGEMENT_DIGITS
    return (avg(rint(F.col("engagement_pct") * scale)) / scale).alias(
        "average_engagement_pct"
    )
