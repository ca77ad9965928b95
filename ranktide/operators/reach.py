"""Cross-market reach metrics. The reach of a video is the number of markets in which it trended."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.functions.aggregates import last_non_null
from ranktide.functions.numbers import divide_if_positive
from ranktide.functions.times import week_start
from ranktide.operators.cleaning import chronological_order, filter_valid_dates
from ranktide.operators.grouping import attach, global_aggregate, get_top_n_per_group
from ranktide.operators.lenses import (
    FULL_HISTORY,
    with_category_lens,
    with_lens,
    with_region_lens,
    with_time_window,
)
from ranktide.operators.ordering import (
    with_range_partitioned_measures,
    row_number_measure,
)
from ranktide.operators.performance import (
    GROWTH_METRICS,
    build_aggregates,
    compute_rank_stats,
    count_rank_frequencies,
)
from ranktide.operators.quantiles import compute_quantiles
from ranktide.sources.storage import stage

# The two reach types.
CROSS_REGION = "cross_region"
REGION_SPECIFIC = "region_specific"

# The minimum reach of a cross-region video, and the highest reach that is reported individually.
CROSS_REGION_MIN_MARKETS = 2
WIDE_REACH_MIN_MARKETS = 4


def count_distinct_markets(
    observations: DataFrame,
    keys: Sequence[str],
    output_column: str = "regions_trending",
) -> DataFrame:
    """Count distinct markets per group, such as per video or per video and day."""
    return observations.groupBy(*keys).agg(
        count_distinct("region_code").alias(output_column)
    )


def cross_region_rank(observations: DataFrame) -> DataFrame:
    """Compute rank statistics for each cross-region video in every market where it trended."""
    cross_region_df = count_distinct_markets(observations, ["id"]).filter(
        _is_cross_region()
    )
    rank_metrics = ("observations", "average_rank", "best_rank")
    title = last_non_null("video_title", *chronological_order()).alias("video_title")
    video_market_df = observations.groupBy(*VIDEO_REGION_KEY).agg(
        *build_aggregates(*rank_metrics), title
    )
    return attach(video_market_df, cross_region_df, ["id"], "inner").select(
        *VIDEO_REGION_KEY, "regions_trending", *rank_metrics, "video_title"
    )


def video_reach(observations: DataFrame) -> DataFrame:
    """Return each video's markets. ``local_position`` ranks single-market videos by row count within their market."""
    videos_df = _videos(observations).withColumn(
        "home", when(~_is_cross_region(), col("region_list")[0])
    )
    ranked_df = with_range_partitioned_measures(
        videos_df, ["home"], [desc("observations"), "id"], position=row_number_measure()
    )
    total_regions = global_aggregate(observations, count_distinct("region_code"))
    return ranked_df.select(
        "id",
        "region_list",
        "regions_trending",
        (col("regions_trending") == total_regions).alias("in_all_regions"),
        _reach_type().alias("reach_type"),
        "observations",
        "first_seen",
        "last_seen",
        "video_title",
        when(~_is_cross_region(), col("position").cast("int")).alias("local_position"),
    )


def classify_video_reach(observations: DataFrame) -> DataFrame:
    """Return the ``reach_type`` of each video."""
    return count_distinct_markets(observations, ["id"]).select(
        "id", _reach_type().alias("reach_type")
    )


def get_top_local_videos(observations: DataFrame, limit: int = 5) -> DataFrame:
    """Return each market's most frequently observed videos among those that trended only there."""
    local_videos_df = (
        _videos(observations)
        .filter(~_is_cross_region())
        .withColumn("region_code", col("region_list")[0])
    )
    top_videos_df = get_top_n_per_group(
        local_videos_df, ["region_code"], [desc("observations"), "id"], limit
    )
    return top_videos_df.selectExpr(
        "region_code", "position AS local_position", "id", "video_title", "observations"
    )


def reach_performance(history: DataFrame) -> DataFrame:
    """Compare cross-region and region-specific videos using observation-weighted metrics.

    Rows are pre-aggregated per video to avoid joining every observation to its video's reach.
    """
    average_columns = ("view_velocity", "engagement_rate")
    partial_aggregates = [
        expr(f"{function}({name}) AS {name}_{function}")
        for name in average_columns
        for function in ("sum", "count")
    ]
    videos_df = stage(
        history.groupBy("id")
        .agg(
            count_distinct("region_code").alias("regions_trending"),
            F.count("*").alias("rows"),
            *partial_aggregates,
        )
        .withColumn("reach_type", _reach_type())
    )
    metrics_df = videos_df.groupBy("reach_type").agg(
        F.count("*").alias("unique_videos"),
        expr("sum(regions_trending * rows) / sum(rows) AS average_regions_trending"),
        *[
            expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS average_{name}")
            for name in average_columns
        ],
    )
    rank_counts_df = attach(
        count_rank_frequencies(history, ["id"]),
        videos_df.select("id", "reach_type"),
        ["id"],
    )
    metric_columns = (
        "unique_videos",
        "observations",
        "average_regions_trending",
        "average_rank",
        "median_rank",
        *GROWTH_METRICS,
    )
    return metrics_df.join(
        compute_rank_stats(rank_counts_df, ["reach_type"]), "reach_type"
    ).select("reach_type", *metric_columns)


def compute_reach_by_window(history: DataFrame) -> DataFrame:
    """Compute the reach distribution and cross-region view velocity lift per trailing window and category."""
    lens_keys = ["time_window", "category_lens"]
    valid_df = stage(
        filter_valid_dates(history).select(
            *VIDEO_REGION_KEY, "fetch_date", "category_name", "view_velocity"
        )
    )
    latest_day = lit(valid_df.agg(F.max("fetch_date")).first()[0]).cast("date")

    def apply_lenses(df: DataFrame) -> DataFrame:
        return with_category_lens(with_time_window(df, latest_day))

    # A video reached a market in a trailing window if and only if its last date there falls in that window.
    last_seen_df = valid_df.groupBy(*VIDEO_REGION_KEY, "category_name").agg(
        F.max("fetch_date").alias("fetch_date")
    )
    reach_df = stage(
        count_distinct_markets(apply_lenses(last_seen_df), [*lens_keys, "id"])
    )
    market_count = col("regions_trending")
    distribution_df = reach_df.groupBy(*lens_keys).agg(
        F.count("*").alias("videos"),
        array(
            *[
                count_if(market_count == count)
                for count in range(1, WIDE_REACH_MIN_MARKETS + 1)
            ]
        ).alias("videos_by_reach"),
        avg(_is_cross_region().cast("int")).alias("cross_region_share"),
        avg((market_count >= WIDE_REACH_MIN_MARKETS).cast("int")).alias(
            "four_region_share"
        ),
    )
    cross_region_df = reach_df.filter(_is_cross_region())
    classified_df = attach(
        apply_lenses(valid_df), cross_region_df, [*lens_keys, "id"]
    ).withColumn("crossed", market_count.isNotNull())
    velocities_df = (
        compute_quantiles(
            classified_df, [*lens_keys, "crossed"], "view_velocity", median=0.5
        )
        .groupBy(*lens_keys)
        .agg(
            expr("max(median) FILTER (WHERE NOT crossed) AS local_velocity"),
            expr("max(median) FILTER (WHERE crossed) AS cross_velocity"),
        )
    )
    lift = divide_if_positive("cross_velocity", "local_velocity")
    return distribution_df.join(velocities_df, lens_keys, "left").withColumn(
        "velocity_lift", lift
    )


def approx_distinct_reach(
    observations: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct videos and channels per market and week, with rollups over markets and time.

    HyperLogLog sketches are built once per market and week, then merged for the rollups. The default
    precision has a standard error below one percent.
    """
    distinct_columns = {"approx_videos": "id", "approx_channels": "channel_name"}
    # Hash the values first: sketches ignore empty strings, which are valid names here.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision_bits).alias(
            name
        )
        for name, column in distinct_columns.items()
    ]
    weekly_df = (
        filter_valid_dates(observations)
        .groupBy("region_code", week_start("fetch_date").alias("week"))
        .agg(*build_aggregates("observations"), *sketches)
    )
    expanded_df = with_lens(
        with_region_lens(weekly_df), "period", col("week").cast("string"), FULL_HISTORY
    )
    return expanded_df.groupBy("region_lens", "period").agg(
        F.sum("observations").alias("observations"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_columns
        ],
    )


def _videos(observations: DataFrame) -> DataFrame:
    videos_df = observations.groupBy("id").agg(
        sort_array(collect_set("region_code")).alias("region_list"),
        *build_aggregates("observations"),
        F.min("fetch_timestamp").alias("first_seen"),
        F.max("fetch_timestamp").alias("last_seen"),
        last_non_null("video_title", "region_code", *chronological_order()).alias(
            "video_title"
        ),
    )
    return videos_df.withColumn("regions_trending", size("region_list").cast("bigint"))


def _is_cross_region() -> Column:
    return col("regions_trending") >= CROSS_REGION_MIN_MARKETS


def _reach_type() -> Column:
    return when(_is_cross_region(), CROSS_REGION).otherwise(REGION_SPECIFIC)
