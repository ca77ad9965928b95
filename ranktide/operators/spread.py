"""Overlap and lead-lag metrics for videos that spread between markets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.functions.aggregates import median_from_counts, sum_or_zero
from ranktide.functions.times import hours_between, window_start
from ranktide.operators.cleaning import filter_valid_timestamps
from ranktide.operators.grouping import attach
from ranktide.operators.reach import CROSS_REGION_MIN_MARKETS
from ranktide.sources.storage import stage


def compute_market_spread(observations: DataFrame) -> DataFrame:
    """Compute video overlap, lead counts and median lead time for each ordered pair of markets that share a video.

    A video's entry into a market is the first collection window in which it is seen there. Two entries are compared
    only if both fall after the first window of both markets, since the entry time of a video that was already
    trending when collection began is unknown.

    The self-join uses one row per cross-region video and market, not per observation, and its output is aggregated
    immediately. No video produces more pairs than the result has rows.
    """
    entries_df = stage(
        filter_valid_timestamps(observations)
        .groupBy(*VIDEO_REGION_KEY)
        .agg(window_start(F.min("fetch_timestamp")).alias("entry"))
    )
    markets_df = stage(
        entries_df.groupBy("region_code").agg(
            F.min("entry").alias("opening"), count("*").alias("videos")
        )
    )
    cross_region_df = (
        entries_df.groupBy("id")
        .count()
        .filter(col("count") >= CROSS_REGION_MIN_MARKETS)
    )
    cross_region_entries_df = stage(
        attach(
            attach(entries_df, cross_region_df, ["id"], "semi"),
            markets_df,
            ["region_code"],
        )
    )

    origin_entry = col("origin.entry")
    target_entry = col("target.entry")
    is_comparable = least(origin_entry, target_entry) > greatest(
        "origin.opening", "target.opening"
    )
    lead_counts_df = (
        cross_region_entries_df.alias("origin")
        .join(cross_region_entries_df.alias("target"), "id")
        .filter("origin.region_code != target.region_code")
        .groupBy(
            col("origin.region_code").alias("from_region"),
            col("target.region_code").alias("to_region"),
            "origin.videos",
            when(is_comparable, hours_between(origin_entry, target_entry)).alias(
                "lead"
            ),
        )
        .count()
    )
    lead_hours = col("lead")
    video_count = col("count")
    grouped_by_pair = lead_counts_df.withColumn(
        "led_by", when(lead_hours > 0, lead_hours)
    ).groupBy("from_region", "to_region")
    return grouped_by_pair.agg(
        F.sum(video_count).alias("shared_videos"),
        (F.sum(video_count) / F.max("videos")).alias("overlap_share"),
        sum_or_zero(when(lead_hours.isNotNull(), video_count)).alias(
            "comparable_videos"
        ),
        sum_or_zero(when(lead_hours > 0, video_count)).alias("led_videos"),
        sum_or_zero(when(lead_hours == 0, video_count)).alias("simultaneous_videos"),
        median_from_counts("led_by").alias("median_lead_hours"),
    )
