"""Rank, growth and engagement changes between consecutive observations of a video in a region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    desc,
    expr,
    nullifzero,
    try_divide,
    when,
)

from ranktide.domain import OBSERVATION_KEY, VIDEO_REGION_KEY, VIDEO_REGION_DAY_KEY
from ranktide.functions.numbers import divide_if_positive, sign_label
from ranktide.functions.times import hours_between
from ranktide.operators.cleaning import (
    VIDEO_COUNTS,
    filter_valid_dates,
    filter_valid_timestamps,
)
from ranktide.operators.grouping import attach, get_first_per_group, get_top_n_per_group
from ranktide.operators.ordering import (
    lead_measure,
    max_measure,
    with_window_measures,
    with_range_partitioned_measures,
    row_number_measure,
    lag_measure,
    running_total_measure,
    min_measure,
)

HISTORY_ORDER = ("fetch_timestamp", "obs_id")

MOMENTUM_COLUMNS = (
    "previous_rank",
    "rank_movement",
    "trending_observations",
    "hours_trending",
    "days_trending",
    "elapsed_hours",
    "view_growth",
    "like_growth",
    "comment_growth",
    "view_velocity",
    "like_velocity",
    "comment_velocity",
    "engagement_rate",
    "engagement_rate_movement",
)
ACCELERATION_COLUMNS = (
    "view_velocity_change",
    "view_growth_trend",
    "first_seen",
    "last_seen",
    "is_new_entry",
)

# Columns displayed for each video in leaderboards and rising video lists.
CARD_COLUMNS = (
    "fetch_timestamp",
    "video_title",
    "channel_name",
    "category_name",
    "previous_rank",
    "trending_rank",
    "rank_movement",
    "view_velocity",
)

_OBSERVED_COLUMNS = (
    "video_title",
    "channel_name",
    "category_name",
    "trending_rank",
    "view_count",
)
_COUNTERS = ("view", "like", "comment")


def video_history(observations: DataFrame) -> DataFrame:
    """Add rank movement, growth, velocity and engagement metrics relative to the previous observation.

    A history is the timestamped rows of one video in one region, ordered by timestamp and then load order.
    Duplicates are kept, and null operands produce null. In addition to ``MOMENTUM_COLUMNS``, each row gets
    the first, last, previous and next timestamps in its history.
    """
    # Null timestamps sort first, so a row has a predecessor if and only if ``previous_seen`` is not null.
    windowed = with_window_measures(
        observations,
        VIDEO_REGION_KEY,
        HISTORY_ORDER,
        first_seen=min_measure("fetch_timestamp"),
        last_seen=max_measure("fetch_timestamp"),
        previous_seen=lag_measure("fetch_timestamp"),
        next_seen=lead_measure("fetch_timestamp"),
        trending_observations=running_total_measure(
            expr("int(fetch_timestamp IS NOT NULL)")
        ),
        **{f"_{name}": lag_measure(name) for name in ("trending_rank", *VIDEO_COUNTS)},
    )
    previous = {
        name: expr(f"if(previous_seen IS NULL, NULL, _{name})")
        for name in ("trending_rank", *VIDEO_COUNTS)
    }
    current = {name: col(name) for name in previous}
    elapsed_hours = hours_between("previous_seen", "fetch_timestamp")
    hours_trending = hours_between("first_seen", "fetch_timestamp")
    growth = {
        counter: current[f"{counter}_count"] - previous[f"{counter}_count"]
        for counter in _COUNTERS
    }
    engagement = _engagement_rate(current)
    return windowed.withColumns(
        {
            "previous_rank": previous["trending_rank"],
            "rank_movement": rank_movement(
                previous["trending_rank"], current["trending_rank"]
            ),
            "trending_observations": nullifzero("trending_observations"),
            "hours_trending": hours_trending,
            "days_trending": hours_trending / 24,
            "elapsed_hours": elapsed_hours,
            **{f"{counter}_growth": growth[counter] for counter in _COUNTERS},
            **{
                f"{counter}_velocity": try_divide(growth[counter], elapsed_hours)
                for counter in _COUNTERS
            },
            "engagement_rate": engagement,
            "engagement_rate_movement": engagement - _engagement_rate(previous),
        }
    ).drop(*[f"_{name}" for name in previous])


def rank_movement(earlier_rank: Column, later_rank: Column) -> Column:
    """Return the rank positions gained between two observations; negative for a drop."""
    return earlier_rank.cast("bigint") - later_rank


def with_acceleration(history: DataFrame) -> DataFrame:
    """Add the change in view velocity, its trend label and a new entry flag."""
    windowed = with_window_measures(
        history, VIDEO_REGION_KEY, HISTORY_ORDER, _velocity=lag_measure("view_velocity")
    )
    velocity_change = col("view_velocity") - col("_velocity")
    return windowed.withColumns(
        {
            "view_velocity_change": velocity_change,
            "view_growth_trend": sign_label(
                velocity_change, "accelerating", "decelerating", "stable"
            ),
            "is_new_entry": col("fetch_timestamp") == col("first_seen"),
        }
    ).drop("_velocity")


def get_latest_states(history: DataFrame) -> DataFrame:
    """Return the latest observation per video and region, with its momentum metrics."""
    excluded_cols = ("elapsed_hours", "like_growth", "comment_growth")
    metric_cols = [name for name in MOMENTUM_COLUMNS if name not in excluded_cols]
    latest = history.filter("fetch_timestamp IS NOT NULL AND next_seen IS NULL")
    return latest.select(
        *VIDEO_REGION_KEY,
        "obs_id",
        "fetch_timestamp",
        "fetch_date",
        *_OBSERVED_COLUMNS,
        *metric_cols,
    )


def get_last_row_per_day(observations: DataFrame) -> DataFrame:
    """Return the latest row per video, region and ``fetch_date``, keeping all columns."""
    return get_first_per_group(
        filter_valid_dates(filter_valid_timestamps(observations)),
        VIDEO_REGION_DAY_KEY,
        [desc(name) for name in HISTORY_ORDER],
    )


def get_daily_observations(observations: DataFrame) -> DataFrame:
    """Downsample observations to one end-of-day snapshot per video, region and day."""
    return get_last_row_per_day(observations).select(
        *VIDEO_REGION_DAY_KEY, "obs_id", "fetch_timestamp", *_OBSERVED_COLUMNS
    )


def rising_videos_order() -> list[Column]:
    """Return the sort keys for rising videos: rank gain, then view velocity, with deterministic tie-breakers."""
    return [desc("rank_movement"), desc("view_velocity"), asc("region_code"), asc("id")]


def rising_videos(states: DataFrame) -> DataFrame:
    """Return all latest states with a positive rank movement, ranked by largest gain."""
    rising = states.filter("rank_movement > 0").select(*VIDEO_REGION_KEY, *CARD_COLUMNS)
    ranked = with_range_partitioned_measures(
        rising, [], rising_videos_order(), position=row_number_measure()
    )
    return ranked.select(*VIDEO_REGION_KEY, "position", *CARD_COLUMNS)


def fastest_movers(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest rank changes in each direction, breaking ties by earliest observation."""
    direction = when(col("rank_movement") > 0, "rising").otherwise("falling")
    changes = history.filter("rank_movement != 0").withColumn("direction", direction)
    top_changes = get_top_n_per_group(
        changes, ["direction"], [F.abs("rank_movement").desc(), *HISTORY_ORDER], count
    )
    return top_changes.select(
        "direction",
        "position",
        "obs_id",
        *OBSERVATION_KEY,
        "previous_rank",
        "trending_rank",
        "rank_movement",
    )


def rank_volatility(history: DataFrame, min_changes: int = 3) -> DataFrame:
    """Compute mean absolute rank movement per video and region, requiring at least ``min_changes`` non-null values."""
    movement_stats = history.groupBy(*VIDEO_REGION_KEY).agg(
        F.count("rank_movement").alias("rank_changes"),
        avg(F.abs("rank_movement")).alias("average_rank_movement"),
    )
    return movement_stats.filter(col("rank_changes") >= min_changes)


def get_most_observed_videos(observations: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` videos by observation count across all regions, excluding those observed only once."""
    repeated = _count_observations_per_video(observations).filter(
        "total_observations > 1"
    )
    return repeated.orderBy(desc("total_observations"), "id").limit(count)


def video_drilldown(observations: DataFrame, video_ids: Sequence[str]) -> DataFrame:
    """Return the full rank history of the given videos in every region. The ID filter is pushed down to the scan."""
    selected = observations.filter(col("id").isin(list(video_ids)))
    # Safe to broadcast: at most one row per requested ID.
    history = attach(
        video_history(selected),
        broadcast(_count_observations_per_video(selected)),
        ["id"],
    )
    return history.select(
        "obs_id",
        *OBSERVATION_KEY,
        "trending_rank",
        "previous_rank",
        "rank_movement",
        "total_observations",
    )


def _count_observations_per_video(observations: DataFrame) -> DataFrame:
    return observations.groupBy("id").agg(F.count("*").alias("total_observations"))


def _engagement_rate(counts: dict[str, Column]) -> Column:
    return divide_if_positive(
        counts["like_count"] + counts["comment_count"], counts["view_count"]
    )
