"""Video momentum queries: rank movement, growth and velocity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import OBSERVATION_KEY
from ranktide.operators import momentum
from ranktide.operators.cleaning import filter_valid_timestamps
from ranktide.plans.inputs import load_history, load_observations


def video_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank movement, growth, velocity and engagement for each observation."""
    return load_history(spark, data_dir).select(
        "obs_id", *OBSERVATION_KEY, *momentum.MOMENTUM_COLUMNS
    )


def growth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view growth acceleration and flag new entries for observations with a valid timestamp."""
    history = filter_valid_timestamps(
        momentum.with_acceleration(load_history(spark, data_dir))
    )
    return history.select(
        "obs_id", *OBSERVATION_KEY, "view_velocity", *momentum.ACCELERATION_COLUMNS
    )


def latest_video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rank and momentum metrics for each video and market."""
    return momentum.get_latest_states(load_history(spark, data_dir))


def rising_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all videos whose latest rank in a market improved, ranked by largest gain."""
    return momentum.rising_videos(latest_video_state(spark, data_dir))


def daily_last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observation for each video, market and day."""
    return momentum.get_daily_observations(load_observations(spark, data_dir))


def fastest_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest rank gains and drops between consecutive observations."""
    return momentum.fastest_movers(load_history(spark, data_dir), count)


def rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute rank change for each video and market."""
    return momentum.rank_volatility(load_history(spark, data_dir))


def most_observed_videos(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top videos by observation count across all markets."""
    return momentum.get_most_observed_videos(load_observations(spark, data_dir), count)


def video_drilldown(
    spark: SparkSession, data_dir: str, video_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the rank history of the given videos, defaulting to the ten most observed."""
    observations = load_observations(spark, data_dir)
    if video_ids is None:
        video_ids = [
            row.id
            for row in momentum.get_most_observed_videos(observations, 10).collect()
        ]
    return momentum.video_drilldown(observations, video_ids)
