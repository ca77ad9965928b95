"""Queries on channels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import channels
from ranktide.plans.inputs import load_history, load_observations
from ranktide.sources.storage import stage, stores_result


def channel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presence, rank, growth and dominance metrics per channel and region."""
    return channels.channel_trends(load_history(spark, data_dir))


def channel_daily_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in observation count between consecutive calendar days per channel and region."""
    return channels.channel_daily_momentum(load_observations(spark, data_dir))


def channel_daily_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's daily share of chart observations per region."""
    return channels.channel_daily_dominance(load_observations(spark, data_dir))


@stores_result
def channel_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count distribution and the number of channels in each size class."""
    return channels.profile_channel_sizes(
        stage(channels.classify_channels_by_size(load_observations(spark, data_dir)))
    )


@stores_result
def channel_size_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart performance metrics for each channel size class."""
    return channels.channel_size_performance(load_observations(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's subscriber count, video count and rank metrics across all regions."""
    return channels.compute_channel_performance(load_observations(spark, data_dir))


@stores_result
def subscriber_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman correlation matrix of subscriber count and chart performance metrics."""
    return channels.subscriber_rank_correlation(load_observations(spark, data_dir))


def compare_channels(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Compare the named channels, defaulting to the two with the most observations."""
    observations_df = load_observations(spark, data_dir)
    if names is None:
        names = [
            channel.channel_name
            for channel in channels.get_most_observed_channels(
                observations_df, 2
            ).collect()
        ]
    return channels.compare_channels(observations_df, names)


@stores_result
def channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of chart observations held by the top channels."""
    return channels.compute_channel_concentration(load_observations(spark, data_dir))
