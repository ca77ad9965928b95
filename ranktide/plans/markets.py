"""Queries for market trends and cross-market video reach."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import markets, reach, spread
from ranktide.operators.lenses import filter_by_values
from ranktide.plans.inputs import load_history, load_observations
from ranktide.sources.storage import stores_result


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observation counts, distinct videos and channels, rank, velocity and engagement by market."""
    return markets.regional_trends(load_history(spark, data_dir))


def market_distinctiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each market's category distribution is from the overall distribution."""
    return markets.market_distinctiveness(load_observations(spark, data_dir))


def market_composition_grid(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Pivot the shares of the top categories, or the given category, into one column per expected market."""
    return markets.composition_grid(
        markets.market_composition(load_observations(spark, data_dir), category)
    )


def cross_region_rank(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return per-market ranks for videos that trended in multiple markets."""
    return reach.cross_region_rank(
        filter_by_values(load_observations(spark, data_dir), id=video_id)
    )


def video_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets in which each video trended."""
    return reach.video_reach(load_observations(spark, data_dir))


def top_local_videos(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each market's top single-market videos by observation count."""
    return reach.get_top_local_videos(load_observations(spark, data_dir), count)


@stores_result
def reach_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rank, velocity and engagement between cross-market and single-market videos."""
    return reach.reach_performance(load_history(spark, data_dir))


@stores_result
def reach_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and the velocity lift of cross-market videos by trailing window and category."""
    return reach.compute_reach_by_window(load_history(spark, data_dir))


@stores_result
def market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video overlap, how often each market leads, and the lead time for each pair of markets."""
    return spread.compute_market_spread(load_observations(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video and channel counts by market and week in a single pass."""
    return reach.approx_distinct_reach(load_observations(spark, data_dir))
