"""Queries on categories."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import categories
from ranktide.plans.inputs import load_history, load_observations
from ranktide.sources.storage import stores_result


def category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category names available for filtering."""
    return categories.get_category_names(load_observations(spark, data_dir))


def category_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily observation counts and chart share per category and region."""
    return categories.category_daily_trends(load_observations(spark, data_dir))


def category_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of observations and popularity rank per region."""
    return categories.category_region_share(load_observations(spark, data_dir))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank, growth and engagement metrics per category and region."""
    return categories.category_trends(load_history(spark, data_dir))


@stores_result
def content_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share, median velocity and median engagement per category, flagging the leading categories."""
    return categories.get_leading_categories(load_history(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly and daily share of observations for the largest categories."""
    return categories.compute_category_mix(load_observations(spark, data_dir))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate velocity and engagement quartiles per category in a single pass."""
    return categories.approx_category_quantiles(load_history(spark, data_dir))
