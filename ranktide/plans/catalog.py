"""Queries on the deduplicated video catalog (one row per video)."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import catalog, trend
from ranktide.plans.inputs import has_archive, load_archived_videos
from ranktide.sources.archive import ITEM_KEY, filter_archived_items
from ranktide.sources.history_table import HistoryTable
from ranktide.sources.storage import stage, stores_result
from ranktide.sources.tables import has_table, read_table


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, cleaned row per video from the history, falling back to the archive if none is loaded."""
    categories_df = read_table(spark, data_dir, "video_categories")
    has_history = (
        has_table(spark, data_dir, "chart_observations")
        or HistoryTable(spark, data_dir).is_stored
    )
    if not has_history and has_archive(spark, data_dir):
        return build_catalog_from_files(
            load_archived_videos(spark, data_dir), categories_df
        ).drop(*ITEM_KEY)
    raw_df = read_table(spark, data_dir, "chart_observations")
    return catalog.video_catalog(raw_df, categories_df, ["obs_id"]).drop("obs_id")


def build_catalog_from_files(
    parsed_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Build the video catalog from parsed snapshot files, retaining each row's source item key."""
    return catalog.video_catalog(
        filter_archived_items(parsed_df), categories_df, ITEM_KEY
    )


@stores_result
def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for views, likes, comments and engagement across videos."""
    return catalog.catalog_profile(_stage_analysis_catalog(spark, data_dir))


@stores_result
def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channels by total video views."""
    return catalog.top_channels(_stage_analysis_catalog(spark, data_dir))


@stores_result
def top_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly median video views for the top channels."""
    return catalog.top_channel_monthly(_stage_analysis_catalog(spark, data_dir))


def engagement_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channels by average engagement rate among those meeting the minimum video count."""
    return catalog.engagement_leaders(video_catalog(spark, data_dir))


@stores_result
def category_engagement_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of engagement for each category."""
    return catalog.compute_category_engagement_distribution(
        _stage_analysis_catalog(spark, data_dir)
    )


@stores_result
def log_views_histogram(
    spark: SparkSession, data_dir: str, bins: int = catalog.HISTOGRAM_BINS
) -> DataFrame:
    """Return a log-scale histogram of views per video."""
    return catalog.compute_log_views_histogram(
        _stage_analysis_catalog(spark, data_dir), bins
    )


@stores_result
def weekly_trend_fit(
    spark: SparkSession, data_dir: str, degree: int = trend.TREND_DEGREE
) -> DataFrame:
    """Return weekly median views and likes with their fitted polynomial trends."""
    return trend.fit_weekly_trend(
        trend.compute_weekly_medians(_stage_analysis_catalog(spark, data_dir)), degree
    )


@stores_result
def weekly_views_forecast(
    spark: SparkSession, data_dir: str, degree: int = trend.TREND_DEGREE
) -> DataFrame:
    """Forecast weekly median views for the next eight weeks by extrapolating the trend."""
    return trend.forecast_weekly_views(
        trend.compute_weekly_medians(_stage_analysis_catalog(spark, data_dir)), degree
    )


def _stage_analysis_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(video_catalog(spark, data_dir).select(*catalog.ANALYSIS_COLUMNS))
