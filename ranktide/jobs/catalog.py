"""Jobs that build the video catalog (one row per video) and the reports derived from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ranktide.functions.aggregates import sum_or_zero
from ranktide.jobs.outputs import write_outputs
from ranktide.jobs.quarantine import quarantine_files
from ranktide.operators import catalog, trend
from ranktide.operators.grouping import global_aggregate
from ranktide.plans.catalog import build_catalog_from_files, video_catalog
from ranktide.plans.inputs import load_archived_videos
from ranktide.sources.sinks import write_json, write_table
from ranktide.sources.storage import resolve_output_folder, stage, staging_scope
from ranktide.sources.tables import read_table


@staging_scope()
def catalog_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the video catalog, its trends, forecast and channel comparisons, and return its JSON summary."""
    output_path = resolve_output_folder(spark, output_dir)
    return _write_reports(
        write_table(video_catalog(spark, data_dir), f"{output_path}/video_catalog"),
        output_path,
    )


@staging_scope()
def archive_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog and its reports from the snapshot archive only, and return the catalog with row lineage.

    Malformed files are quarantined. File, item and video counts are written to ``load_counts``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    categories = read_table(spark, data_dir, "video_categories")
    parsed = stage(load_archived_videos(spark, data_dir))
    quarantine_files(parsed, output_path)
    videos = write_table(
        build_catalog_from_files(parsed, categories), f"{output_path}/video_catalog"
    )
    items_per_file = (
        parsed.filter("NOT is_malformed")
        .groupBy("object_key")
        .agg(F.max("item_position").alias("items"))
    )
    counts = items_per_file.agg(
        count("*").alias("files_loaded"), sum_or_zero("items").alias("raw_items")
    )
    write_json(
        counts.withColumn("catalog_videos", global_aggregate(videos, count("*"))),
        f"{output_path}/load_counts",
    )
    _write_reports(videos, output_path)
    return videos


def _write_reports(videos: DataFrame, output_path: str) -> DataFrame:
    """Write the reports for a materialised catalog, and return its summary."""
    builders = {
        "weekly_trend_fit": lambda: trend.fit_weekly_trend(
            trend.compute_weekly_medians(videos)
        ),
        "top_channels": partial(catalog.top_channels, videos),
        "top_channel_monthly": partial(catalog.top_channel_monthly, videos),
        "engagement_leaders": partial(catalog.engagement_leaders, videos),
        "catalog_profile": partial(catalog.catalog_profile, videos),
    }
    tables = write_outputs(videos.sparkSession, output_path, builders)
    trend_fit = tables["weekly_trend_fit"]
    forecast = write_table(
        trend.forecast_weekly_views(trend_fit), f"{output_path}/weekly_views_forecast"
    )
    summary = catalog.summarise_catalog(
        videos, tables["top_channels"], trend_fit, forecast
    )
    return write_json(summary, f"{output_path}/catalog_summary")
