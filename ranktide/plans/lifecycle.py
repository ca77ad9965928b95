"""Video lifecycle queries: chart entry, survival and exit."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.operators import lifecycle, survival, turnover
from ranktide.operators.lenses import filter_by_values
from ranktide.plans.inputs import load_history, load_observations, load_snapshot_sizes
from ranktide.plans.momentum import daily_last_observation
from ranktide.sources.storage import stage


def video_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart entry, peak and exit for each video and market."""
    return lifecycle.video_lifecycles(load_observations(spark, data_dir))


def snapshot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained videos, dropouts, entries and re-entries between consecutive snapshots."""
    return turnover.snapshot_transitions(
        load_history(spark, data_dir), load_snapshot_sizes(spark, data_dir)
    )


def dropout_reentry_events(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return chart dropout and re-entry events, optionally filtered to one video."""
    history = filter_by_values(load_history(spark, data_dir), id=video_id)
    return turnover.find_dropouts_and_reentries(
        history, load_snapshot_sizes(spark, data_dir)
    )


def lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on the chart, entry and latest rank, and weekly cohort for each video and market."""
    return lifecycle.lifecycle_summary(daily_last_observation(spark, data_dir))


def lifecycle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum chart lifetime and the re-entry rate by market and category."""
    return lifecycle.lifecycle_kpis(daily_last_observation(spark, data_dir))


def cohort_survival(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Compute the first-week survival curve for each entry cohort, optionally filtered to one category."""
    return survival.compute_cohort_survival(
        filter_by_values(
            daily_last_observation(spark, data_dir), category_name=category
        )
    )


def mature_cohort_survival(
    spark: SparkSession, data_dir: str, category: str | None = None, cohorts: int = 4
) -> DataFrame:
    """Return survival curves for the latest cohorts that are at least a week old."""
    return survival.get_latest_mature_cohorts(
        cohort_survival(spark, data_dir, category), cohorts
    )


def survival_examples(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the three top-ranked videos for each point on the survival curves."""
    daily_observations = daily_last_observation(spark, data_dir)
    return survival.get_survival_examples(
        filter_by_values(daily_observations, region_code=region, category_name=category)
    )


def lifetime_distribution(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compute the distribution of chart lifetimes in days."""
    return lifecycle.lifetime_distribution(
        _stage_filtered_summary(spark, data_dir, region, category)
    )


def entry_rank_vs_lifetime(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compute the median chart lifetime by entry rank band."""
    return lifecycle.entry_rank_vs_lifetime(
        _stage_filtered_summary(spark, data_dir, region, category)
    )


def _stage_filtered_summary(
    spark: SparkSession, data_dir: str, region: str | None, category: str | None
) -> DataFrame:
    daily_observations = filter_by_values(
        daily_last_observation(spark, data_dir),
        region_code=region,
        category_name=category,
    )
    summary = lifecycle.lifecycle_summary(daily_observations)
    return stage(
        summary.select(
            *VIDEO_REGION_KEY,
            "observed_lifetime_days",
            "entry_rank",
            "entry_rank_band",
            "video_title"
        )
    )
