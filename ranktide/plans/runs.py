"""Collector health queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import runs
from ranktide.operators.quality import data_health
from ranktide.plans.inputs import load_observations, load_run_audits


def run_health_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarise all collector runs, including the time from the last success to ``as_of`` (default: now)."""
    return runs.run_health_summary(
        load_run_audits(spark, data_dir), as_of or datetime.now(UTC)
    )


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs by status."""
    return runs.run_status_counts(load_run_audits(spark, data_dir))


def run_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the number of records fetched and written per run."""
    return runs.run_record_profile(load_run_audits(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run counts and flag days with failed runs."""
    return runs.daily_run_health(load_run_audits(spark, data_dir))


def runs_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that need operator review, with a flag for each reason."""
    return runs.runs_to_review(load_run_audits(spark, data_dir))


def failure_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs by error type."""
    return runs.failure_types(load_run_audits(spark, data_dir))


def health_verdict(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report overall collector and data health at ``as_of`` (default: now), listing any issues."""
    data_health_df = data_health(load_observations(spark, data_dir))
    return runs.health_verdict(
        data_health_df, load_run_audits(spark, data_dir), as_of or datetime.now(UTC)
    )
