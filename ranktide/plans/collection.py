"""Queries on fetched charts and archived files."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import collection
from ranktide.plans.inputs import load_parsed_archive, load_snapshot_files
from ranktide.sources.archive import extract_archived_windows, find_malformed_files
from ranktide.sources.tables import read_table


def validate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each fetch: written, skipped, not reached, or rejected with a validation error."""
    archived_windows_df = extract_archived_windows(load_snapshot_files(spark, data_dir))
    outcomes_df = collection.fetch_outcomes(
        read_table(spark, data_dir, "chart_fetches"), archived_windows_df
    )
    return outcomes_df.select(
        "fetch_id", "run_id", "region_code", "window_start", "records", "outcome"
    )


def channels_to_look_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel IDs to look up when enriching each fetch."""
    return collection.channels_to_look_up(read_table(spark, data_dir, "chart_fetches"))


def malformed_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived snapshot files that cannot be parsed."""
    return find_malformed_files(load_parsed_archive(spark, data_dir))
