"""Data quality queries for the observation history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import EXPECTED_MARKETS, EXPECTED_RECORDS
from ranktide.operators import quality, snapshots
from ranktide.operators.cleaning import OBSERVATION_COLUMNS, filter_invalid_timestamps
from ranktide.plans.inputs import load_observations, load_snapshot_sizes


def untimed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a missing or unparseable timestamp."""
    return filter_invalid_timestamps(load_observations(spark, data_dir)).select(
        *OBSERVATION_COLUMNS
    )


def shortest_snapshots(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the snapshots with the fewest records."""
    return snapshots.get_smallest_snapshots(
        snapshots.with_completion(load_snapshot_sizes(spark, data_dir)), count
    )


def region_collection_summary(
    spark: SparkSession, data_dir: str, expected: int = EXPECTED_RECORDS
) -> DataFrame:
    """Summarise snapshot sizes, intervals and missed collection windows by market."""
    return snapshots.summarise_collection_by_region(
        load_snapshot_sizes(spark, data_dir), expected
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's snapshot intervals that exceed the gap threshold."""
    return snapshots.collection_gaps(load_snapshot_sizes(spark, data_dir))


def longest_snapshot_intervals(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the longest intervals between consecutive snapshots of the same market."""
    return snapshots.get_longest_intervals(load_snapshot_sizes(spark, data_dir), count)


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is missing or unparseable, overall and by day."""
    return quality.missing_fields(load_observations(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations in the history."""
    return quality.duplicate_observations(load_observations(spark, data_dir))


def daily_region_presence(
    spark: SparkSession,
    data_dir: str,
    expected_markets: Sequence[str] = EXPECTED_MARKETS,
) -> DataFrame:
    """Report the collected and missing markets for each day."""
    return quality.daily_region_presence(
        load_observations(spark, data_dir), expected_markets
    )


def enrichment_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of observations enriched with category and channel data."""
    return quality.enrichment_completeness(load_observations(spark, data_dir))


def unenriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with no channel data."""
    return quality.filter_unenriched_observations(load_observations(spark, data_dir))


def market_health(
    spark: SparkSession,
    data_dir: str,
    expected_markets: Sequence[str] = EXPECTED_MARKETS,
) -> DataFrame:
    """Report each market's status (present, missing or unexpected) and volume of usable data."""
    return quality.compute_market_health(
        load_observations(spark, data_dir), expected_markets
    )
