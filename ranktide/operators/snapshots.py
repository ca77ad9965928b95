"""Snapshot completeness and collection frequency per market, all derived from ``compute_snapshot_sizes``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lead,
    lit,
    rint,
    when,
)

from ranktide.domain import EXPECTED_RECORDS, SNAPSHOT_KEY, WINDOW_HOURS
from ranktide.functions.aggregates import sum_or_zero
from ranktide.functions.numbers import percentage
from ranktide.functions.times import hours_between, utc_day, window_start
from ranktide.operators.cleaning import clean_observations, filter_valid_timestamps
from ranktide.operators.ordering import (
    lead_measure,
    with_bucketed_measures,
    lag_measure,
)
from ranktide.operators.quantiles import compute_medians
from ranktide.sources.storage import stage

# A gap between a market's snapshots longer than this counts as an outage.
GAP_TOLERANCE_HOURS = 9

MARKET_WINDOW = ("region_code", "window_start")


def compute_snapshot_sizes(observations: DataFrame) -> DataFrame:
    """Count the rows received in each snapshot, including duplicates."""
    return (
        filter_valid_timestamps(observations)
        .groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("records_received"))
    )


def compute_raw_snapshot_sizes(raw_df: DataFrame) -> DataFrame:
    """Compute snapshot sizes from raw rows, aggregating first to parse timestamps per snapshot rather than per row."""
    cleaned_counts_df = clean_observations(
        raw_df.groupBy(*SNAPSHOT_KEY).count(), [*SNAPSHOT_KEY, "count"]
    )
    return (
        filter_valid_timestamps(cleaned_counts_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum("count").alias("records_received"))
    )


def with_adjacent_snapshot_times(sizes: DataFrame) -> DataFrame:
    """Add the timestamps of the previous and next snapshots in the same market."""
    return with_bucketed_measures(
        stage(sizes),
        ["region_code"],
        utc_day("fetch_timestamp"),
        ["fetch_timestamp"],
        previous_time=lag_measure("fetch_timestamp"),
        next_time=lead_measure("fetch_timestamp"),
    )


def with_completion(counts: DataFrame, expected: int = EXPECTED_RECORDS) -> DataFrame:
    """Add completeness columns comparing ``records_received`` with the expected chart size."""
    received = col("records_received")
    return counts.withColumns(
        {
            "record_difference": received - expected,
            "completion_pct": percentage(received, lit(expected)),
            "record_status": when(received < expected, "below_expected").otherwise(
                "complete"
            ),
        }
    )


def get_smallest_snapshots(completeness_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the snapshots with the fewest records."""
    return completeness_df.orderBy("records_received", *SNAPSHOT_KEY).limit(limit)


def count_records_per_window(sizes: DataFrame) -> DataFrame:
    """Count records per market and collection window, with the first and last fetch timestamps."""
    return sizes.groupBy(
        "region_code", window_start("fetch_timestamp").alias("window_start")
    ).agg(
        F.sum("records_received").alias("records_received"),
        F.min("fetch_timestamp").alias("first_fetch"),
        F.max("fetch_timestamp").alias("last_fetch"),
    )


def merge_window_counts(counts: DataFrame) -> DataFrame:
    """Merge ``count_records_per_window`` rows that have the same market and window."""
    return counts.groupBy(*MARKET_WINDOW).agg(
        F.sum("records_received").alias("records_received"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def merge_coverage_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each market's intervals into maximal intervals without an outage (gaps and islands).

    An interval runs from ``first_fetch`` to ``last_fetch``. Inputs can be collection windows, which are shorter
    than the gap tolerance, or previously merged intervals; either way the time range bounds the row count per
    market. ``gap_start`` is the end of the previous merged interval.
    """
    market_window = Window.partitionBy("region_code").orderBy("first_fetch")
    frame_start = Window.unboundedPreceding
    bounds_df = intervals_df.withColumns(
        {
            "gap_start": F.max("last_fetch").over(
                market_window.rowsBetween(frame_start, -1)
            ),
            "newest": F.max("last_fetch").over(
                market_window.rowsBetween(frame_start, Window.unboundedFollowing)
            ),
        }
    )
    interval_starts_df = bounds_df.filter(
        isnull("gap_start") | _is_outage(hours_between("gap_start", "first_fetch"))
    )
    interval_end = coalesce(lead("gap_start").over(market_window), "newest")
    return interval_starts_df.select(
        "region_code", "gap_start", "first_fetch", interval_end.alias("last_fetch")
    )


def find_coverage_gaps(intervals_df: DataFrame) -> DataFrame:
    """Return the outages in ``merge_coverage_intervals`` output, with the estimated missed windows for each."""
    gap_hours = hours_between("gap_start", "first_fetch")
    return intervals_df.filter("gap_start IS NOT NULL").select(
        "region_code",
        "gap_start",
        col("first_fetch").alias("gap_end"),
        gap_hours.alias("gap_hours"),
        _estimate_missed_windows(gap_hours).alias("estimated_missing_windows"),
    )


def collection_gaps(sizes: DataFrame) -> DataFrame:
    """Return the collection outages for each market."""
    return find_coverage_gaps(merge_coverage_intervals(count_records_per_window(sizes)))


def compute_snapshot_intervals(sizes: DataFrame) -> DataFrame:
    """Return each snapshot with its size and the hours since the market's previous snapshot."""
    gap_hours = hours_between("previous_time", "fetch_timestamp").alias("gap_hours")
    return with_adjacent_snapshot_times(sizes).select(
        *SNAPSHOT_KEY, "records_received", "previous_time", gap_hours
    )


def get_longest_intervals(sizes: DataFrame, limit: int = 20) -> DataFrame:
    """Return the longest intervals between consecutive snapshots, across all markets."""
    intervals_df = compute_snapshot_intervals(sizes).filter("gap_hours IS NOT NULL")
    return intervals_df.orderBy(desc("gap_hours"), *SNAPSHOT_KEY).limit(limit)


def summarise_collection_by_region(
    sizes: DataFrame, expected: int = EXPECTED_RECORDS
) -> DataFrame:
    """Summarise snapshot sizes, intervals between snapshots and missed windows per market."""
    intervals_df = stage(compute_snapshot_intervals(sizes))
    record_count = col("records_received")
    gap_hours = col("gap_hours")
    metrics_df = intervals_df.groupBy("region_code").agg(
        count("*").alias("snapshots"),
        count_if(record_count < expected).alias("below_expected"),
        F.min(record_count).alias("min_records"),
        F.max(record_count).alias("max_records"),
        avg(record_count).alias("average_records"),
        avg(gap_hours).alias("average_gap_hours"),
        F.max(gap_hours).alias("max_gap_hours"),
        count_if(_is_outage(gap_hours)).alias("large_gaps"),
        sum_or_zero(
            when(_is_outage(gap_hours), _estimate_missed_windows(gap_hours))
        ).alias("estimated_missing_windows"),
    )
    medians_df = compute_medians(
        intervals_df,
        ["region_code"],
        median_records="records_received",
        median_gap_hours="gap_hours",
    )
    return metrics_df.join(medians_df, "region_code", "left").select(
        "region_code",
        "snapshots",
        "below_expected",
        *[f"{stat}_records" for stat in ("min", "max", "average", "median")],
        *[f"{stat}_gap_hours" for stat in ("average", "median", "max")],
        "large_gaps",
        "estimated_missing_windows",
    )


def _is_outage(gap_hours: Column) -> Column:
    return gap_hours > GAP_TOLERANCE_HOURS


def _estimate_missed_windows(gap_hours: Column) -> Column:
    return greatest(rint(gap_hours / WINDOW_HOURS).cast("bigint") - 1, lit(1))
