"""Report jobs that load the history once and write the tables derived from it."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, datediff

from ranktide.domain import EXPECTED_RECORDS
from ranktide.functions.aggregates import sum_or_zero
from ranktide.jobs.intelligence import TREND_REPORTS
from ranktide.jobs.outputs import row_counts, write_outputs
from ranktide.operators import (
    categories,
    channels,
    lifecycle,
    markets,
    momentum,
    quality,
    reach,
    runs,
    snapshots,
    turnover,
)
from ranktide.operators.grouping import global_aggregate
from ranktide.plans.inputs import (
    load_history,
    load_observations,
    load_run_audits,
    load_snapshot_sizes,
)
from ranktide.plans.lifecycle import lifecycle_summary
from ranktide.sources.sinks import write_csv, write_json, write_table
from ranktide.sources.storage import (
    frees_scratch,
    resolve_output_folder,
    stage,
    staging_scope,
)

# Reports whose only input is the video history.
HISTORY_REPORTS = {
    "channel_size_performance": channels.channel_size_performance,
    "subscriber_rank_correlation": channels.subscriber_rank_correlation,
    "channel_daily_momentum": channels.channel_daily_momentum,
    "channel_daily_dominance": channels.channel_daily_dominance,
    **TREND_REPORTS,
    "video_lifecycle": lifecycle.video_lifecycles,
    "fastest_movers": momentum.fastest_movers,
    "rank_volatility": momentum.rank_volatility,
    "category_daily_trends": categories.category_daily_trends,
    "category_region_share": categories.category_region_share,
    "cross_region_rank": reach.cross_region_rank,
    "video_reach": reach.video_reach,
    "missing_fields": quality.missing_fields,
    "duplicate_observations": quality.duplicate_observations,
    "daily_region_presence": quality.daily_region_presence,
    "enrichment_completeness": quality.enrichment_completeness,
}

# History columns that no report uses.
_EXCLUDED_COLUMNS = (
    *("first_seen", "last_seen", "hours_trending", "days_trending", "elapsed_hours"),
    *("like_growth", "comment_growth", "engagement_rate_movement", "channel_id"),
)

_CALENDAR_REPORTS = {
    "channel_daily_momentum": "channel_name",
    "category_daily_trends": "category_name",
}


class InconsistentReportError(RuntimeError):
    """Raised when written reports are inconsistent with each other or with the history."""


@staging_scope()
def history_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and validate all lifecycle, channel, category, market, quality and run reports; return their row counts."""
    output_path = resolve_output_folder(spark, output_dir)
    audits = load_run_audits(spark, data_dir)
    history = stage(load_history(spark, data_dir).drop(*_EXCLUDED_COLUMNS))
    snapshot_sizes = stage(snapshots.compute_snapshot_sizes(history))
    builders = {
        **{
            name: partial(report_fn, history)
            for name, report_fn in HISTORY_REPORTS.items()
        },
        "snapshot_transitions": partial(
            turnover.snapshot_transitions, history, snapshot_sizes
        ),
        "snapshot_completeness": partial(snapshots.with_completion, snapshot_sizes),
        "collection_gaps": partial(snapshots.collection_gaps, snapshot_sizes),
        "run_health_summary": partial(
            runs.run_health_summary, audits, as_of or datetime.now(UTC)
        ),
        "daily_run_health": partial(runs.daily_run_health, audits),
        "failure_types": partial(runs.failure_types, audits),
    }
    reports = write_outputs(spark, output_path, builders)
    verify_reports(reports, history)
    return row_counts(reports, "report")


def verify_reports(reports: Mapping[str, DataFrame], history: DataFrame) -> None:
    """Raise if a daily time series has date gaps, or if video counts by reach type do not sum to the total."""
    is_contiguous = count("*") == datediff(F.max("fetch_date"), F.min("fetch_date")) + 1
    checks = {
        f"{name} has holes": global_aggregate(
            reports[name]
            .groupBy(group_col, "region_code")
            .agg(is_contiguous.alias("is_whole")),
            ~bool_and("is_whole"),
        )
        for name, group_col in _CALENDAR_REPORTS.items()
    }
    classified_video_count = global_aggregate(
        reports["reach_performance"], sum_or_zero("unique_videos")
    )
    checks["the reach types do not add up to all videos"] = (
        col("videos") != classified_video_count
    )
    check_results = (
        history.agg(count_distinct("id").alias("videos"))
        .select(*checks.values())
        .first()
    )
    errors = [message for message, failed in zip(checks, check_results) if failed]
    if errors:
        raise InconsistentReportError("; ".join(errors))


def data_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write summary data quality metrics as a single JSON document, and return them."""
    metrics = quality.data_health(load_observations(spark, data_dir))
    return write_json(
        metrics, f"{resolve_output_folder(spark, output_dir)}/data_health_figures"
    )


def snapshot_completeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: int = EXPECTED_RECORDS,
) -> DataFrame:
    """Write and return the completeness of each snapshot; also write the snapshots with the fewest records."""
    output_path = resolve_output_folder(spark, output_dir)
    completeness = snapshots.with_completion(
        load_snapshot_sizes(spark, data_dir), expected
    )
    report = write_table(completeness, f"{output_path}/snapshot_completeness")
    write_table(
        snapshots.get_smallest_snapshots(report), f"{output_path}/shortest_snapshots"
    )
    return report


@staging_scope()
def channel_size_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the size class of each channel; also write a profile of the classes."""
    output_path = resolve_output_folder(spark, output_dir)
    size_classes = channels.classify_channels_by_size(
        load_observations(spark, data_dir)
    )
    report = write_table(size_classes, f"{output_path}/channel_size_class")
    write_table(
        channels.profile_channel_sizes(report), f"{output_path}/channel_size_profile"
    )
    return report


@staging_scope()
def market_composition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the shares of the top categories in each market; also write them as a pivot table."""
    output_path = resolve_output_folder(spark, output_dir)
    composition = markets.market_composition(load_observations(spark, data_dir))
    report = write_table(composition, f"{output_path}/market_composition")
    write_table(
        markets.composition_grid(report), f"{output_path}/market_composition_grid"
    )
    return report


@frees_scratch
def lifecycle_explorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region: str | None = None,
    category: str | None = None,
    band: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Filter video lifecycles, export all matches as CSV, and return the 500 longest.

    All filters are optional: a market, a category, an entry rank band such as "Rank 11-50", and a substring
    of the title.
    """
    matches = stage(
        lifecycle.search_lifecycles(
            lifecycle_summary(spark, data_dir), region, category, band, title
        )
    )
    write_csv(
        matches.orderBy(*lifecycle.longest_first()),
        f"{resolve_output_folder(spark, output_dir)}/lifecycles",
    )
    return stage(lifecycle.longest_lifecycles(matches))
