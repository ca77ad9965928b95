"""Tests for jobs that load the history once and write multiple output tables."""

import re

import pytest

from ranktide.jobs import intelligence, reports
from ranktide.jobs.reports_sql import HISTORY_REPORT_SIZES, HISTORY_REPORTS
from ranktide.plans import (
    lifecycle,
    lifecycle_sql,
    momentum,
    momentum_sql,
    quality,
    quality_sql,
)
from ranktide.plans.inputs import load_observations
from ranktide.sources.sinks import read_json
from tests.support.results import SQL_AS_OF, assert_same_table, run_sql, values
from tests.support.spark import get_executed_plan


@pytest.fixture(scope="module")
def report_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def report_sizes(spark, awkward_dir, report_dir):
    return reports.history_report(spark, awkward_dir, report_dir, SQL_AS_OF).toArrow()


def test_written_reports_match_reference_sql(
    spark, awkward_dir, report_dir, report_sizes, subtests
):
    assert_same_table(report_sizes, run_sql(awkward_dir, HISTORY_REPORT_SIZES))
    for name, sql in HISTORY_REPORTS.items():
        with subtests.test(name):
            assert_same_table(
                spark.read.parquet(f"{report_dir}/{name}").toArrow(),
                run_sql(awkward_dir, sql),
            )


def test_verification_detects_gaps_and_missing_videos(
    spark, awkward_dir, report_dir, report_sizes
):
    report_filters = {
        "channel_daily_momentum": "true",
        "category_daily_trends": "observations > 0",
        "reach_performance": "reach_type = 'cross_region'",
    }
    filtered_reports = {
        name: spark.read.parquet(f"{report_dir}/{name}").filter(predicate)
        for name, predicate in report_filters.items()
    }
    with pytest.raises(
        reports.InconsistentReportError,
        match="^category_daily_trends has holes; the reach types",
    ):
        reports.verify_reports(filtered_reports, load_observations(spark, awkward_dir))


def test_intelligence_outputs_are_overwritten_on_rerun_and_queryable(
    spark, tiny_dir, awkward_dir, tmp_path, capsys
):
    intelligence.build_intelligence(spark, tiny_dir, str(tmp_path))
    intelligence.build_intelligence(spark, awkward_dir, str(tmp_path))

    sql_by_output = {
        "video_history": momentum_sql.VIDEO_MOMENTUM,
        "latest_video_state": momentum_sql.LATEST_VIDEO_STATE,
        "rising_videos": momentum_sql.RISING_VIDEOS,
        **{name: HISTORY_REPORTS[name] for name in intelligence.TREND_REPORTS},
    }
    row_counts = dict(
        values(read_json(spark, f"{tmp_path}/row_counts"), "output", "row_count")
    )
    assert row_counts == {
        name: run_sql(awkward_dir, sql).num_rows for name, sql in sql_by_output.items()
    }

    for query, sql in {
        momentum.growth_acceleration: momentum_sql.GROWTH_ACCELERATION,
        momentum.video_drilldown: momentum_sql.VIDEO_DRILLDOWN,
        lifecycle.snapshot_transitions: lifecycle_sql.SNAPSHOT_TRANSITIONS,
        quality.market_health: quality_sql.MARKET_HEALTH,
    }.items():
        assert_same_table(
            query(spark, str(tmp_path)).toArrow(), run_sql(awkward_dir, sql)
        )

    single_day_df = momentum.daily_last_observation(spark, str(tmp_path)).filter(
        "fetch_date = DATE '2025-01-07'"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2025-01-07",
        get_executed_plan(single_day_df, capsys),
    )
