"""Boundary tests for collection gaps, freshness and the health verdict."""

from datetime import datetime

import pytest

from ranktide.plans import quality, runs
from tests.support.results import collect_single_row, values
from tests.support.tables import timestamp_at, make_audit, observation


def test_collection_gaps_exceed_nine_hours_and_window_estimates_round_half_even(
    spark, tables
):
    data_dir = tables(
        chart_observations=[
            observation("a", hours) for hours in (0, 9, 18.25, 33.25, 54.25)
        ]
    )
    gaps_df = quality.collection_gaps(spark, data_dir)
    assert values(gaps_df, "gap_hours", "estimated_missing_windows") == [
        (9.25, 1),
        (15, 1),
        (21, 3),
    ]


def test_unparseable_counts_reduce_completeness_but_not_enrichment_pct(spark, tables):
    data_dir = tables(
        chart_observations=[
            observation(channel_view_count="n/a"),
            observation(region="X1"),
        ]
    )
    health_df = quality.market_health(spark, data_dir, ["US", "FR"])
    assert values(health_df, "region_code", "coverage", "enrichment_pct") == [
        ("FR", "missing", None),
        ("US", "present", 100),
        ("X1", "unexpected", 100),
    ]
    overall = collect_single_row(
        quality.enrichment_completeness(spark, data_dir).filter("dimension = 'all'")
    )
    assert overall["channel_completeness_pct"] == 50


@pytest.mark.parametrize(
    ("age", "status"), [(-1, "FRESH"), (9, "FRESH"), (9.25, "STALE")]
)
def test_freshness_is_age_of_last_successful_run(spark, tables, age, status):
    data_dir = tables(
        run_audits=[make_audit("a"), make_audit("b"), make_audit("c", 2, "FAILED")]
    )
    summary = collect_single_row(
        runs.run_health_summary(spark, data_dir, as_of=timestamp_at(age))
    )
    assert summary["last_success_run_id"] == "b"
    assert (summary["freshness_hours"], summary["freshness_status"]) == (age, status)


def test_run_health_summary_rejects_naive_datetime(spark, tables):
    with pytest.raises(ValueError, match="time zone"):
        runs.run_health_summary(spark, tables(), as_of=datetime(2025, 1, 6))


def test_verdict_is_healthy_when_only_enrichment_is_low(spark, tables):
    rows = [
        observation(region=market, channel_name=None)
        for market in ("CA", "GB", "IN", "US")
    ]
    verdict = collect_single_row(
        runs.health_verdict(
            spark,
            tables(chart_observations=rows, run_audits=[make_audit("a")]),
            timestamp_at(1),
        )
    )
    assert (verdict["enrichment_ok"], verdict["issues"], verdict["verdict"]) == (
        False,
        [],
        "Healthy",
    )


def test_all_issues_are_listed_in_order(spark, tables):
    data_dir = tables(
        chart_observations=[observation()] * 2,
        run_audits=[make_audit("a"), make_audit("b", 1, "FAILED")],
    )
    verdict = collect_single_row(runs.health_verdict(spark, data_dir, timestamp_at(11)))
    assert verdict["issues"] == ["audit", "freshness", "collection", "duplicates"]
