"""Tests for channel, category and market queries: hand-calculated cases and approximation error bounds."""

import numpy as np
import pytest

from ranktide.jobs import reports
from ranktide.plans import categories, channels, markets
from ranktide.plans.categories_sql import CATEGORISED_HISTORY
from ranktide.plans.inputs_sql import CLEAN_HISTORY, week_start_sql
from tests.support.results import collect_single_row, collect_records, run_sql, values
from tests.support.tables import observation, make_video


def test_size_classes_count_each_channel_once(spark, tables, tmp_path):
    subscriber_counts = [10, 20, 30, 40, *[50] * 9]
    rows = [
        observation(channel_name=f"c{count}", channel_subscriber_count=str(count))
        for count in subscriber_counts
    ]
    size_classes_df = reports.channel_size_class(
        spark, tables(chart_observations=rows), str(tmp_path)
    )
    sizes = values(size_classes_df, "channel_size", order=["subscriber_count"])
    assert sizes == ["small", "small", "medium", "large", "very_large"]
    profile = collect_single_row(spark.read.parquet(f"{tmp_path}/channel_size_profile"))
    assert (profile["mean"], profile["p75"], profile["small_channels"]) == (30, 40, 2)


def test_view_velocity_is_computed_across_channel_renames(spark, tables):
    rows = [
        observation(make_video("a", views=100), 0, channel_name="Old name"),
        observation(make_video("a", views=400), 6, channel_name="New name"),
    ]
    comparison = collect_single_row(
        channels.compare_channels(
            spark, tables(chart_observations=rows), ["New name", "Nobody"]
        )
    )
    assert (comparison["observations"], comparison["average_view_velocity"]) == (1, 50)


def test_daily_trends_include_null_categories_in_total_and_fill_date_gaps(
    spark, tables
):
    rows = [
        observation("a", 0),
        observation("b", 0, category_name=None),
        observation("a", 48),
    ]
    daily_df = categories.category_daily_trends(spark, tables(chart_observations=rows))
    actual = values(
        daily_df,
        "observations",
        "observation_change",
        "dominance_pct",
        order=["fetch_date"],
    )
    assert actual == [(1, None, 50), (0, -1, None), (1, 1, 100)]


def test_distinctiveness_and_composition_grid_treat_missing_categories_as_zero(
    spark, tables
):
    categories_by_market = {"US": "aab", "X1": "ccb"}
    rows = [
        observation(region=market, category_name=name)
        for market, names in categories_by_market.items()
        for name in names
    ]
    data_dir = tables(chart_observations=rows)
    full_history_filter = "time_window = 'Full history'"
    distances_df = markets.market_distinctiveness(spark, data_dir).where(
        full_history_filter
    )
    assert values(distances_df, "region_code", "distance", "is_most_distinct") == [
        ("US", 1 / 3, True),
        ("X1", 1 / 3, False),
    ]
    grid_df = markets.market_composition_grid(spark, data_dir, category="a").where(
        full_history_filter
    )
    assert values(grid_df, "category_name", "US", "CA") == [("a", 200 / 3, 0)]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_quartiles_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history_pdf = run_sql(data_dir, CATEGORISED_HISTORY).to_pandas()
    metrics_pdf = history_pdf.melt(
        "category_name", ["view_velocity", "engagement_rate"]
    ).dropna()
    groups = metrics_pdf.groupby(["category_name", "variable"]).value
    estimates = collect_records(categories.approx_category_quantiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row["category_name"], row["metric"]))
        assert row["value_count"] == len(group)
        for column, p in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert (group < row[column]).sum() <= (p + 0.01) * len(group) + 1
            assert (group > row[column]).sum() <= (1.01 - p) * len(group) + 1


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_approx_distinct_counts_are_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_pdf = run_sql(
        data_dir,
        f"""SELECT coalesce(region_code, 'All regions') AS lens, coalesce(week, 'Full history') AS period,
                   count(*), count(DISTINCT id), count(DISTINCT channel_name)
            FROM (SELECT *, CAST({week_start_sql("fetch_date")} AS VARCHAR) AS week FROM ({CLEAN_HISTORY}))
            WHERE fetch_date IS NOT NULL GROUP BY CUBE (region_code, week) ORDER BY lens, period""",
    ).to_pandas()
    approx_pdf = (
        markets.approx_distinct_reach(spark, data_dir)
        .orderBy("region_lens", "period")
        .toArrow()
        .to_pandas()
    )
    assert (
        approx_pdf.iloc[:, :3].values.tolist() == exact_pdf.iloc[:, :3].values.tolist()
    )
    np.testing.assert_allclose(approx_pdf.iloc[:, 3:], exact_pdf.iloc[:, 3:], rtol=0.03)
