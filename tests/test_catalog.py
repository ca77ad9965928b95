"""Tests for the video catalog, with trend fits validated against NumPy."""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from ranktide.jobs.catalog import catalog_analysis
from ranktide.operators import trend
from ranktide.plans import catalog, catalog_sql
from tests.support.results import (
    assert_same_table,
    collect_single_row,
    collect_records,
    run_sql,
    values,
)
from tests.support.tables import date_at, observation, make_video


def fit_reference_polynomial(weekly_pdf, metric, degree=3):
    """Fit a least-squares polynomial to a weekly median with NumPy and return it as a function of dates."""
    polynomial = np.polynomial.Polynomial.fit(
        [week.toordinal() for week in weekly_pdf.week_start], weekly_pdf[metric], degree
    )
    return lambda dates: polynomial(np.array([date.toordinal() for date in dates]))


def r_squared(actual, fitted):
    return 1 - ((actual - fitted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def test_catalog_deduplicates_to_first_row_with_publish_time(spark, tables):
    videos = [
        make_video("a", views=5, published_at="pending"),
        make_video(
            "a",
            views=200_000,
            likes=5,
            comments=None,
            tags=["x", None, "y"],
            title=None,
        ),
        make_video("a", views=9),
        make_video("unviewed", views=0),
        make_video("unviewed", views=50),
    ]
    row = collect_single_row(
        catalog.video_catalog(
            spark, tables(chart_observations=list(map(observation, videos)))
        )
    )
    assert (row["video_id"], row["title"], row["tags"], row["category"]) == (
        "a",
        "",
        "x|y",
        "Other",
    )
    assert (row["view_count"], row["engagement_pct"], row["days_since_publish"]) == (
        200_000,
        0.002,
        5,
    )


def test_identical_view_counts_fall_in_middle_histogram_bin(spark, tables):
    bins = collect_records(
        catalog.log_views_histogram(
            spark, tables(chart_observations=list(map(observation, "ab")))
        ),
        "bin",
    )
    assert [row["video_count"] for row in bins] == [0] * 20 + [2] + [0] * 19
    assert bins[0]["lower_edge"] == pytest.approx(math.log(1001) - 0.5)


@pytest.mark.parametrize("degree", [1, 3])
def test_short_series_has_null_fit_and_constant_series_has_null_r_squared(
    spark, degree
):
    series = {
        "short": [5.0, 7.0, 2.0][:degree],
        "constant": [0.1] * 6,
        "exact": [1e9, 3.0, 8.0, 2.0][: degree + 1],
    }
    rows = [
        {
            "category_lens": category,
            "week_start": date_at(7 * index**3),
            "median_views": value,
            "median_likes": 1.0,
        }
        for category, medians in series.items()
        for index, value in enumerate(medians)
    ]
    fit_df = trend.fit_weekly_trend(
        spark.createDataFrame(pa.Table.from_pylist(rows)), degree
    )
    for row in collect_records(fit_df):
        category = row["category_lens"]
        assert row["fitted_views"] == (
            None
            if category == "short"
            else pytest.approx(row["median_views"], abs=1e-5)
        )
        assert row["views_r2"] == (pytest.approx(1) if category == "exact" else None)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_trends_and_forecasts_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weekly_medians = run_sql(data_dir, catalog_sql.WEEKLY_MEDIANS)
    fit_table = catalog.weekly_trend_fit(spark, data_dir).toArrow()
    assert_same_table(fit_table.select(weekly_medians.column_names), weekly_medians)

    forecast_pdf = (
        catalog.weekly_views_forecast(spark, data_dir)
        .orderBy("weeks_ahead")
        .toArrow()
        .to_pandas()
    )
    eligible_series = {
        category: weekly_pdf
        for category, weekly_pdf in fit_table.to_pandas().groupby("category_lens")
        if len(weekly_pdf) >= 4
    }
    assert eligible_series and set(forecast_pdf.category_lens) == set(eligible_series)
    for category, weekly_pdf in eligible_series.items():
        for metric in ("views", "likes"):
            expected = fit_reference_polynomial(weekly_pdf, f"median_{metric}")(
                weekly_pdf.week_start
            )
            np.testing.assert_allclose(
                weekly_pdf[f"fitted_{metric}"], expected, rtol=1e-7, atol=1e-9
            )
            np.testing.assert_allclose(
                weekly_pdf[f"{metric}_r2"],
                r_squared(weekly_pdf[f"median_{metric}"], expected),
            )
        category_forecast_pdf = forecast_pdf[forecast_pdf.category_lens == category]
        assert list(category_forecast_pdf.week_start) == [
            weekly_pdf.week_start.max() + timedelta(weeks=n) for n in range(1, 9)
        ]
        expected = fit_reference_polynomial(weekly_pdf, "median_views")(
            category_forecast_pdf.week_start
        )
        band_pdf = category_forecast_pdf[["band_low", "forecast_views", "band_high"]]
        np.testing.assert_allclose(
            band_pdf, np.outer(expected, [0.85, 1, 1.15]), rtol=1e-7
        )


def test_catalog_job_summary_and_output_tables_match_reference(
    spark, awkward_dir, tmp_path
):
    summary = collect_single_row(catalog_analysis(spark, awkward_dir, str(tmp_path)))
    videos_pdf = run_sql(awkward_dir, catalog_sql.VIDEO_CATALOG).to_pandas()
    weekly_pdf = (
        run_sql(awkward_dir, catalog_sql.WEEKLY_MEDIANS)
        .to_pandas()
        .query("category_lens == 'All categories'")
    )
    predict_views = fit_reference_polynomial(weekly_pdf, "median_views")
    r2 = r_squared(weekly_pdf.median_views, predict_views(weekly_pdf.week_start))
    forecast = predict_views(
        [weekly_pdf.week_start.max() + timedelta(weeks=n) for n in range(1, 9)]
    )
    assert summary == {
        "total_videos": len(videos_pdf),
        "total_channels": videos_pdf.channel_title.nunique(),
        "first_published": videos_pdf.published_at.min().date(),
        "last_published": videos_pdf.published_at.max().date(),
        "median_views": videos_pdf.view_count.median(),
        "median_likes": videos_pdf.like_count.median(),
        "average_engagement_pct": pytest.approx(videos_pdf.engagement_pct.mean()),
        "top_channel": videos_pdf.groupby("channel_title").view_count.sum().idxmax(),
        "top_category": videos_pdf.category.mode()[0],
        "view_trend_r2": pytest.approx(r2),
        "fit_class": "strong" if r2 > 0.7 else "moderate" if r2 > 0.4 else "weak",
        "forecast_min": pytest.approx(forecast.min()),
        "forecast_max": pytest.approx(forecast.max()),
        "direction": "upward" if forecast[-1] > forecast[0] else "downward",
    }
    for table_name in (
        "video_catalog",
        "top_channels",
        "top_channel_monthly",
        "engagement_leaders",
        "catalog_profile",
    ):
        output_table = spark.read.parquet(f"{tmp_path}/{table_name}").toArrow()
        assert_same_table(
            output_table, run_sql(awkward_dir, getattr(catalog_sql, table_name.upper()))
        )


def test_empty_catalog_has_zero_counts_and_null_metrics(spark, empty_dir):
    summary_df = catalog_analysis(spark, empty_dir)
    assert values(summary_df, *summary_df.columns) == [(0, 0, *[None] * 12)]
