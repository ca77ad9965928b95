"""Tests for chart turnover, cohort survival and lifecycle search on small, hand-checkable datasets."""

import csv

from ranktide.jobs.reports import lifecycle_explorer
from ranktide.plans import lifecycle
from tests.support.results import collect_single_row, values
from tests.support.tables import timestamp_at, date_at, observation, make_video


def test_turnover_distinguishes_reentries_from_first_entries_and_ignores_duplicates(
    spark, tables
):
    video_ids_by_hour = {0: "abbb", 6: "bc", 19: "aacd"}
    rows = [
        observation(video_id, hours)
        for hours, video_ids in video_ids_by_hour.items()
        for video_id in video_ids
    ]
    data_dir = tables(
        chart_observations=[observation("d", 0, region="GB"), *reversed(rows)]
    )

    columns = (
        "stayed_count",
        "first_entry_count",
        "dropped_video_ids",
        "reentered_video_ids",
        "expected_gap",
    )
    assert values(
        lifecycle.snapshot_transitions(spark, data_dir),
        *columns,
        order=["previous_time"],
    ) == [
        (1, 1, ["a"], [], True),
        (1, 1, ["b"], ["a"], False),
    ]
    events_df = lifecycle.dropout_reentry_events(spark, data_dir, video_id="a")
    assert values(events_df, "next_time", "event") == [
        (timestamp_at(6), "dropout"),
        (timestamp_at(19), "reentry"),
    ]


def test_peak_uses_earliest_non_null_timestamp_at_best_rank(spark, tables):
    rank_by_hour = {0: None, 6: 2, 12: 2, 18: 7}
    rows = [observation("a", hours, rank) for hours, rank in rank_by_hour.items()]
    data_dir = tables(
        chart_observations=[observation("a", rank=2, fetch_timestamp=None), *rows]
    )
    lifecycle_row = collect_single_row(lifecycle.video_lifecycle(spark, data_dir))
    assert (
        lifecycle_row["peak_rank"],
        lifecycle_row["time_to_peak_hours"],
        lifecycle_row["span_hours"],
    ) == (2, 6, 18)


def test_survival_counts_only_lifecycles_with_enough_follow_up(spark, tables):
    days_by_video = {"returns": [0, 2], "leaves": [0], "enters late": [2]}
    rows = [
        observation(video_id, 24 * day)
        for video_id, days in days_by_video.items()
        for day in days
    ]
    survival_df = lifecycle.cohort_survival(
        spark, tables(chart_observations=rows)
    ).filter("region_lens = 'US'")
    assert values(
        survival_df,
        "cohort_week",
        "day_since_entry",
        "eligible",
        "survivors",
        "mature_position",
    ) == [
        (date_at(0), 0, 3, 3, None),
        (date_at(0), 1, 2, 0, None),
        (date_at(0), 2, 2, 1, None),
    ]


def test_category_filter_is_applied_before_lifecycle_aggregation(spark, tables):
    categories = ["Tunes", "Skits", "Tunes"]
    data_dir = tables(
        chart_observations=[
            observation("a", 24 * day, category_name=category)
            for day, category in enumerate(categories)
        ]
    )
    kpis_df = lifecycle.lifecycle_kpis(spark, data_dir).filter("region_lens = 'US'")
    assert values(kpis_df, "category_lens", "longest_life_days", "reentry_rate") == [
        ("All categories", 3, 0),
        ("Skits", 1, 0),
        ("Tunes", 2, 1),
    ]
    assert (
        collect_single_row(
            lifecycle.lifetime_distribution(spark, data_dir, category="Tunes")
        )["lifetime_bucket"]
        == 2
    )


def test_entry_rank_bands_have_inclusive_upper_bounds(spark, tables):
    expected_bands = {
        -1: None,
        0: "Top 10",
        10: "Top 10",
        11: "Rank 11-50",
        100: "Rank 51-100",
        101: "101+",
    }
    data_dir = tables(
        chart_observations=[
            observation(f"v{rank}", rank=rank) for rank in expected_bands
        ]
    )
    assert (
        dict(
            values(
                lifecycle.lifecycle_summary(spark, data_dir),
                "entry_rank",
                "entry_rank_band",
            )
        )
        == expected_bands
    )


def test_title_search_is_literal_and_exports_all_matches(spark, tables, tmp_path):
    title = ' STRASSE (1.), "live"\r\n\U0001f600 \\ '
    rows = [
        observation(make_video(f"v{index}", title=title), rank=20)
        for index in range(503)
    ]
    rows += [
        observation(make_video("other", title="Strasse 1x"), rank=20),
        observation(make_video("none", title=None)),
    ]
    page_df = lifecycle_explorer(
        spark, tables(chart_observations=rows), str(tmp_path), title=" straße (1.) "
    )
    assert values(page_df, "position", "matches") == [
        (position, 503) for position in range(1, 501)
    ]

    exported_titles = []
    for path in (tmp_path / "lifecycles").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            exported_titles += [row["video_title"] for row in csv.DictReader(file)]
    assert exported_titles == [title] * 503
