"""Tests for momentum metrics and the current board, using small hand-verifiable datasets."""

import pyarrow.parquet as pq
import pytest
from ranktide.plans import board, momentum
from tests.support.results import collect_single_row, collect_records, values
from tests.support.tables import date_at, observation, make_video

MARKETS = ("CA", "GB", "IN", "US")


def test_momentum_is_computed_from_previous_observation(spark, tables):
    rows = [
        observation(make_video("a", views=1000, likes=90, comments=10), 0, rank=9),
        observation(make_video("a", views=1600, likes=70, comments=10), 6, rank=4),
        observation(make_video("a", views=1700), 6, rank=None),
        observation(make_video("a", views=0), 8, rank=2),
        observation(make_video("a", views=6_000_000_000), 10, rank=3),
        observation(make_video("a", views=100), fetch_timestamp=None, rank=50),
        observation("a", 7, rank=1, region="GB"),
    ]
    result_df = momentum.video_momentum(spark, tables(chart_observations=rows))
    metric_columns = (
        "trending_observations",
        "rank_movement",
        "view_growth",
        "view_velocity",
        "engagement_rate",
    )
    assert values(result_df, *metric_columns, order=["obs_id"]) == [
        (1, None, None, None, 0.1),
        (2, 5, 600, 100.0, 0.05),
        (3, None, 100, None, 10 / 1700),
        (4, None, -1700, -850.0, None),
        (5, -1, 6_000_000_000, 3e9, 10 / 6e9),
        (None, None, None, None, 0.1),
        (1, None, None, None, 0.01),
    ]


def test_acceleration_requires_two_velocities(spark, tables):
    rows = [
        observation(make_video("a", views=views), 6 * step)
        for step, views in enumerate([0, 60, 180, 300, 306])
    ]
    result_df = momentum.growth_acceleration(spark, tables(chart_observations=rows))
    assert values(result_df, "view_growth_trend", "is_new_entry", order=["obs_id"]) == [
        (None, True),
        (None, False),
        ("accelerating", False),
        ("stable", False),
        ("decelerating", False),
    ]


def test_latest_state_excludes_late_arrivals_and_missing_timestamps(spark, tables):
    rows = [
        observation("a", 12, rank=3),
        observation("a", 6, rank=8),
        observation("b", fetch_timestamp=""),
    ]
    state = collect_single_row(
        momentum.latest_video_state(spark, tables(chart_observations=rows))
    )
    assert (state["obs_id"], state["rank_movement"]) == (1, 5)


def test_board_uses_latest_day_with_all_expected_markets(spark, tables):
    complete_day_rows = [observation("a", 0, region=market) for market in MARKETS]
    later_rows = [observation("b", 0), observation("b", 24)]
    board_df = board.current_board(
        spark, tables(chart_observations=complete_day_rows + later_rows)
    )
    assert values(board_df, "id", "region_code", "board_date") == [
        ("a", market, date_at(0)) for market in MARKETS
    ]


def test_board_falls_back_to_latest_day_when_no_day_is_complete(spark, tables):
    rows = [
        *(observation("a", 0, region=market) for market in MARKETS),
        observation("a", 24),
    ]
    assert collect_single_row(
        board.current_board(spark, tables(chart_observations=rows))
    )["board_date"] == date_at(1)


def test_movers_are_unique_and_correlation_is_null_for_constant_input(spark, tables):
    rank_changes = {"a": 5, "b": 3, "c": -1, "d": -8, "e": 0}
    rows = [observation(video_id, 0, rank=20) for video_id in rank_changes]
    data_dir = tables(
        chart_observations=rows
        + [
            observation(video_id, 6, rank=20 - change)
            for video_id, change in rank_changes.items()
        ]
    )

    movers_df = board.board_leaders(spark, data_dir).filter(
        "category_lens = 'All' AND list_name LIKE 'movers%'"
    )
    assert values(movers_df, "list_name", "position", "id") == [
        ("movers_down", 1, "d"),
        ("movers_up", 1, "a"),
        ("movers_up", 2, "b"),
        ("movers_up", 3, "c"),
    ]
    kpis = collect_records(board.momentum_kpis(spark, data_dir), "category_lens")[0]
    assert (kpis["pairs"], kpis["correlation"], kpis["relation"]) == (
        5,
        None,
        "insufficient",
    )
    assert (kpis["fastest_climb"], kpis["median_move"], kpis["same_leader"]) == (
        5,
        0,
        True,
    )
