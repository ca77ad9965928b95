"""Test the summary queries on nine observations against hand-calculated results."""

import math

import pytest

from ranktide.jobs.reports import data_health, lifecycle_explorer
from ranktide.jobs.training import preprocess_features
from ranktide.plans import (
    board,
    catalog,
    categories,
    channels,
    lifecycle,
    markets,
    momentum,
)
from tests.support.results import values
from tests.support.tables import date_at, observation, make_video, write_tables

VIDEOS = {
    "a": ("Tunes", "One", "100"),
    "b": ("Games", "Two", "50"),
    "c": ("Unknown", "Two", "50"),
}

# Video, market, hour, rank, views and likes.
HISTORY = [
    ("a", "US", 0, 10, 100, 10),
    ("a", "US", 6, 4, 400, 20),  # up 6, 50 views an hour
    ("a", "US", 12, 6, 1000, 100),  # down 2, 100 views an hour
    ("a", "US", 24, 1, 1600, 80),  # up 5, 50 views an hour
    ("a", "GB", 0, 20, 100, 10),
    ("a", "GB", 24, 30, 1300, 130),  # down 10, 50 views an hour
    ("b", "US", 0, 60, 200, 0),
    ("b", "US", 6, 53, 260, 52),  # up 7, 10 views an hour
    ("c", "GB", 24, 2, 50, 5),
]

ALL_REGIONS_FILTER = "region_lens = 'All regions'"
GROWTH_COLUMNS = "average_view_velocity average_engagement_rate"

# Maps each query to its row filter, selected columns and expected rows in sorted order.
EXPECTED = {
    momentum.rising_videos: (
        "true",
        "position id region_code",
        [(1, "b", "US"), (2, "a", "US")],
    ),
    momentum.fastest_movers: (
        "true",
        "direction position rank_movement",
        [
            ("falling", 1, -10),
            ("falling", 2, -2),
            ("rising", 1, 7),
            ("rising", 2, 6),
            ("rising", 3, 5),
        ],
    ),
    momentum.rank_volatility: (
        "true",
        "id region_code rank_changes average_rank_movement",
        [("a", "US", 3, 13 / 3)],
    ),
    channels.channel_trends: (
        "true",
        f"channel_name region_code observations active_days average_rank {GROWTH_COLUMNS} dominance_pct dominance_rank",
        [
            ("One", "GB", 2, 2, 25, 50, 0.1, 200 / 3, 1),
            ("One", "US", 4, 2, 5.25, 200 / 3, 0.075, 200 / 3, 1),
            ("Two", "GB", 1, 1, 2, None, 0.1, 100 / 3, 2),
            ("Two", "US", 2, 1, 56.5, 10, 0.1, 100 / 3, 2),
        ],
    ),
    channels.channel_concentration: (
        ALL_REGIONS_FILTER,
        "channel_key unique_channels observations top1_share top10_share",
        [("channel_id", 2, 9, 2 / 3, 1)],
    ),
    channels.subscriber_rank_correlation: (
        "metric_a = 'subscriber_count'",
        "metric_b spearman",
        [
            ("average_rank", -1),
            ("best_rank", -1),
            ("observations", 1),
            ("subscriber_count", 1),
            ("unique_videos", -1),
        ],
    ),
    categories.category_trends: (
        "region_code = 'US'",
        "category_name median_rank best_rank average_view_growth average_like_velocity sufficient_sample",
        [
            ("Games", 56.5, 53, 60, 52 / 6, False),
            ("Tunes", 5, 1, 500, (10 / 6 + 80 / 6 - 20 / 12) / 3, False),
        ],
    ),
    categories.content_leaders: (
        ALL_REGIONS_FILTER,
        "category_name share median_velocity median_engagement is_share_leader is_velocity_leader",
        [("Games", 0.25, 10, 0.1, False, False), ("Tunes", 0.75, 50, 0.1, True, True)],
    ),
    categories.category_mix: (
        f"{ALL_REGIONS_FILTER} AND category_name = 'Tunes'",
        "grain period_start observations period_total share_pct",
        [
            ("Daily", date_at(0), 4, 6, 200 / 3),
            ("Daily", date_at(1), 2, 2, 100),
            ("Weekly", date_at(0), 6, 8, 75),
        ],
    ),
    markets.regional_trends: (
        "true",
        f"region_code observations unique_videos unique_channels average_rank median_rank {GROWTH_COLUMNS}",
        [
            ("GB", 3, 2, 2, 52 / 3, 20, 50, 0.1),
            ("US", 6, 2, 2, 134 / 6, 8, 52.5, 0.5 / 6),
        ],
    ),
    markets.reach_performance: (
        "true",
        f"reach_type unique_videos observations average_regions_trending average_rank median_rank {GROWTH_COLUMNS}",
        [
            ("cross_region", 1, 6, 2, 71 / 6, 8, 62.5, 0.5 / 6),
            ("region_specific", 2, 3, 1, 115 / 3, 53, 10, 0.1),
        ],
    ),
    markets.reach_by_window: (
        "time_window = 'Latest week' AND category_lens IN ('All categories', 'Games')",
        "category_lens videos_by_reach cross_region_share local_velocity cross_velocity velocity_lift",
        [
            ("All categories", [2, 1, 0, 0], 1 / 3, 10, 50, 5),
            ("Games", [1, 0, 0, 0], 0, 10, None, None),
        ],
    ),
    markets.video_reach: (
        "true",
        "id region_list in_all_regions observations local_position",
        [
            ("a", ["GB", "US"], True, 6, None),
            ("b", ["US"], False, 2, 1),
            ("c", ["GB"], False, 1, 1),
        ],
    ),
    board.pulse_kpis: (
        "category_lens = 'All'",
        "states regions rising_pct new_states returning_states top_categories top_category_states",
        [(3, 2, 100 / 3, 1, 2, ["Tunes", "Unknown"], [2, 1])],
    ),
    lifecycle.entry_rank_vs_lifetime: (
        "true",
        "entry_band median_days enough_evidence example_ids",
        [
            ("Rank 11-50", 2, False, ["a"]),
            ("Rank 51-100", 1, False, ["b"]),
            ("Top 10", 1.5, False, ["c", "a"]),
        ],
    ),
    catalog.top_channels: (
        "true",
        "position channel_title total_views median_views average_engagement_pct likes_per_video",
        [(1, "Two", 250, 125, 5, 2), (2, "One", 100, 100, 10, 10)],
    ),
    data_health: (
        "true",
        "latest_complete region_coverage enrichment_pct duplicate_count below_expected_snapshots",
        [(date_at(1), 2, 100, 0, 6)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_row(video_id, region, hour, rank, views, likes):
        category, channel, subscribers = VIDEOS[video_id]
        video = make_video(
            video_id, views, likes, channel_id=f"id of {channel}", channel_title=channel
        )
        enrichment = {
            "category_name": category,
            "channel_name": channel,
            "channel_subscriber_count": subscribers,
        }
        return observation(video, hour, rank, region, **enrichment)

    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        chart_observations=[make_row(*record) for record in HISTORY],
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_expected_results(spark, data_dir, query):
    row_filter, columns, expected = EXPECTED[query]
    actual = values(query(spark, data_dir).filter(row_filter), *columns.split())
    assert actual == [tuple(map(pytest.approx, row)) for row in expected]


def test_lifecycle_explorer_applies_only_provided_filters(spark, data_dir):
    assert values(
        lifecycle_explorer(spark, data_dir, region="US"), "id", "matches"
    ) == [("a", 2), ("b", 2)]


def test_market_lead_counts_only_videos_entering_after_collection_starts_in_both_markets(
    spark, tables
):
    entry_hours = {
        "old": (0, 6),
        "early": (12, 11),
        "together": (13, 17),
        "x": (12, 18),
        "y": (17, 36),
        "z": (30, 24),
    }
    rows = [
        observation(video_id, hour, region=region)
        for video_id, hours in entry_hours.items()
        for hour, region in zip(hours, "AB")
    ]
    rows = [*rows, *rows, observation("local", 6, region="A")]
    spread_df = markets.market_spread(spark, tables(chart_observations=rows))
    assert values(spread_df, *spread_df.columns) == [
        ("A", "B", 6, 6 / 7, 4, 2, 1, 15),
        ("B", "A", 6, 1, 4, 1, 1, 6),
    ]


def test_preprocessing_fits_imputation_and_scaling_on_training_split_only(
    spark, tables
):
    daily_values = [(2, "B"), (None, "A"), (8, "B"), (90, "B"), (11, "new"), (1, "B")]
    rows = [
        observation("a", 24 * day, rank, category_name=category)
        for day, (rank, category) in enumerate(daily_values)
    ]
    features_df = preprocess_features(spark, tables(chart_observations=rows))
    train_stddev = math.sqrt(6)
    assert values(
        features_df,
        "fetch_date",
        "split",
        "trending_rank",
        "view_count",
        "category_slot",
    ) == [
        (date_at(0), "train", pytest.approx(-3 / train_stddev), 0, 1),
        (date_at(1), "train", 0, 0, 0),
        (date_at(2), "train", pytest.approx(3 / train_stddev), 0, 1),
        (date_at(4), "test", pytest.approx(6 / train_stddev), 0, None),
    ]
