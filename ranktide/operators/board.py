"""The current board of trending videos and its KPIs, overall and per category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    median,
    min_by,
    struct,
    when,
)

from ranktide.domain import EXPECTED_MARKETS, VIDEO_REGION_KEY, UNKNOWN_CATEGORY
from ranktide.functions.aggregates import correlation, collect_ordered_list
from ranktide.functions.numbers import percentage
from ranktide.functions.times import utc_day
from ranktide.operators.grouping import get_top_n_per_group, union_all
from ranktide.operators.lenses import with_lens
from ranktide.operators.momentum import CARD_COLUMNS, rising_videos_order
from ranktide.operators.quality import get_latest_complete_day

# The category lens value for the rollup across all categories.
ALL_CATEGORIES = "All"

# Top-N limits for the category mix and for each ranked list.
MIX_CATEGORIES = 8
LIST_LENGTHS = {"leaderboard": 10, "climbers": 6, "movers_up": 3, "movers_down": 2}

# Minimum sample size for a correlation, and the absolute value below which it is considered weak.
MIN_CORRELATION_PAIRS = 3
WEAK_CORRELATION_THRESHOLD = 0.2

_LENS_COLUMN = "category_lens"
_TIEBREAK_COLUMNS = ("region_code", "id")


def current_board(
    states: DataFrame, expected_markets: Sequence[str] = EXPECTED_MARKETS
) -> DataFrame:
    """Filter the latest states to the most recent day covering all expected markets, falling back to the latest day."""
    states = states.withColumn("board_date", utc_day("fetch_timestamp"))
    board_date = (
        get_latest_complete_day(states, "board_date", expected_markets)
        .select("latest_complete")
        .scalar()
    )
    board = states.filter(col("board_date") == board_date)
    return board.select(
        *VIDEO_REGION_KEY, "board_date", *CARD_COLUMNS, "trending_observations"
    )


def pulse_kpis(board: DataFrame) -> DataFrame:
    """Count total, rising, new and returning states, and list the top categories, per category lens."""
    board_by_lens = _with_board_lens(board)
    state_count = count("*")
    rising_count = count_if(col("rank_movement") > 0)
    new_count = count_if(col("trending_observations") == 1)
    kpis = board_by_lens.groupBy(_LENS_COLUMN).agg(
        state_count.alias("states"),
        count_distinct("region_code").alias("regions"),
        rising_count.alias("rising"),
        percentage(rising_count, state_count).alias("rising_pct"),
        new_count.alias("new_states"),
        (state_count - new_count).alias("returning_states"),
    )
    category = coalesce("category_name", lit(UNKNOWN_CATEGORY)).alias("category")
    category_counts = board_by_lens.groupBy(_LENS_COLUMN, category).count()
    category_mix = (
        get_top_n_per_group(
            category_counts, [_LENS_COLUMN], [desc("count"), "category"], MIX_CATEGORIES
        )
        .groupBy(_LENS_COLUMN)
        .agg(
            collect_ordered_list("category").alias("top_categories"),
            collect_ordered_list("count").alias("top_category_states"),
        )
    )
    return kpis.join(category_mix, _LENS_COLUMN)


def board_leaders(board: DataFrame) -> DataFrame:
    """Build the leaderboard, top climbers, and top upward and downward movers per category lens."""
    output_columns = [
        *VIDEO_REGION_KEY,
        "video_title",
        "previous_rank",
        "trending_rank",
        "rank_movement",
        "view_velocity",
    ]
    board_by_lens = _with_board_lens(board).select(_LENS_COLUMN, *output_columns)

    def get_top_n(list_name: str, df: DataFrame, order_by: list) -> DataFrame:
        ranked = get_top_n_per_group(
            df, [_LENS_COLUMN], order_by, LIST_LENGTHS[list_name]
        )
        return ranked.select(
            _LENS_COLUMN, lit(list_name).alias("list_name"), "position", *output_columns
        )

    movers = board_by_lens.filter("rank_movement != 0")
    movement_asc = ["rank_movement", *_TIEBREAK_COLUMNS]
    movers_up = get_top_n(
        "movers_up", movers, [desc("rank_movement"), *_TIEBREAK_COLUMNS]
    )
    movers_down = get_top_n("movers_down", movers, movement_asc).join(
        movers_up, [_LENS_COLUMN, *VIDEO_REGION_KEY], "anti"
    )
    return union_all(
        [
            get_top_n(
                "leaderboard",
                board_by_lens,
                [
                    asc_nulls_last("trending_rank"),
                    desc("view_velocity"),
                    *_TIEBREAK_COLUMNS,
                ],
            ),
            get_top_n(
                "climbers",
                board_by_lens.filter("rank_movement IS NOT NULL"),
                rising_videos_order(),
            ),
            movers_up,
            get_top_n("movers_down", movers_down, movement_asc),
        ]
    )


def momentum_pairs(board: DataFrame) -> DataFrame:
    """Return the correlation's data points: states with non-null view velocity and rank movement."""
    metric_columns = ["view_velocity", "rank_movement"]
    return board.dropna(subset=metric_columns).select(
        *VIDEO_REGION_KEY,
        "video_title",
        "category_name",
        "trending_rank",
        *metric_columns
    )


def momentum_kpis(board: DataFrame) -> DataFrame:
    """Compute view velocity and rank movement KPIs, including their correlation and whether one video leads in both."""
    movement = col("rank_movement")
    velocity = col("view_velocity")
    pair_count = count_if(movement.isNotNull() & velocity.isNotNull())
    kpis = (
        _with_board_lens(board)
        .groupBy(_LENS_COLUMN)
        .agg(
            greatest(F.max(movement), lit(0)).alias("fastest_climb"),
            # Rank movement is a difference of two chart positions, so its low cardinality keeps an exact median cheap.
            median(movement).alias("median_move"),
            F.max(velocity).alias("top_velocity"),
            _leader(movement > 0, -movement, velocity.isNull(), -velocity).alias(
                "climber"
            ),
            _leader(velocity.isNotNull(), -velocity).alias("fastest"),
            pair_count.alias("pairs"),
            when(
                pair_count >= MIN_CORRELATION_PAIRS, correlation(velocity, movement)
            ).alias("correlation"),
        )
    )
    return kpis.select(
        _LENS_COLUMN,
        "fastest_climb",
        "median_move",
        "top_velocity",
        col("climber.id").alias("climber_id"),
        col("fastest.id").alias("velocity_leader_id"),
        expr("coalesce(climber.video_title = fastest.video_title, false)").alias(
            "same_leader"
        ),
        "pairs",
        "correlation",
        _classify_correlation(col("correlation")).alias("relation"),
    )


def _with_board_lens(board: DataFrame) -> DataFrame:
    return with_lens(board, _LENS_COLUMN, "category_name", ALL_CATEGORIES)


def _leader(condition: Column, *order_by: Column) -> Column:
    """Return the id and title of the first state matching ``condition``, sorted ascending by ``order_by``."""
    return min_by(
        struct("id", "video_title"),
        when(condition, struct(*order_by, *_TIEBREAK_COLUMNS)),
    )


def _classify_correlation(coefficient: Column) -> Column:
    return (
        when(coefficient.isNull(), "insufficient")
        .when(F.abs(coefficient) < WEAK_CORRELATION_THRESHOLD, "little")
        .when(coefficient > 0, "together")
        .otherwise("opposite")
    )
