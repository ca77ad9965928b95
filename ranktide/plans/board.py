"""Queries on currently trending videos."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.operators import board
from ranktide.operators.lenses import filter_by_values
from ranktide.operators.momentum import CARD_COLUMNS
from ranktide.plans.momentum import latest_video_state
from ranktide.sources.storage import stage, stores_result


def current_board(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return videos last seen on the latest date with all expected regions, optionally filtered by category."""
    states_df = stage(
        latest_video_state(spark, data_dir).select(
            *VIDEO_REGION_KEY, *CARD_COLUMNS, "trending_observations"
        )
    )
    return filter_by_values(board.current_board(states_df), category_name=category)


@stores_result
def pulse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's counts of rising and new videos and its category breakdown."""
    return board.pulse_kpis(current_board(spark, data_dir))


@stores_result
def board_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked videos on the board and those with the largest rank changes."""
    return board.board_leaders(stage(current_board(spark, data_dir)))


@stores_result
def momentum_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board's maximum rank gain and view velocity, and the correlation between the two metrics."""
    return board.momentum_kpis(current_board(spark, data_dir))


def momentum_pairs(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return view velocity and rank movement for each video on the board."""
    return board.momentum_pairs(current_board(spark, data_dir, category))
