"""Survival of weekly entry cohorts: the percentage of videos on the chart N days after entry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    datediff,
    dense_rank,
    desc,
    posexplode,
    when,
)

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.functions.numbers import percentage
from ranktide.functions.times import week_start
from ranktide.operators.grouping import get_top_n_per_group
from ranktide.operators.lenses import with_region_lens

# A curve covers the entry date and the next six days; a cohort is mature once this period has elapsed.
FOLLOW_UP_DAYS = 7

_CURVE_POINT_KEYS = ("cohort_week", "day_since_entry")


def compute_cohort_survival(daily_df: DataFrame) -> DataFrame:
    """Compute the survival curve of each cohort, overall and per region.

    A lifecycle is eligible for a day only if the data covers that day (right censoring), so recent entries
    are not counted as early dropouts. ``mature_position`` ranks the mature cohorts, newest first.
    """
    # This aggregation leaves at most one row per lens and calendar day, so window partitions stay small.
    survivor_counts = [
        count_if(col("day_since_entry") == day) for day in range(FOLLOW_UP_DAYS)
    ]
    entries_df = (
        with_region_lens(_with_entry_date(daily_df))
        .groupBy("region_lens", "entry")
        .agg(
            array(*survivor_counts).alias("on_chart"),
            F.max("fetch_date").alias("last_day"),
        )
        .withColumn("latest", F.max("last_day").over(Window.partitionBy("region_lens")))
    )
    curve_points_df = (
        entries_df.select(
            "*", posexplode("on_chart").alias("day_since_entry", "survivors")
        )
        .filter("datediff(latest, entry) >= day_since_entry")
        .groupBy(
            "region_lens",
            "latest",
            week_start("entry").alias("cohort_week"),
            "day_since_entry",
        )
        .agg(
            F.sum(col("on_chart")[0]).alias("eligible"),
            F.sum("survivors").alias("survivors"),
        )
    )
    is_mature = datediff("latest", "cohort_week") >= FOLLOW_UP_DAYS
    recency_window = Window.partitionBy("region_lens", is_mature).orderBy(
        desc("cohort_week")
    )
    return curve_points_df.withColumns(
        {
            "survival_pct": percentage("survivors", "eligible"),
            "mature_position": when(is_mature, dense_rank().over(recency_window)),
        }
    ).drop("latest")


def get_latest_mature_cohorts(survival_df: DataFrame, limit: int = 4) -> DataFrame:
    """Return the survival curves of the latest mature cohorts for each lens."""
    return survival_df.filter(col("mature_position") <= limit)


def get_survival_examples(daily_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top-ranked surviving videos for each point on the overall survival curves."""
    survivors_df = _with_entry_date(daily_df).filter(
        col("day_since_entry") < FOLLOW_UP_DAYS
    )
    rank_order = [asc_nulls_last("trending_rank"), "region_code", "id"]
    top_df = get_top_n_per_group(
        survivors_df.withColumn("cohort_week", week_start("entry")),
        _CURVE_POINT_KEYS,
        rank_order,
        limit,
    )
    return top_df.select(
        *_CURVE_POINT_KEYS,
        "position",
        *VIDEO_REGION_KEY,
        "video_title",
        "trending_rank",
        "view_count"
    )


def _with_entry_date(daily_df: DataFrame) -> DataFrame:
    """Add each lifecycle's entry date and days since entry. Window partitions hold at most one row per day."""
    with_entry_df = daily_df.withColumn(
        "entry", F.min("fetch_date").over(Window.partitionBy(*VIDEO_REGION_KEY))
    )
    return with_entry_df.withColumn("day_since_entry", datediff("fetch_date", "entry"))
