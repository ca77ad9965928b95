"""Features, labels and the temporal split. Features only use data available by the end of each row's day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc_nulls_last,
    floor,
    get,
    isnotnull,
    lead,
    lit,
    sort_array,
    when,
)

from ranktide.domain import VIDEO_REGION_KEY, VIDEO_REGION_DAY_KEY, UNKNOWN_CATEGORY
from ranktide.functions.numbers import percentage
from ranktide.operators.cleaning import filter_valid_dates
from ranktide.operators.grouping import attach, get_first_per_group, stage_lookup
from ranktide.operators.momentum import HISTORY_ORDER
from ranktide.operators.performance import MARKET_DAY
from ranktide.operators.quantiles import describe
from ranktide.operators.reach import CROSS_REGION_MIN_MARKETS
from ranktide.sources.storage import stage

LABEL = "still_trending_tomorrow"

# Model input features.
NUMERIC_FEATURES = (
    "trending_rank",
    "previous_rank",
    "rank_movement",
    "observations_so_far",
    "hours_trending_so_far",
    "days_trending_so_far",
    "view_count",
    "view_growth",
    "view_velocity",
    "like_velocity",
    "comment_velocity",
    "engagement_rate",
    "engagement_movement",
    "channel_subscriber_count",
    "channel_view_count",
    "channel_video_count",
    "regions_trending_today",
    "cross_region_today",
)
CATEGORICAL_FEATURES = ("category_name", "region_code")

# Fraction of dates held out for testing, and the split names.
TEST_FRACTION = 0.2
TRAIN, PURGED, TEST = "train", "purged", "test"

_FEATURE_NAMES = {
    "trending_observations": "observations_so_far",
    "hours_trending": "hours_trending_so_far",
    "days_trending": "days_trending_so_far",
    "engagement_rate_movement": "engagement_movement",
}
_INPUTS = ("category_name", *NUMERIC_FEATURES)
# Features read directly from a history row.
_MEASURED = tuple(
    name
    for name in _INPUTS
    if name not in ("regions_trending_today", "cross_region_today")
)
_TARGET = ("has_next_day_collection", LABEL)


def build_prediction_features(history: DataFrame) -> DataFrame:
    """Build end-of-day features for each video, market and day, without imputing numeric nulls."""
    return _with_features(_stage_daily_last_rows(history, _MEASURED)).select(
        *VIDEO_REGION_DAY_KEY, "fetch_timestamp", *_INPUTS
    )


def build_next_day_target(observations: DataFrame) -> DataFrame:
    """Label whether each video is on the same chart the next day, or null if that market was not collected then."""
    daily_df = _with_next_day_presence(
        filter_valid_dates(observations).select(*VIDEO_REGION_DAY_KEY).distinct()
    )
    return _with_label(daily_df, daily_df).select(*VIDEO_REGION_DAY_KEY, *_TARGET)


def build_labelled_features(history: DataFrame) -> DataFrame:
    """Build all feature rows and their targets in a single pass over the history."""
    daily_df = _stage_daily_last_rows(history, _MEASURED)
    return _with_label(_with_features(daily_df), daily_df).select(
        *VIDEO_REGION_DAY_KEY, *_INPUTS, *_TARGET
    )


def validate_one_to_one(labelled_df: DataFrame) -> None:
    """Raise ``ValueError`` if the output of ``build_labelled_features`` has unmatched rows or duplicate keys."""
    key_counts = labelled_df.groupBy(*VIDEO_REGION_DAY_KEY).agg(
        count("*").alias("rows"), count("has_next_day_collection").alias("found")
    )
    invalid_key_count = key_counts.filter("rows != 1 OR found != 1").count()
    if invalid_key_count:
        raise ValueError(
            f"Features and labels do not match one to one for {invalid_key_count} video days."
        )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Drop rows with a null label rather than treating them as negatives."""
    return df.filter(isnotnull(LABEL)).drop("has_next_day_collection")


def training_dataset(history: DataFrame) -> DataFrame:
    """Return the features and label for each video, market and day with a known label."""
    return filter_labelled(build_labelled_features(history))


def build_labelled_ranks(observations: DataFrame) -> DataFrame:
    """Return the date, rank and label of each ``training_dataset`` row without computing the other features."""
    daily_df = _stage_daily_last_rows(observations, ["trending_rank"])
    labelled_df = _with_label(daily_df.filter("fetch_timestamp IS NOT NULL"), daily_df)
    return filter_labelled(labelled_df).select("fetch_date", "trending_rank", LABEL)


def label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the row count and date range per label, plus each non-null label's percentage of the labelled rows."""
    counts = labelled_df.groupBy(LABEL).agg(
        count("*").alias("row_count"),
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
    )
    labelled_count = when(isnotnull(LABEL), col("row_count"))
    # The unpartitioned window is safe because there are at most three label values.
    share_pct = percentage(
        labelled_count, F.sum(labelled_count).over(Window.partitionBy())
    )
    label = coalesce(col(LABEL).cast("string"), lit("unknown"))
    return counts.select(
        label.alias("label"),
        "row_count",
        share_pct.alias("share_pct"),
        "first_date",
        "last_date",
    )


def temporal_split(
    dataset: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return one row per date with its split, holding out the most recent dates for testing.

    The day before the test period is purged to prevent leakage, because its labels come from the first test day.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not {test_fraction}."
        )
    daily_counts = dataset.groupBy("fetch_date").agg(
        count("*").alias("row_count"), F.sum(LABEL).alias("positives")
    )
    # The unpartitioned window is safe because there is only one row per date.
    global_window = Window.partitionBy()
    sorted_dates = sort_array(collect_list("fetch_date").over(global_window))
    test_start = get(
        sorted_dates,
        floor(count("*").over(global_window) * (1 - test_fraction)).cast("int"),
    )
    days_until_test = col("days_to_go")
    split = (
        when(days_until_test <= 0, TEST)
        .when(days_until_test == 1, PURGED)
        .otherwise(TRAIN)
    )
    return daily_counts.withColumn(
        "days_to_go", datediff(test_start, "fetch_date")
    ).select(
        "fetch_date",
        split.alias("split"),
        "row_count",
        "positives",
        (col("positives") / col("row_count")).alias("positive_share"),
    )


def split_summary(daily_splits: DataFrame) -> DataFrame:
    """Return the date range, row count and positive rate of each split."""
    return daily_splits.groupBy("split").agg(
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
        F.sum("row_count").alias("row_count"),
        F.sum("positives").alias("positives"),
        (F.sum("positives") / F.sum("row_count")).alias("positive_share"),
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Summarise the missing values, mean, spread and quartiles of each numeric feature."""
    return describe(features, NUMERIC_FEATURES, "feature")


def count_feature_values(features: DataFrame) -> DataFrame:
    """Return value counts for the categorical features and ``regions_trending_today``."""
    discrete_columns = [*CATEGORICAL_FEATURES, "regions_trending_today"]
    string_df = features.select(
        *[col(name).cast("string") for name in discrete_columns]
    )
    unpivoted_df = string_df.unpivot([], discrete_columns, "feature", "value")
    return unpivoted_df.groupBy("feature", "value").agg(count("*").alias("row_count"))


def _stage_daily_last_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialise the latest row for each video, market and day.

    If every ``fetch_timestamp`` in a group is null, its row yields no features but still counts as chart presence.
    """
    latest_df = get_first_per_group(
        filter_valid_dates(history),
        VIDEO_REGION_DAY_KEY,
        [desc_nulls_last(name) for name in HISTORY_ORDER],
    )
    return _with_next_day_presence(
        latest_df.withColumnsRenamed(_FEATURE_NAMES).select(
            *VIDEO_REGION_DAY_KEY, "fetch_timestamp", *columns
        )
    )


def _with_next_day_presence(daily_df: DataFrame) -> DataFrame:
    """Flag next-day presence in ``returns`` and materialise. Each video-market window has at most one row per date."""
    next_seen_date = lead("fetch_date").over(
        Window.partitionBy(*VIDEO_REGION_KEY).orderBy("fetch_date")
    )
    return stage(
        daily_df.withColumn(
            "returns", datediff(next_seen_date, "fetch_date").eqNullSafe(1)
        )
    )


def _with_label(df: DataFrame, daily_df: DataFrame) -> DataFrame:
    days_before_collection = daily_df.select(
        "region_code",
        date_sub("fetch_date", 1).alias("fetch_date"),
        lit(True).alias("is_eve"),
    )
    has_next_day = isnotnull("is_eve")
    return attach(
        df, stage_lookup(days_before_collection.distinct()), MARKET_DAY
    ).withColumns(
        {
            "has_next_day_collection": has_next_day,
            LABEL: when(has_next_day, col("returns").cast("int")),
        }
    )


def _with_features(daily_df: DataFrame) -> DataFrame:
    join_keys = ["id", "fetch_date"]
    region_counts = daily_df.groupBy(*join_keys).agg(
        count("*").alias("regions_trending_today")
    )
    return (
        attach(daily_df.filter("fetch_timestamp IS NOT NULL"), region_counts, join_keys)
        .withColumn(
            "cross_region_today",
            (col("regions_trending_today") >= CROSS_REGION_MIN_MARKETS).cast("int"),
        )
        .fillna({"category_name": UNKNOWN_CATEGORY})
    )
