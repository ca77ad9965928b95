"""Flatten and parse the raw history into the typed observations used by all downstream analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, isnull

from ranktide.functions.parsing import parse_count, parse_date, parse_instant

VIDEO_COUNTS = ("view_count", "like_count", "comment_count")
CHANNEL_COUNTS = (
    "channel_subscriber_count",
    "channel_view_count",
    "channel_video_count",
)
CHANNEL_FIELDS = ("channel_name", *CHANNEL_COUNTS)

OBSERVATION_COLUMNS = (
    "obs_id",
    "id",
    "region_code",
    "fetch_timestamp",
    "fetch_date",
    "trending_rank",
    "video_title",
    "channel_id",
    "category_name",
    "channel_name",
    *VIDEO_COUNTS,
    *CHANNEL_COUNTS,
    "schema_version",
)
CLEAN_COLUMNS = (*OBSERVATION_COLUMNS, "channel_looked_up")

_TYPED_METADATA = {"already_typed": True}


def clean_observations(
    raw_df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return one typed row per raw row. Duplicates and invalid rows are kept, and unparseable values become null.

    ``channel_looked_up`` is true when all four raw channel fields are non-null, whether or not they can be parsed.
    """
    derived_cols = {
        "fetch_timestamp": parse_instant("fetch_timestamp"),
        "fetch_date": parse_date("fetch_date"),
        "video_title": col("snippet.title"),
        "channel_id": col("snippet.channel_id"),
        **{name: parse_count(f"statistics.{name}") for name in VIDEO_COUNTS},
        **{name: parse_count(name) for name in CHANNEL_COUNTS},
        "channel_looked_up": count_non_null_channel_fields() == len(CHANNEL_FIELDS),
    }
    return raw_df.select(
        *[
            derived_cols[name].alias(name) if name in derived_cols else name
            for name in columns
        ]
    )


def count_non_null_channel_fields() -> Column:
    """Count how many of the four channel fields are non-null in each row."""
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in CHANNEL_FIELDS))


def chronological_order() -> tuple[Column, ...]:
    """Return ascending sort keys for observations: timestamp (nulls last), then load order."""
    return isnull("fetch_timestamp"), col("fetch_timestamp"), col("obs_id")


def filter_valid_dates(observations: DataFrame) -> DataFrame:
    """Keep observations with a valid ``fetch_date``."""
    return filter_parsed_not_null(observations, "fetch_date")


def filter_valid_timestamps(observations: DataFrame) -> DataFrame:
    """Keep observations with a valid ``fetch_timestamp``."""
    return filter_parsed_not_null(observations, "fetch_timestamp")


def filter_invalid_timestamps(observations: DataFrame) -> DataFrame:
    """Keep observations without a valid ``fetch_timestamp``, which cannot be ordered within a history."""
    return observations.filter("fetch_timestamp IS NULL")


def mark_as_typed(df: DataFrame) -> DataFrame:
    """Mark stored observations as already parsed to allow predicate pushdown on their date and timestamp columns."""
    return df.withMetadata("fetch_date", _TYPED_METADATA).withMetadata(
        "fetch_timestamp", _TYPED_METADATA
    )


def filter_parsed_not_null(df: DataFrame, parsed_col: str) -> DataFrame:
    """Keep rows where ``parsed_col`` is not null.

    Spark would push a plain filter below the parsing projection and parse every value twice. Exploding a
    single-element array blocks that pushdown at negligible cost.
    """
    if df.schema[parsed_col].metadata == _TYPED_METADATA:
        return df.filter(isnotnull(parsed_col))
    return df.withColumn(parsed_col, explode(array(parsed_col))).filter(
        isnotnull(parsed_col)
    )
