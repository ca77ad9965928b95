"""Data quality checks for the observation history. They report problems and never remove rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from ranktide.domain import (
    EXPECTED_MARKETS,
    EXPECTED_RECORDS,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
)
from ranktide.functions.aggregates import sum_or_zero
from ranktide.functions.numbers import percentage
from ranktide.operators.cleaning import (
    CHANNEL_FIELDS,
    VIDEO_COUNTS,
    filter_valid_dates,
    count_non_null_channel_fields,
    filter_parsed_not_null,
)
from ranktide.operators.grouping import (
    attach,
    create_labels_table,
    global_aggregate,
    with_figures,
)
from ranktide.operators.lenses import with_lens
from ranktide.operators.performance import build_aggregates
from ranktide.sources.storage import stage

# Label for metrics aggregated over all rows.
WHOLE_TABLE = "all"

# Fields checked for missing values.
CHECKED_FIELDS = (
    "id",
    "fetch_timestamp",
    "fetch_date",
    "region_code",
    "trending_rank",
    "category_name",
    *CHANNEL_FIELDS,
    *VIDEO_COUNTS,
)


def missing_fields(observations: DataFrame) -> DataFrame:
    """Count missing or unparseable values in each checked field, overall and per day."""
    count_columns = ["total_rows", *CHECKED_FIELDS]
    daily_counts_df = observations.groupBy(col("fetch_date").alias("day")).agg(
        count("*").alias("total_rows"),
        *[F.expr(f"count_if({field} IS NULL) AS {field}") for field in CHECKED_FIELDS],
    )
    scope_counts_df = (
        with_lens(daily_counts_df, "scope", col("day").cast("string"), WHOLE_TABLE)
        .groupBy("scope")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in count_columns])
    )
    missing_counts_df = scope_counts_df.unpivot(
        ["scope", "total_rows"], list(CHECKED_FIELDS), "field", "missing_count"
    )
    missing_pct = percentage("missing_count", "total_rows").alias("missing_pct")
    return missing_counts_df.select(
        "scope", "field", "total_rows", "missing_count", missing_pct
    )


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Return rows with a duplicate video, market and timestamp, flagging all but the first loaded as extra.

    Video history rows include their previous and next timestamps, so unique rows are filtered out before the shuffle.
    """
    candidates_df = observations
    if {"previous_seen", "next_seen"} <= set(observations.columns):
        candidates_df = observations.filter(
            "previous_seen <=> fetch_timestamp OR next_seen <=> fetch_timestamp"
        )
    duplicate_keys_df = stage(
        candidates_df.groupBy(*OBSERVATION_KEY)
        .agg(count("*").alias("copies"), F.min("obs_id").alias("original"))
        .filter("copies > 1")
    )
    duplicate_pct = percentage(
        global_aggregate(duplicate_keys_df, F.sum("copies")),
        global_aggregate(observations, count("*")),
    )
    return attach(candidates_df, duplicate_keys_df, OBSERVATION_KEY, "inner").select(
        "obs_id",
        *OBSERVATION_KEY,
        "trending_rank",
        "copies",
        (col("obs_id") != col("original")).alias("is_extra"),
        duplicate_pct.alias("duplicate_pct"),
    )


def daily_region_presence(
    observations: DataFrame, expected_markets: Sequence[str] = EXPECTED_MARKETS
) -> DataFrame:
    """Report which expected markets are missing on each day that has data."""
    is_expected = _is_expected_market(expected_markets)
    present_markets = collect_set(when(is_expected, col("region_code")))
    missing_markets = array_except(lit(sorted(expected_markets)), present_markets)
    daily_markets_df = (
        filter_valid_dates(observations).select("fetch_date", "region_code").distinct()
    )
    return daily_markets_df.groupBy("fetch_date").agg(
        count("*").alias("region_count"),
        count_if(~is_expected).alias("unexpected_count"),
        missing_markets.alias("missing_regions"),
        (size(missing_markets) == 0).alias("all_regions_present"),
    )


def enrichment_completeness(observations: DataFrame) -> DataFrame:
    """Compute the completeness of category and channel data overall, by market and by schema version."""
    non_null_field_count = count_non_null_channel_fields()
    count_exprs = {
        "observations": count("*"),
        "missing_category": count_if(isnull("category_name")),
        "missing_channel": count_if(non_null_field_count < len(CHANNEL_FIELDS)),
        "no_channel_data": count_if(non_null_field_count == 0),
    }
    partial_counts_df = observations.groupBy("region_code", "schema_version").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    dimension_map = F.expr(
        f"map('{WHOLE_TABLE}', '{WHOLE_TABLE}', 'region_code', region_code, 'schema_version', schema_version)"
    )
    dimension_counts_df = (
        partial_counts_df.select(
            explode(dimension_map).alias("dimension", "group_value"), *count_exprs
        )
        .groupBy("dimension", "group_value")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    row_count = col("observations")
    return dimension_counts_df.withColumns(
        {
            f"{entity}_completeness_pct": percentage(
                row_count - col(f"missing_{entity}"), row_count
            )
            for entity in ("category", "channel")
        }
    )


def filter_unenriched_observations(observations: DataFrame) -> DataFrame:
    """Return the rows without any channel data."""
    unenriched_df = observations.filter(count_non_null_channel_fields() == 0)
    return unenriched_df.select(
        "obs_id", *OBSERVATION_KEY, "fetch_date", "schema_version"
    )


def compute_market_health(
    observations: DataFrame, expected_markets: Sequence[str] = EXPECTED_MARKETS
) -> DataFrame:
    """Compute the row count, active days and channel enrichment rate of each observed or expected market."""
    observed_df = observations.groupBy("region_code").agg(
        *build_aggregates("observations", "active_days"),
        count_if("channel_looked_up").alias("looked_up"),
    )
    expected_df = create_labels_table(
        observations.sparkSession, "region_code", sorted(set(expected_markets))
    )
    markets_df = observed_df.join(expected_df, "region_code", "full").fillna(0)
    coverage = (
        when(~_is_expected_market(expected_markets), "unexpected")
        .when(col("observations") > 0, "present")
        .otherwise("missing")
    )
    enrichment_pct = percentage("looked_up", "observations").alias("enrichment_pct")
    return markets_df.select(
        "region_code",
        coverage.alias("coverage"),
        "observations",
        "active_days",
        enrichment_pct,
    )


def get_latest_complete_day(
    df: DataFrame, day: str, expected_markets: Sequence[str]
) -> DataFrame:
    """Return at most one row: the latest ``day`` with all expected markets, and its market coverage.

    Falls back to the latest day if no day is complete.
    """
    market_count = count_distinct(
        when(_is_expected_market(expected_markets), col("region_code"))
    ).cast("int")
    daily_coverage_df = (
        filter_parsed_not_null(df, day)
        .groupBy(col(day).alias("latest_complete"))
        .agg(market_count.alias("region_coverage"))
    )
    is_complete = col("region_coverage") == len(set(expected_markets))
    return daily_coverage_df.orderBy(is_complete.desc(), desc("latest_complete")).limit(
        1
    )


def data_health(
    observations: DataFrame, expected_markets: Sequence[str] = EXPECTED_MARKETS
) -> DataFrame:
    """Return one row with the latest complete day, market coverage, enrichment, duplicates and incomplete snapshots."""
    snapshots_df = observations.groupBy(*SNAPSHOT_KEY).agg(
        *build_aggregates("observations", "unique_videos"),
        count_if("channel_looked_up").alias("looked_up"),
        count("category_name").alias("categorised"),
    )
    row_count = col("observations")
    is_incomplete = isnotnull("fetch_timestamp") & (row_count < EXPECTED_RECORDS)
    metrics_df = snapshots_df.agg(
        percentage(F.sum("looked_up"), F.sum(row_count)).alias("enrichment_pct"),
        percentage(F.sum("categorised"), F.sum(row_count)).alias("category_pct"),
        sum_or_zero(row_count - col("unique_videos")).alias("duplicate_count"),
        count_if(is_incomplete).alias("below_expected_snapshots"),
    )
    health_df = with_figures(
        metrics_df,
        get_latest_complete_day(observations, "fetch_date", expected_markets),
    )
    coverage = zeroifnull("region_coverage").alias("region_coverage")
    return health_df.select("latest_complete", coverage, *metrics_df.columns)


def _is_expected_market(expected_markets: Sequence[str]) -> Column:
    return col("region_code").isin(list(expected_markets))
