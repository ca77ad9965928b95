"""DuckDB SQL for the report jobs."""

from ranktide.plans import (
    categories_sql,
    channels_sql,
    lifecycle_sql,
    markets_sql,
    momentum_sql,
    quality_sql,
    runs_sql,
)

HISTORY_REPORTS = {
    "video_lifecycle": lifecycle_sql.VIDEO_LIFECYCLE,
    "snapshot_transitions": lifecycle_sql.SNAPSHOT_TRANSITIONS,
    "fastest_movers": momentum_sql.FASTEST_MOVERS,
    "rank_volatility": momentum_sql.RANK_VOLATILITY,
    "channel_trends": channels_sql.CHANNEL_TRENDS,
    "channel_daily_momentum": channels_sql.CHANNEL_DAILY_MOMENTUM,
    "channel_daily_dominance": channels_sql.CHANNEL_DAILY_DOMINANCE,
    "channel_size_performance": channels_sql.CHANNEL_SIZE_PERFORMANCE,
    "subscriber_rank_correlation": channels_sql.SUBSCRIBER_RANK_CORRELATION,
    "category_daily_trends": categories_sql.CATEGORY_DAILY_TRENDS,
    "category_region_share": categories_sql.CATEGORY_REGION_SHARE,
    "category_trends": categories_sql.CATEGORY_TRENDS,
    "regional_trends": markets_sql.REGIONAL_TRENDS,
    "cross_region_rank": markets_sql.CROSS_REGION_RANK,
    "video_reach": markets_sql.VIDEO_REACH,
    "reach_performance": markets_sql.REACH_PERFORMANCE,
    "snapshot_completeness": quality_sql.SNAPSHOT_COMPLETENESS,
    "missing_fields": quality_sql.MISSING_FIELDS,
    "duplicate_observations": quality_sql.DUPLICATE_OBSERVATIONS,
    "daily_region_presence": quality_sql.DAILY_REGION_PRESENCE,
    "collection_gaps": quality_sql.COLLECTION_GAPS,
    "enrichment_completeness": quality_sql.ENRICHMENT_COMPLETENESS,
    "run_health_summary": runs_sql.RUN_HEALTH_SUMMARY,
    "daily_run_health": runs_sql.DAILY_RUN_HEALTH,
    "failure_types": runs_sql.FAILURE_TYPES,
}

HISTORY_REPORT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in HISTORY_REPORTS.items()
)

LONGEST_LIVE_LIFECYCLES = f"""
SELECT id, region_code, CAST(row_number() OVER longest AS INT) AS position, count(*) OVER () AS matches,
       video_title, channel_name, category_name, entry_rank, entry_rank_band, latest_rank,
       first_observed, last_observed, observed_lifetime_days
FROM ({lifecycle_sql.LIFECYCLE_SUMMARY})
WHERE entry_rank_band = 'Rank 11-50' AND contains(upper(video_title), 'LIVE')
WINDOW longest AS (ORDER BY observed_lifetime_days DESC, entry_rank, region_code, id) QUALIFY position <= 500
"""
