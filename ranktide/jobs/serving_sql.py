"""DuckDB SQL for the model-independent contents of the serving artifacts."""

from ranktide.jobs.ingest_sql import COMBINED_HISTORY
from ranktide.plans.inputs_sql import (
    VIDEO_HISTORY,
    replace_history_source,
    utc_date_sql,
)
from ranktide.plans.lifecycle_sql import LIFECYCLE_SUMMARY
from ranktide.plans.momentum_sql import (
    DAILY_LAST_OBSERVATION,
    LATEST_VIDEO_STATE,
    RISING_VIDEOS_ORDER,
)

RISING_TODAY = f"""
SELECT CAST(row_number() OVER (ORDER BY {RISING_VIDEOS_ORDER}) AS INT) AS position, * EXCLUDE (obs_id, fetch_date)
FROM ({LATEST_VIDEO_STATE})
WHERE rank_movement > 0
  AND {utc_date_sql("fetch_timestamp")} = (SELECT max(fetch_date) FROM ({DAILY_LAST_OBSERVATION}))
QUALIFY position <= 10
"""

ARTIFACT_INVENTORY = f"""
WITH states AS ({LATEST_VIDEO_STATE}), daily AS ({DAILY_LAST_OBSERVATION}), records AS (
    SELECT 'latest_video_state' AS artifact, region_code, id FROM states
    UNION ALL SELECT 'current_predictions', region_code, id FROM states
    UNION ALL SELECT 'lifecycle_history', region_code, id FROM daily
    UNION ALL SELECT 'content_regions_history', region_code, id FROM chart_observations
    UNION ALL SELECT DISTINCT 'data_health', region_code, id FROM daily
    UNION ALL SELECT 'ai_fact_package', region_code, id FROM ({RISING_TODAY})
)
SELECT artifact, region_code, count(*) AS row_count, count(DISTINCT id) AS unique_videos
FROM records GROUP BY ALL
"""

_MARKET_METRICS = f"""
WITH history AS (
    SELECT region_code, count(*) AS observations, avg(view_velocity) AS velocity FROM ({VIDEO_HISTORY}) GROUP BY ALL
), daily AS (
    SELECT region_code, count(*) AS days, count(*) FILTER (fetch_date = newest_day) AS scored
    FROM (SELECT *, max(fetch_date) OVER () AS newest_day FROM ({DAILY_LAST_OBSERVATION})) GROUP BY ALL
), states AS (
    SELECT region_code, count(*) AS pairs, count(*) FILTER (rank_movement > 0) AS rising, max(fetch_timestamp) AS newest
    FROM ({LATEST_VIDEO_STATE}) GROUP BY ALL
), lives AS (
    SELECT region_code, max(observed_lifetime_days) AS longest_life_days FROM ({LIFECYCLE_SUMMARY}) GROUP BY ALL
), risers AS (
    SELECT region_code, list(id ORDER BY position) AS ids FROM ({RISING_TODAY}) GROUP BY ALL
)
SELECT region_code, observations, velocity AS average_view_velocity, coalesce(days, 0) AS daily_rows,
       coalesce(pairs, 0) AS states, coalesce(rising, 0) AS rising_states, newest AS newest_snapshot,
       coalesce(scored, 0) AS scored_states, longest_life_days, coalesce(ids, []) AS rising_ids
FROM history LEFT JOIN daily USING (region_code) LEFT JOIN states USING (region_code)
LEFT JOIN lives USING (region_code) LEFT JOIN risers USING (region_code)
"""

REFRESHED_MARKET_METRICS = replace_history_source(
    _MARKET_METRICS, COMBINED_HISTORY, "obs_id"
)
