"""DuckDB SQL for the video lifecycle queries: chart entry, survival and exit."""

from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    category_lens,
    hours_between_sql,
    week_start_sql,
    region_lens,
)
from ranktide.plans.momentum_sql import DAILY_LAST_OBSERVATION

VIDEO_LIFECYCLE = f"""
WITH peaked AS (
    SELECT *, min(trending_rank) OVER (PARTITION BY id, region_code) AS best FROM ({CLEAN_HISTORY})
), pairs AS (
    SELECT id, region_code, min(fetch_timestamp) AS first_seen, max(fetch_timestamp) AS last_seen,
           count(fetch_timestamp) AS trending_observations, count(DISTINCT fetch_date) AS trending_days,
           best AS peak_rank, min(fetch_timestamp) FILTER (trending_rank = best) AS peak_rank_timestamp
    FROM peaked GROUP BY id, region_code, best
)
SELECT *, {hours_between_sql("first_seen", "last_seen")} AS span_hours,
       {hours_between_sql("first_seen", "peak_rank_timestamp")} AS time_to_peak_hours
FROM pairs
"""

SNAPSHOT_TRANSITIONS = f"""
WITH listed AS (
    SELECT DISTINCT id, region_code, fetch_timestamp,
           fetch_timestamp > min(fetch_timestamp) OVER (PARTITION BY id, region_code) AS seen_before
    FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NOT NULL
), charts AS (
    SELECT region_code, fetch_timestamp, list(id ORDER BY id) AS ids,
           coalesce(list(id ORDER BY id) FILTER (seen_before), []) AS known_ids
    FROM listed GROUP BY ALL
), neighbours AS (
    SELECT region_code, lag(fetch_timestamp) OVER market AS previous_time, fetch_timestamp AS next_time,
           lag(ids) OVER market AS previous_ids, ids, known_ids
    FROM charts WINDOW market AS (PARTITION BY region_code ORDER BY fetch_timestamp)
), compared AS (
    SELECT *, {hours_between_sql("previous_time", "next_time")} AS gap_hours,
           [v FOR v IN previous_ids IF NOT list_contains(ids, v)] AS dropped,
           [v FOR v IN ids IF NOT list_contains(previous_ids, v)] AS entered,
           [v FOR v IN known_ids IF NOT list_contains(previous_ids, v)] AS returned
    FROM neighbours WHERE previous_time IS NOT NULL
)
SELECT region_code, previous_time, next_time, gap_hours, gap_hours <= 12 AS expected_gap,
       len(previous_ids) AS previous_count, len(ids) AS next_count,
       len(list_intersect(previous_ids, ids)) AS stayed_count, len(dropped) AS dropped_count,
       len(entered) AS entered_count, len(returned) AS reentry_count,
       len(entered) - len(returned) AS first_entry_count,
       dropped AS dropped_video_ids, returned AS reentered_video_ids
FROM compared
"""

DROPOUT_REENTRY_EVENTS = f"""
WITH transitions AS ({SNAPSHOT_TRANSITIONS}), moves AS (
    SELECT *, unnest(dropped_video_ids) AS id, 'dropout' AS event FROM transitions
    UNION ALL SELECT *, unnest(reentered_video_ids), 'reentry' FROM transitions
)
SELECT id, region_code, next_time, event, previous_time, gap_hours, expected_gap FROM moves
"""

LIFECYCLE_SUMMARY = f"""
SELECT id, region_code, min(fetch_date) AS first_observed, max(fetch_date) AS last_observed,
       count(*) AS observed_lifetime_days, {week_start_sql("min(fetch_date)")} AS cohort_week,
       arg_max(video_title, fetch_date) AS video_title, arg_max(channel_name, fetch_date) AS channel_name,
       arg_max(category_name, fetch_date) AS category_name,
       arg_min(trending_rank, fetch_date) AS entry_rank, arg_max(trending_rank, fetch_date) AS latest_rank,
       CASE WHEN entry_rank > 100 THEN '101+' WHEN entry_rank > 50 THEN 'Rank 51-100'
            WHEN entry_rank > 10 THEN 'Rank 11-50' WHEN entry_rank >= 0 THEN 'Top 10' END AS entry_rank_band
FROM ({DAILY_LAST_OBSERVATION}) GROUP BY id, region_code
"""

LIFECYCLE_KPIS = f"""
WITH daily AS ({DAILY_LAST_OBSERVATION}), stepped AS (
    SELECT *, fetch_date - lag(fetch_date) OVER (
        PARTITION BY region_lens, category_lens, id, region_code ORDER BY fetch_date
    ) AS step
    FROM {region_lens(category_lens("daily"))}
), lives AS (
    SELECT region_lens, category_lens, id, region_code, count(*) AS life,
           coalesce(max(step) > 1, false) AS returned
    FROM stepped GROUP BY ALL
)
SELECT region_lens, category_lens, count(*) AS lifecycles, median(life) AS median_life_days,
       max(life) AS longest_life_days, avg(CAST(life >= 2 AS INT)) AS two_day_share,
       avg(CAST(returned AS INT)) AS reentry_rate
FROM lives GROUP BY ALL
"""

COHORT_SURVIVAL = f"""
WITH daily AS ({DAILY_LAST_OBSERVATION}), lives AS (
    SELECT region_lens, min(fetch_date) AS entry, list(fetch_date) AS seen,
           max(max(fetch_date)) OVER (PARTITION BY region_lens) AS latest
    FROM {region_lens("daily")} GROUP BY region_lens, id, region_code
), points AS (
    SELECT region_lens, {week_start_sql("entry")} AS cohort_week, day_since_entry,
           latest - {week_start_sql("entry")} >= 7 AS mature, count(*) AS eligible,
           count(*) FILTER (list_contains(seen, entry + day_since_entry)) AS survivors
    FROM (SELECT *, CAST(unnest(range(7)) AS INT) AS day_since_entry FROM lives)
    WHERE entry + day_since_entry <= latest GROUP BY ALL
)
SELECT region_lens, cohort_week, day_since_entry, eligible, survivors,
       100 * survivors / eligible AS survival_pct,
       CAST(if(mature, dense_rank() OVER newest_first, NULL) AS INT) AS mature_position
FROM points WINDOW newest_first AS (PARTITION BY region_lens, mature ORDER BY cohort_week DESC)
"""

MATURE_COHORT_SURVIVAL = f"SELECT * FROM ({COHORT_SURVIVAL}) WHERE mature_position <= 4"

SURVIVAL_EXAMPLES = f"""
WITH entered AS (
    SELECT *, min(fetch_date) OVER (PARTITION BY id, region_code) AS entry FROM ({DAILY_LAST_OBSERVATION})
), placed AS (
    SELECT *, {week_start_sql("entry")} AS cohort_week, CAST(fetch_date - entry AS INT) AS day_since_entry
    FROM entered
)
SELECT cohort_week, day_since_entry, CAST(row_number() OVER best AS INT) AS position,
       id, region_code, video_title, trending_rank, view_count
FROM placed WHERE day_since_entry <= 6
WINDOW best AS (PARTITION BY cohort_week, day_since_entry ORDER BY trending_rank NULLS LAST, region_code, id)
QUALIFY position <= 3
"""

_ENTRY_RANK_ORDER = "ORDER BY entry_rank NULLS LAST, region_code, id"

LIFETIME_DISTRIBUTION = f"""
SELECT CAST(least(observed_lifetime_days, 7) AS INT) AS lifetime_bucket, count(*) AS lifecycles,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       list(id {_ENTRY_RANK_ORDER})[1:3] AS example_ids, list(region_code {_ENTRY_RANK_ORDER})[1:3] AS example_regions,
       list(coalesce(video_title, 'Unknown video') {_ENTRY_RANK_ORDER})[1:3] AS example_titles
FROM ({LIFECYCLE_SUMMARY}) GROUP BY lifetime_bucket
"""

ENTRY_RANK_VS_LIFETIME = f"""
WITH bands(entry_band, low, high) AS (
    VALUES ('Top 10', 1, 10), ('Rank 11-50', 11, 50), ('Rank 51-100', 51, 100)
)
SELECT entry_band, count(id) AS sample_size, median(observed_lifetime_days) AS median_days,
       sum(CAST(count(id) >= 5 AS INT)) OVER () >= 2 AS enough_evidence,
       coalesce(list(id {_ENTRY_RANK_ORDER}) FILTER (id IS NOT NULL), [])[1:3] AS example_ids,
       coalesce(list(region_code {_ENTRY_RANK_ORDER}) FILTER (id IS NOT NULL), [])[1:3] AS example_regions
FROM bands LEFT JOIN ({LIFECYCLE_SUMMARY}) ON entry_rank BETWEEN low AND high GROUP BY entry_band
"""
