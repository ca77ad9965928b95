"""DuckDB reference queries for the expected contents of the live tables after all input is processed."""

from ranktide.jobs.ingest_sql import ARCHIVED_ITEMS
from ranktide.plans.inputs_sql import CLEAN_HISTORY, window_start
from ranktide.plans.momentum_sql import LATEST_VIDEO_STATE

ARCHIVED_OBSERVATIONS = f"""
SELECT object_key, item_position, schema_version, id, region_code, fetch_timestamp, fetch_date, trending_rank,
       video_title, category_name, channel_name, view_count
FROM ({ARCHIVED_ITEMS})
"""

WINDOW_COUNTS = f"""
SELECT region_code, {window_start("fetch_timestamp")} AS window_start, count(*) AS records_received,
       min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch,
       CAST(count(*) AS DOUBLE) AS completion_pct,
       if(count(*) < 100, 'below_expected', 'complete') AS record_status
FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NOT NULL GROUP BY region_code, window_start
"""

LATEST_STATES = f"""
WITH firsts AS (SELECT id, region_code, min(fetch_timestamp) AS first_seen FROM ({CLEAN_HISTORY}) GROUP BY ALL)
SELECT id, region_code, obs_id, fetch_timestamp, video_title, trending_rank, view_count, previous_rank,
       rank_movement, view_growth, view_velocity, trending_observations, first_seen
FROM ({LATEST_VIDEO_STATE}) JOIN firsts USING (id, region_code)
"""
