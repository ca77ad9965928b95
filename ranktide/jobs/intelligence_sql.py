"""DuckDB SQL for the enriched latest video states built from the archive."""

from ranktide.jobs.ingest_sql import TYPED_ITEMS
from ranktide.plans.categories_sql import CATEGORY_TRENDS
from ranktide.plans.channels_sql import CHANNEL_TRENDS
from ranktide.plans.inputs_sql import CLEAN_HISTORY, replace_history_source
from ranktide.plans.markets_sql import REACH_PERFORMANCE, REGIONAL_TRENDS
from ranktide.plans.momentum_sql import (
    GROWTH_ACCELERATION,
    LATEST_VIDEO_STATE,
    RISING_VIDEOS,
)

_ENRICHED_STATES = f"""
WITH reach AS (
    SELECT id, if(count(DISTINCT region_code) > 1, 'cross_region', 'region_specific') AS reach_type
    FROM ({CLEAN_HISTORY}) GROUP BY id
)
SELECT id, region_code, object_key, item_position, fetch_timestamp, video_title, channel_name, category_name,
       trending_rank, rank_movement, view_velocity, engagement_rate, trending_observations, view_velocity_change,
       position AS rising_position, dominance_pct AS channel_dominance_pct, median_rank AS category_median_rank,
       average_view_velocity AS region_average_velocity, reach_type, average_rank AS reach_average_rank
FROM ({LATEST_VIDEO_STATE})
JOIN (SELECT obs_id, object_key, item_position FROM ({CLEAN_HISTORY})) USING (obs_id)
JOIN (SELECT obs_id, view_velocity_change FROM ({GROWTH_ACCELERATION})) USING (obs_id)
LEFT JOIN (SELECT id, region_code, position FROM ({RISING_VIDEOS})) USING (id, region_code)
LEFT JOIN (SELECT channel_name, region_code, dominance_pct FROM ({CHANNEL_TRENDS})) USING (channel_name, region_code)
LEFT JOIN (SELECT category_name, region_code, median_rank FROM ({CATEGORY_TRENDS})) USING (category_name, region_code)
JOIN (SELECT region_code, average_view_velocity FROM ({REGIONAL_TRENDS})) USING (region_code)
JOIN reach USING (id)
JOIN (SELECT reach_type, average_rank FROM ({REACH_PERFORMANCE})) USING (reach_type)
"""

ARCHIVED_ENRICHED_STATES = replace_history_source(
    _ENRICHED_STATES,
    f"FROM ({TYPED_ITEMS}) WHERE id IS NOT NULL AND region_code IS NOT NULL",
    "object_key, item_position",
)
