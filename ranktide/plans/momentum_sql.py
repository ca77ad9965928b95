"""DuckDB SQL for the video momentum queries."""

from ranktide.plans.inputs_sql import CLEAN_HISTORY, VIDEO_HISTORY

VIDEO_MOMENTUM = f"""
SELECT obs_id, id, region_code, fetch_timestamp, previous_rank, rank_movement, trending_observations,
       hours_trending, days_trending, elapsed_hours, view_growth, like_growth, comment_growth,
       view_velocity, like_velocity, comment_velocity, engagement_rate, engagement_rate_movement
FROM ({VIDEO_HISTORY})
"""

GROWTH_ACCELERATION = f"""
WITH changed AS (
    SELECT *, view_velocity - lag(view_velocity) OVER (pair ORDER BY fetch_timestamp, obs_id) AS change,
           min(fetch_timestamp) OVER pair AS first_seen, max(fetch_timestamp) OVER pair AS last_seen
    FROM ({VIDEO_HISTORY}) WHERE fetch_timestamp IS NOT NULL
    WINDOW pair AS (PARTITION BY id, region_code)
)
SELECT obs_id, id, region_code, fetch_timestamp, view_velocity, change AS view_velocity_change,
       CASE sign(change) WHEN 1 THEN 'accelerating' WHEN -1 THEN 'decelerating' WHEN 0 THEN 'stable' END
           AS view_growth_trend,
       first_seen, last_seen, fetch_timestamp = first_seen AS is_new_entry
FROM changed
"""

LATEST_VIDEO_STATE = f"""
SELECT id, region_code, obs_id, fetch_timestamp, fetch_date, video_title, channel_name, category_name,
       trending_rank, view_count, previous_rank, rank_movement, trending_observations, hours_trending,
       days_trending, view_growth, view_velocity, like_velocity, comment_velocity, engagement_rate,
       engagement_rate_movement
FROM ({VIDEO_HISTORY}) WHERE fetch_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, region_code ORDER BY fetch_timestamp DESC, obs_id DESC) = 1
"""

RISING_VIDEOS_ORDER = (
    "rank_movement DESC, view_velocity DESC NULLS LAST, region_code, id"
)

RISING_VIDEOS = f"""
SELECT id, region_code, row_number() OVER (ORDER BY {RISING_VIDEOS_ORDER}) AS position, fetch_timestamp,
       video_title, channel_name, category_name, previous_rank, trending_rank, rank_movement, view_velocity
FROM ({LATEST_VIDEO_STATE}) WHERE rank_movement > 0
"""

DAILY_LAST_OBSERVATION = f"""
SELECT id, region_code, fetch_date, obs_id, fetch_timestamp, video_title, channel_name, category_name,
       trending_rank, view_count
FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NOT NULL AND fetch_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, region_code, fetch_date ORDER BY fetch_timestamp DESC, obs_id DESC
) = 1
"""

FASTEST_MOVERS = f"""
SELECT if(rank_movement > 0, 'rising', 'falling') AS direction,
       CAST(row_number() OVER (
           PARTITION BY sign(rank_movement) ORDER BY abs(rank_movement) DESC, fetch_timestamp, obs_id
       ) AS INT) AS position,
       obs_id, id, region_code, fetch_timestamp, previous_rank, trending_rank, rank_movement
FROM ({VIDEO_HISTORY}) WHERE rank_movement <> 0
QUALIFY position <= 10
"""

RANK_VOLATILITY = f"""
SELECT id, region_code, count(rank_movement) AS rank_changes, avg(abs(rank_movement)) AS average_rank_movement
FROM ({VIDEO_HISTORY}) GROUP BY ALL HAVING rank_changes >= 3
"""

MOST_OBSERVED_VIDEOS = """
SELECT id, count(*) AS total_observations FROM chart_observations
GROUP BY id HAVING total_observations > 1 ORDER BY total_observations DESC, id LIMIT 10
"""

VIDEO_DRILLDOWN = f"""
SELECT obs_id, id, region_code, fetch_timestamp, trending_rank, previous_rank, rank_movement,
       total_observations
FROM ({VIDEO_HISTORY}) JOIN ({MOST_OBSERVED_VIDEOS}) USING (id)
"""
