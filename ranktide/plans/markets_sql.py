"""DuckDB SQL for the market and reach queries."""

from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    GROWTH_AGGREGATES,
    VIDEO_HISTORY,
    category_lens,
    hours_between_sql,
    window_start,
)

_RANK_AGGREGATES = (
    "avg(trending_rank) AS average_rank, median(trending_rank) AS median_rank"
)
_LAST_TITLE = """last(video_title ORDER BY region_code, fetch_timestamp NULLS LAST, obs_id)
                 FILTER (video_title IS NOT NULL) AS video_title"""
_REACH_TYPE = (
    "if(regions_trending >= 2, 'cross_region', 'region_specific') AS reach_type"
)

_TRAILING_HISTORY = f"""
WITH history AS ({VIDEO_HISTORY}), periods(time_window, length) AS (
    VALUES ('Full history', 9999999), ('Last 4 weeks', 28), ('Last 2 weeks', 14), ('Latest week', 7)
)
SELECT * FROM (SELECT *, max(fetch_date) OVER () - fetch_date AS age FROM history) JOIN periods ON age < length
"""

_CATEGORY_MIX_CTES = f"""
used AS (SELECT * FROM ({_TRAILING_HISTORY}) WHERE category_name IS NOT NULL),
markets AS (SELECT time_window, region_code, count(*) AS region_total FROM used GROUP BY ALL),
categories AS (
    SELECT time_window, category_name, count(*) AS category_total,
           sum(count(*)) OVER (PARTITION BY time_window) AS grand_total,
           row_number() OVER (PARTITION BY time_window ORDER BY count(*) DESC, category_name) AS size_rank
    FROM used GROUP BY time_window, category_name
),
counts AS (SELECT time_window, region_code, category_name, count(*) AS n FROM used GROUP BY ALL),
cells AS (
    SELECT *, coalesce(n, 0) AS observations
    FROM markets JOIN categories USING (time_window)
    LEFT JOIN counts USING (time_window, region_code, category_name)
)
"""

REGIONAL_TRENDS = f"""
SELECT region_code, count(*) AS observations, count(DISTINCT id) AS unique_videos,
       count(DISTINCT channel_name) AS unique_channels, count(DISTINCT fetch_date) AS active_days,
       {_RANK_AGGREGATES}, {GROWTH_AGGREGATES}
FROM ({VIDEO_HISTORY}) GROUP BY region_code
"""

MARKET_DISTINCTIVENESS = f"""
WITH {_CATEGORY_MIX_CTES}, distances AS (
    SELECT time_window, region_code, region_total AS observations,
           sum(abs(cells.observations * grand_total - category_total * region_total))
               / (2 * region_total * grand_total) AS distance
    FROM cells GROUP BY time_window, region_code, region_total, grand_total
)
SELECT *, row_number() OVER farthest = 1 AS is_most_distinct
FROM distances WINDOW farthest AS (PARTITION BY time_window ORDER BY distance DESC, region_code)
"""

MARKET_COMPOSITION = f"""
WITH {_CATEGORY_MIX_CTES}
SELECT time_window, category_name, region_code, observations, region_total,
       100 * observations / region_total AS share_pct
FROM cells WHERE size_rank <= 8
"""

MARKET_COMPOSITION_GRID = f"""
SELECT time_window, category_name,
       sum(if(region_code = 'US', share_pct, 0)) AS "US", sum(if(region_code = 'CA', share_pct, 0)) AS "CA",
       sum(if(region_code = 'GB', share_pct, 0)) AS "GB", sum(if(region_code = 'IN', share_pct, 0)) AS "IN"
FROM ({MARKET_COMPOSITION}) GROUP BY time_window, category_name
"""

CROSS_REGION_RANK = f"""
SELECT id, region_code, count(*) OVER (PARTITION BY id) AS regions_trending, count(*) AS observations,
       avg(trending_rank) AS average_rank, min(trending_rank) AS best_rank, {_LAST_TITLE}
FROM ({CLEAN_HISTORY}) GROUP BY id, region_code QUALIFY regions_trending >= 2
"""

VIDEO_REACH = f"""
WITH videos AS (
    SELECT id, list_sort(list(DISTINCT region_code)) AS region_list,
           count(DISTINCT region_code) AS regions_trending, count(*) AS observations,
           min(fetch_timestamp) AS first_seen, max(fetch_timestamp) AS last_seen, {_LAST_TITLE}
    FROM ({CLEAN_HISTORY}) GROUP BY id
)
SELECT id, region_list, regions_trending,
       regions_trending = (SELECT count(DISTINCT region_code) FROM chart_observations) AS in_all_regions,
       {_REACH_TYPE}, observations, first_seen, last_seen, video_title,
       CAST(if(regions_trending = 1, row_number() OVER home, NULL) AS INT) AS local_position
FROM videos WINDOW home AS (PARTITION BY region_list ORDER BY observations DESC, id)
"""

TOP_LOCAL_VIDEOS = f"""
SELECT region_list[1] AS region_code, local_position, id, video_title, observations
FROM ({VIDEO_REACH}) WHERE local_position <= 5
"""

REACH_PERFORMANCE = f"""
WITH reach AS (SELECT id, count(DISTINCT region_code) AS regions_trending FROM ({CLEAN_HISTORY}) GROUP BY id)
SELECT {_REACH_TYPE}, count(DISTINCT id) AS unique_videos, count(*) AS observations,
       avg(regions_trending) AS average_regions_trending, {_RANK_AGGREGATES}, {GROWTH_AGGREGATES}
FROM ({VIDEO_HISTORY}) JOIN reach USING (id) GROUP BY reach_type
"""

REACH_BY_WINDOW = f"""
WITH windowed AS ({_TRAILING_HISTORY}), selected AS {category_lens("windowed")}, reach AS (
    SELECT time_window, category_lens, id, count(DISTINCT region_code) AS markets FROM selected GROUP BY ALL
)
SELECT time_window, category_lens, count(DISTINCT id) AS videos,
       [count(DISTINCT id) FILTER (markets = 1), count(DISTINCT id) FILTER (markets = 2),
        count(DISTINCT id) FILTER (markets = 3), count(DISTINCT id) FILTER (markets = 4)] AS videos_by_reach,
       count(DISTINCT id) FILTER (markets >= 2) / videos AS cross_region_share,
       count(DISTINCT id) FILTER (markets >= 4) / videos AS four_region_share,
       median(view_velocity) FILTER (markets = 1) AS local_velocity,
       median(view_velocity) FILTER (markets > 1) AS cross_velocity,
       if(local_velocity > 0, cross_velocity / local_velocity, NULL) AS velocity_lift
FROM selected JOIN reach USING (time_window, category_lens, id) GROUP BY time_window, category_lens
"""

MARKET_SPREAD = f"""
WITH entries AS (
    SELECT id, region_code, min({window_start("fetch_timestamp")}) AS entry,
           min(entry) OVER (PARTITION BY region_code) AS opening, count(*) OVER (PARTITION BY region_code) AS videos
    FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NOT NULL GROUP BY id, region_code
), shared AS (
    SELECT a.region_code AS from_region, b.region_code AS to_region, a.videos, {hours_between_sql("a.entry", "b.entry")} AS gap,
           a.entry > a.opening AND a.entry > b.opening AND b.entry > a.opening AND b.entry > b.opening AS comparable
    FROM entries a JOIN entries b ON a.id = b.id AND a.region_code != b.region_code
)
SELECT from_region, to_region, count(*) AS shared_videos, count(*) / max(videos) AS overlap_share,
       count(*) FILTER (comparable) AS comparable_videos, count(*) FILTER (comparable AND gap > 0) AS led_videos,
       count(*) FILTER (comparable AND gap = 0) AS simultaneous_videos,
       median(gap) FILTER (comparable AND gap > 0) AS median_lead_hours
FROM shared GROUP BY from_region, to_region
"""
