"""DuckDB SQL for the queries on categories."""

from ranktide.plans.channels_sql import daily_presence_sql
from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    PRESENCE_AGGREGATES,
    VIDEO_HISTORY,
    week_start_sql,
    region_lens,
)

CATEGORY_NAMES = "SELECT DISTINCT category_name FROM chart_observations WHERE category_name IS NOT NULL"

CATEGORY_DAILY_TRENDS = f"""
WITH totals AS (SELECT region_code, fetch_date, count(*) AS total FROM ({CLEAN_HISTORY}) GROUP BY ALL)
SELECT daily.*, coalesce(total, 0) AS total_region_observations, 100 * observations / total AS dominance_pct
FROM ({daily_presence_sql("category_name", "observation_change")}) daily
LEFT JOIN totals USING (region_code, fetch_date)
"""

CATEGORY_REGION_SHARE = f"""
WITH totalled AS (SELECT *, count(*) OVER (PARTITION BY region_code) AS total FROM ({CLEAN_HISTORY}))
SELECT category_name, region_code, {PRESENCE_AGGREGATES},
       total AS total_region_observations, 100 * count(*) / total AS dominance_pct,
       CAST(dense_rank() OVER (PARTITION BY region_code ORDER BY count(*) DESC) AS INT) AS popularity_rank
FROM totalled WHERE category_name IS NOT NULL GROUP BY category_name, region_code, total
"""

CATEGORY_TRENDS = f"""
SELECT category_name, region_code, {PRESENCE_AGGREGATES},
       avg(trending_rank) AS average_rank, median(trending_rank) AS median_rank,
       min(trending_rank) AS best_rank, avg(view_growth) AS average_view_growth,
       avg(view_velocity) AS average_view_velocity, avg(like_velocity) AS average_like_velocity,
       avg(comment_velocity) AS average_comment_velocity, avg(engagement_rate) AS average_engagement_rate,
       count(DISTINCT id) >= 20 AS sufficient_sample
FROM ({VIDEO_HISTORY}) WHERE category_name IS NOT NULL GROUP BY category_name, region_code
"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]*"

CATEGORISED_HISTORY = f"""
SELECT * FROM ({VIDEO_HISTORY})
WHERE fetch_date IS NOT NULL AND NOT regexp_full_match(lower(category_name), '{_WHITESPACE_PATTERN}(unknown)?{_WHITESPACE_PATTERN}')
"""

CONTENT_LEADERS = f"""
WITH kept AS ({CATEGORISED_HISTORY}), figures AS (
    SELECT region_lens, category_name, count(*) AS observations,
           count(*) / sum(count(*)) OVER (PARTITION BY region_lens) AS share,
           median(view_velocity) AS median_velocity, median(engagement_rate) AS median_engagement
    FROM {region_lens("kept")} GROUP BY region_lens, category_name
)
SELECT *, row_number() OVER by_share = 1 AS is_share_leader,
       median_velocity IS NOT NULL AND row_number() OVER by_velocity = 1 AS is_velocity_leader,
       median_velocity + median_engagement IS NOT NULL AND row_number() OVER plotted <= 8 AS is_labelled
FROM figures
WINDOW by_share AS (PARTITION BY region_lens ORDER BY observations DESC, category_name),
       by_velocity AS (PARTITION BY region_lens ORDER BY median_velocity DESC NULLS LAST, category_name),
       plotted AS (PARTITION BY region_lens, median_velocity + median_engagement IS NULL
                   ORDER BY observations DESC, category_name)
"""

CATEGORY_MIX = f"""
WITH kept AS ({CATEGORISED_HISTORY}), selected AS {region_lens("kept")}, largest AS (
    SELECT region_lens, category_name FROM selected GROUP BY region_lens, category_name
    QUALIFY row_number() OVER (PARTITION BY region_lens ORDER BY count(*) DESC, category_name) <= 6
), periods AS (
    SELECT *, 'Daily' AS grain, fetch_date AS period_start FROM selected
    UNION ALL SELECT *, 'Weekly', {week_start_sql("fetch_date")} FROM selected
), counts AS (
    SELECT region_lens, grain, period_start, category_name, count(*) AS observations,
           CAST(sum(count(*)) OVER (PARTITION BY region_lens, grain, period_start) AS BIGINT) AS period_total
    FROM periods GROUP BY region_lens, grain, period_start, category_name
)
SELECT *, 100 * observations / period_total AS share_pct
FROM counts SEMI JOIN largest USING (region_lens, category_name)
"""
