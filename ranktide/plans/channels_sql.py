"""DuckDB SQL for the queries on channels."""

from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    GROWTH_AGGREGATES,
    PRESENCE_AGGREGATES,
    VIDEO_HISTORY,
    describe_sql,
    region_lens,
)

_ROW_ORDER = "ORDER BY id, region_code, fetch_timestamp NULLS LAST, obs_id"
_LAST_SUBSCRIBERS = f"""last(channel_subscriber_count {_ROW_ORDER})
                        FILTER (channel_subscriber_count IS NOT NULL) AS subscriber_count"""
_RANK_AGGREGATES = "avg(trending_rank) AS average_rank, min(trending_rank) AS best_rank"


def daily_presence_sql(dimension: str, change_alias: str) -> str:
    """Build SQL for gap-filled daily row and video counts, and the row count change, per channel or category."""
    return f"""
        WITH used AS (SELECT * FROM ({CLEAN_HISTORY}) WHERE {dimension} IS NOT NULL AND fetch_date IS NOT NULL),
        spans AS (
            SELECT {dimension}, region_code, min(fetch_date) AS low, max(fetch_date) AS high
            FROM used GROUP BY ALL
        ), calendar AS (
            SELECT {dimension}, region_code, low + CAST(unnest(range(high - low + 1)) AS INT) AS fetch_date
            FROM spans
        )
        SELECT {dimension}, region_code, fetch_date,
               count(id) AS observations, count(DISTINCT id) AS unique_videos,
               count(id) - lag(count(id)) OVER days AS {change_alias}
        FROM calendar LEFT JOIN used USING ({dimension}, region_code, fetch_date)
        GROUP BY {dimension}, region_code, fetch_date
        WINDOW days AS (PARTITION BY {dimension}, region_code ORDER BY fetch_date)"""


CHANNEL_TRENDS = f"""
WITH totalled AS (SELECT *, count(*) OVER (PARTITION BY region_code) AS total FROM ({VIDEO_HISTORY}))
SELECT channel_name, region_code, {PRESENCE_AGGREGATES}, {_RANK_AGGREGATES}, {GROWTH_AGGREGATES}, 100 * count(*) / total AS dominance_pct,
       CAST(dense_rank() OVER (PARTITION BY region_code ORDER BY count(*) DESC) AS INT) AS dominance_rank
FROM totalled WHERE channel_name IS NOT NULL GROUP BY channel_name, region_code, total
"""

CHANNEL_DAILY_MOMENTUM = f"""
SELECT *, CASE sign(channel_momentum) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'stable' END
              AS momentum_trend
FROM ({daily_presence_sql("channel_name", "channel_momentum")})
"""

CHANNEL_DAILY_DOMINANCE = f"""
WITH totalled AS (
    SELECT *, count(*) OVER (PARTITION BY region_code, fetch_date) AS total
    FROM ({CLEAN_HISTORY}) WHERE fetch_date IS NOT NULL
)
SELECT channel_name, region_code, fetch_date, count(*) AS channel_observations,
       total AS total_region_observations, 100 * count(*) / total AS dominance_pct,
       row_number() OVER market <= 10 AS in_region_top_ten
FROM totalled WHERE channel_name IS NOT NULL GROUP BY channel_name, region_code, fetch_date, total
WINDOW market AS (PARTITION BY region_code ORDER BY count(*) / total DESC, fetch_date, channel_name)
"""

CHANNEL_SIZE_CLASS = f"""
WITH channels AS (
    SELECT channel_name, first(channel_subscriber_count {_ROW_ORDER}) AS subscriber_count
    FROM ({CLEAN_HISTORY}) WHERE channel_name IS NOT NULL AND channel_subscriber_count IS NOT NULL
    GROUP BY channel_name
), placed AS (
    SELECT *, quantile_cont(subscriber_count, 0.25) OVER () AS q1,
           quantile_cont(subscriber_count, 0.5) OVER () AS q2,
           quantile_cont(subscriber_count, 0.75) OVER () AS q3
    FROM channels
)
SELECT *, CASE WHEN subscriber_count > q3 THEN 'very_large' WHEN subscriber_count > q2 THEN 'large'
               WHEN subscriber_count > q1 THEN 'medium' ELSE 'small' END AS channel_size
FROM placed
"""

CHANNEL_SIZE_PROFILE = f"""
WITH classes AS ({CHANNEL_SIZE_CLASS})
SELECT *, (SELECT count(*) FROM classes WHERE channel_size = 'small') AS small_channels,
       (SELECT count(*) FROM classes WHERE channel_size = 'medium') AS medium_channels,
       (SELECT count(*) FROM classes WHERE channel_size = 'large') AS large_channels,
       (SELECT count(*) FROM classes WHERE channel_size = 'very_large') AS very_large_channels
FROM ({describe_sql("SELECT * FROM classes", ("subscriber_count",))})
"""

CHANNEL_SIZE_PERFORMANCE = f"""
SELECT channel_size, count(DISTINCT channel_name) AS unique_channels, count(DISTINCT id) AS unique_videos,
       count(*) AS observations, avg(trending_rank) AS average_rank, median(trending_rank) AS median_rank
FROM ({CLEAN_HISTORY}) JOIN ({CHANNEL_SIZE_CLASS}) USING (channel_name) GROUP BY channel_size
"""

CHANNEL_PERFORMANCE = f"""
SELECT channel_name, {_LAST_SUBSCRIBERS}, count(DISTINCT id) AS unique_videos, count(*) AS observations,
       {_RANK_AGGREGATES}
FROM ({CLEAN_HISTORY})
WHERE channel_name IS NOT NULL AND channel_subscriber_count IS NOT NULL AND trending_rank IS NOT NULL
GROUP BY channel_name
"""

_METRICS = (
    "['subscriber_count', 'unique_videos', 'observations', 'average_rank', 'best_rank']"
)

SUBSCRIBER_RANK_CORRELATION = f"""
WITH stacked AS (
    SELECT channel_name, unnest({_METRICS}) AS metric,
           unnest([subscriber_count, unique_videos, observations, average_rank, best_rank]) AS x
    FROM ({CHANNEL_PERFORMANCE})
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY x) AS place FROM stacked
), ranked AS (
    SELECT channel_name, metric, avg(place) OVER (PARTITION BY metric, x) AS place FROM numbered
), measured AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b,
           nullif(corr(a.place, b.place), 'NaN') AS spearman, count(*) AS channels
    FROM ranked a JOIN ranked b USING (channel_name) GROUP BY ALL
), cells AS (
    SELECT metric_a, unnest({_METRICS}) AS metric_b FROM (SELECT unnest({_METRICS}) AS metric_a)
)
SELECT metric_a, metric_b, spearman, coalesce(channels, 0) AS channels
FROM cells LEFT JOIN measured USING (metric_a, metric_b)
"""

COMPARE_CHANNELS = f"""
SELECT channel_name, {_LAST_SUBSCRIBERS}, {PRESENCE_AGGREGATES}, {_RANK_AGGREGATES}, {GROWTH_AGGREGATES}
FROM ({VIDEO_HISTORY}) WHERE channel_name IS NOT NULL
GROUP BY channel_name ORDER BY observations DESC, channel_name LIMIT 2
"""

CHANNEL_CONCENTRATION = f"""
WITH used AS (SELECT * FROM ({CLEAN_HISTORY}) WHERE fetch_date IS NOT NULL AND category_name IS NOT NULL),
keyed AS (SELECT *, count(channel_id) OVER (PARTITION BY region_lens) > 0 AS by_id FROM {region_lens("used")}),
sizes AS (
    SELECT region_lens, by_id, if(by_id, channel_id, channel_name) AS channel,
           count(if(by_id, channel_id, channel_name)) AS n
    FROM keyed GROUP BY ALL
)
SELECT region_lens, if(by_id, 'channel_id', 'channel_name') AS channel_key, count(channel) AS unique_channels,
       CAST(sum(n) AS BIGINT) AS observations, max(n) / greatest(sum(n), 1) AS top1_share,
       list_sum(list(n ORDER BY n DESC)[1:10]) / greatest(sum(n), 1) AS top10_share
FROM sizes GROUP BY region_lens, by_id
"""
