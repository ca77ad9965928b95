"""DuckDB SQL for the collector's outputs."""

from ranktide.plans.collection_sql import FETCH_OUTCOMES
from ranktide.plans.inputs_sql import parse_count_sql, utc_date_sql

RUN_AUDIT_RECORDS = f"""
WITH reached AS (
    SELECT *, outcome NOT IN ('http_error', 'empty') AS delivered
    FROM ({FETCH_OUTCOMES}) WHERE outcome <> 'not_reached'
)
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       if(max(fault) IS NULL, 'SUCCESS', 'FAILED') AS status,
       CAST(sum(if(delivered, records, 0)) AS BIGINT) AS records_fetched,
       CAST(sum(if(outcome = 'written', records, 0)) AS BIGINT) AS records_written,
       CAST(if(max(fault) = 'http_error', last(retry_count ORDER BY fetched_at, fetch_id),
               sum(if(delivered, retry_count, 0))) AS BIGINT) AS retry_count,
       CASE max(fault) = 'http_error' WHEN true THEN 'HttpError' WHEN false THEN 'ValueError' END AS error_type,
       max('Fetch ' || fetch_id || ' of market ' || region_code || ' was rejected: ' || fault) AS error_message
FROM reached GROUP BY run_id
"""

COLLECTED_ITEMS = f"""
WITH listed AS (
    SELECT fetch_id, region_code, fetched_at, unnest(videos) AS video,
           CAST(generate_subscripts(videos, 1) AS INT) AS trending_rank
    FROM ({FETCH_OUTCOMES}) WHERE outcome = 'written'
)
SELECT '1.0' AS schema_version, video.id AS id, region_code, fetched_at AS fetch_timestamp,
       {utc_date_sql("fetched_at")} AS fetch_date, trending_rank, video.snippet.title AS video_title,
       video.snippet.channel_id AS channel_id, coalesce(category.title, 'Unknown') AS category_name,
       channel.title AS channel_name,
       {parse_count_sql("channel.subscriber_count")} AS channel_subscriber_count,
       {parse_count_sql("channel.view_count")} AS channel_view_count,
       {parse_count_sql("channel.video_count")} AS channel_video_count,
       {parse_count_sql("video.statistics.view_count")} AS view_count,
       {parse_count_sql("video.statistics.like_count")} AS like_count,
       {parse_count_sql("video.statistics.comment_count")} AS comment_count
FROM listed
LEFT JOIN video_categories category ON category.category_id = video.snippet.category_id
LEFT JOIN (SELECT DISTINCT * FROM channel_lookups) channel
    ON channel.fetch_id = listed.fetch_id AND channel.channel_id = video.snippet.channel_id
"""
