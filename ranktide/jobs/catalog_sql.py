"""DuckDB SQL that builds the video catalog from archived items instead of the raw history."""

from ranktide.jobs.ingest_sql import JSON_ITEMS, item_field_sql, json_scalar_sql
from ranktide.plans.catalog_sql import VIDEO_CATALOG
from ranktide.plans.inputs_sql import parse_timestamp_sql

ARCHIVED_VIDEO_CATALOG = f"""
WITH chart_observations AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY object_key, item_position) AS obs_id, object_key, item_position,
           coalesce({item_field_sql("id")}, '') AS id, {item_field_sql("fetch_date")} AS fetch_date,
           struct_pack(title := {item_field_sql("snippet.title")},
                       channel_title := {item_field_sql("snippet.channelTitle")},
                       channel_id := {item_field_sql("snippet.channelId")},
                       category_id := {item_field_sql("snippet.categoryId")},
                       description := {item_field_sql("snippet.description")},
                       published_at := {item_field_sql("snippet.publishedAt")},
                       tags := [{json_scalar_sql("tag")} FOR tag IN json_extract(item, '$.snippet.tags[*]')]) AS snippet,
           struct_pack(duration := {item_field_sql("contentDetails.duration")}) AS content_details,
           struct_pack(view_count := {item_field_sql("statistics.viewCount")},
                       like_count := {item_field_sql("statistics.likeCount")},
                       comment_count := {item_field_sql("statistics.commentCount")}) AS statistics
    FROM ({JSON_ITEMS})
), origins AS (
    SELECT id AS video_id, arg_min(object_key, obs_id) AS object_key, arg_min(item_position, obs_id) AS item_position
    FROM chart_observations WHERE {parse_timestamp_sql("snippet.published_at")} IS NOT NULL GROUP BY id
)
FROM origins JOIN ({VIDEO_CATALOG}) USING (video_id)
"""
