"""DuckDB SQL for the ingestion jobs. Where a job updates a table incrementally, the SQL does a full rebuild."""

from ranktide.jobs.collect_sql import COLLECTED_ITEMS
from ranktide.plans.collection_sql import SNAPSHOT_BODIES
from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    parse_count_sql,
    parse_date_sql,
    hours_between_sql,
    parse_timestamp_sql,
    utc_date_sql,
)


def item_field_sql(path: str) -> str:
    """Return SQL that extracts the ``item`` field at ``path`` as a string, or null for an object or array."""
    return json_scalar_sql(f"json_extract(item, '$.{path}')")


def json_scalar_sql(value: str) -> str:
    """Return SQL that extracts a JSON scalar as a string, or null for an object or array."""
    return f"if(json_type({value}) IN ('OBJECT', 'ARRAY'), NULL, json_extract_string({value}, '$'))"


JSON_ITEMS = f"""
WITH documents AS (
    SELECT object_key, if(json_valid(body), body, 'null') AS document FROM ({SNAPSHOT_BODIES})
), lists AS (
    SELECT object_key, json_extract_string(document, '$.metadata.schema_version') AS version,
           json_extract(document, '$[*]') || json_extract(document, '$.items[*]') AS items
    FROM documents
)
SELECT object_key, version, unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INT) AS item_position
FROM lists
"""

TYPED_ITEMS = f"""
SELECT object_key, item_position, coalesce(version, 'legacy') AS schema_version,
       {item_field_sql("id")} AS id, {item_field_sql("region_code")} AS region_code,
       {parse_timestamp_sql(item_field_sql("fetch_timestamp"))} AS fetch_timestamp,
       {parse_date_sql(item_field_sql("fetch_date"))} AS fetch_date,
       TRY_CAST({parse_count_sql(item_field_sql("trending_rank"))} AS INT) AS trending_rank,
       {item_field_sql("snippet.title")} AS video_title, {item_field_sql("snippet.channelId")} AS channel_id,
       {item_field_sql("category_name")} AS category_name, {item_field_sql("channel_name")} AS channel_name,
       {parse_count_sql(item_field_sql("channel_subscriber_count"))} AS channel_subscriber_count,
       {parse_count_sql(item_field_sql("statistics.viewCount"))} AS view_count,
       {parse_count_sql(item_field_sql("statistics.likeCount"))} AS like_count,
       {parse_count_sql(item_field_sql("statistics.commentCount"))} AS comment_count,
       {parse_count_sql(item_field_sql("channel_view_count"))} AS channel_view_count,
       {parse_count_sql(item_field_sql("channel_video_count"))} AS channel_video_count
FROM ({JSON_ITEMS})
"""

ARCHIVED_ITEMS = (
    f"SELECT * EXCLUDE (channel_view_count, channel_video_count) FROM ({TYPED_ITEMS})"
)

MERGED_HISTORY = f"""
WITH history AS ({CLEAN_HISTORY})
SELECT *, 'history' AS source FROM history
UNION ALL BY NAME
SELECT *, 'archive' AS source FROM ({TYPED_ITEMS}) ANTI JOIN history USING (id, region_code, fetch_timestamp)
WHERE id IS NOT NULL AND region_code IS NOT NULL AND fetch_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, region_code, fetch_timestamp ORDER BY object_key, item_position) = 1
"""

MERGED_HISTORY_BY_DAY = f"""
SELECT region_code, {utc_date_sql("fetch_timestamp")} AS day,
       count(*) FILTER (source = 'history') AS existing_rows, count(*) FILTER (source = 'archive') AS inserted_rows,
       count(DISTINCT id) AS unique_videos, count(DISTINCT fetch_timestamp) AS snapshots,
       CAST(coalesce(sum(trending_rank), 0) AS BIGINT) AS rank_sum
FROM ({MERGED_HISTORY}) WHERE fetch_timestamp IS NOT NULL GROUP BY ALL
"""

COMBINED_HISTORY = f"""
WITH merged AS ({MERGED_HISTORY})
SELECT * FROM merged
UNION ALL BY NAME
SELECT *, 'collected' AS source FROM ({COLLECTED_ITEMS}) ANTI JOIN merged USING (id, region_code, fetch_timestamp)
"""

COMBINED_LATEST_STATE = f"""
WITH combined AS (FROM ({COMBINED_HISTORY}) WHERE fetch_timestamp IS NOT NULL)
SELECT id, region_code, source, fetch_timestamp, video_title, category_name, trending_rank, view_count,
       row_number() OVER pair AS trending_observations,
       CAST(lag(trending_rank) OVER pair AS BIGINT) - trending_rank AS rank_movement,
       (view_count - lag(view_count) OVER pair)
           / nullif({hours_between_sql("lag(fetch_timestamp) OVER pair", "fetch_timestamp")}, 0) AS view_velocity
FROM combined WINDOW pair AS (PARTITION BY id, region_code ORDER BY fetch_timestamp, obs_id)
QUALIFY lead(id) OVER pair IS NULL
"""
