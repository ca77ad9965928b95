"""Input table schemas. Timestamps and counts from the chart service arrive as strings and are cast downstream."""

VIDEO_SCHEMA = """
    kind string, etag string, id string,
    snippet struct<published_at string, channel_id string, title string, description string,
                   channel_title string, tags array<string>, category_id string>,
    content_details struct<duration string>,
    statistics struct<view_count string, like_count string, comment_count string>
"""

CHART_OBSERVATIONS_SCHEMA = f"""
    obs_id bigint, {VIDEO_SCHEMA},
    fetch_timestamp string, fetch_date string, region_code string, trending_rank int,
    category_name string, channel_name string,
    channel_subscriber_count string, channel_view_count string, channel_video_count string,
    schema_version string
"""

SNAPSHOT_FILES_SCHEMA = "object_key string, stored_at timestamp, body string"

CHART_FETCHES_SCHEMA = f"""
    fetch_id bigint, run_id string, region_code string, fetched_at timestamp,
    http_status int, retry_count int, videos array<struct<{VIDEO_SCHEMA}>>
"""

CHANNEL_LOOKUPS_SCHEMA = """
    fetch_id bigint, channel_id string, title string,
    subscriber_count string, view_count string, video_count string
"""

VIDEO_CATEGORIES_SCHEMA = "category_id string, title string"

RUN_AUDITS_SCHEMA = """
    run_id string, started_at timestamp, ended_at timestamp, status string,
    records_fetched bigint, records_written bigint, retry_count bigint,
    error_type string, error_message string
"""

INPUT_TABLE_SCHEMAS = {
    "chart_observations": CHART_OBSERVATIONS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "chart_fetches": CHART_FETCHES_SCHEMA,
    "channel_lookups": CHANNEL_LOOKUPS_SCHEMA,
    "video_categories": VIDEO_CATEGORIES_SCHEMA,
    "run_audits": RUN_AUDITS_SCHEMA,
}
