"""DuckDB SQL for the typed observations, plus fragments shared by the other SQL modules."""


def parse_count_sql(expr: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,15}}') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a string as a date, yielding null if invalid."""
    return _safe_cast_sql(expr, r"\d{4}-\d\d-\d\d", "DATE")


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return _safe_cast_sql(expr, pattern, "TIMESTAMPTZ")


def hours_between_sql(start: str, end: str) -> str:
    """Return SQL for the hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000)"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def window_start(timestamp_expr: str) -> str:
    """Return SQL that truncates a timestamp to the start of its six-hour collection window."""
    return f"to_timestamp(floor(epoch_us({timestamp_expr}) / 21600000000) * 21600)"


def week_start_sql(date_expr: str) -> str:
    """Return SQL that truncates a date to the start of its week (Monday)."""
    return f"CAST(date_trunc('week', {date_expr}) AS DATE)"


def lens_sql(table: str, alias: str, column: str, all_label: str) -> str:
    """Return SQL that emits each row under the rollup label ``all_label`` and its own non-null ``column`` value."""
    return f"""(
        SELECT *, '{all_label}' AS {alias} FROM {table}
        UNION ALL SELECT *, {column} FROM {table} WHERE {column} <> '{all_label}'
    )"""


def region_lens(table: str) -> str:
    """Return SQL that expands a table with the ``region_lens`` rollup column."""
    return lens_sql(table, "region_lens", "region_code", "All regions")


def category_lens(table: str, column: str = "category_name") -> str:
    """Return SQL that expands a table with the ``category_lens`` rollup column."""
    return lens_sql(table, "category_lens", column, "All categories")


def describe_sql(query: str, columns: tuple[str, ...], alias: str = "metric") -> str:
    """Return SQL for summary statistics (counts, mean, stddev, min, quartiles, max) of the given columns."""
    selects = [
        f"""SELECT '{column}' AS {alias}, count(x) AS value_count, count(*) - count(x) AS missing_count,
                   avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
                   median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
            FROM (SELECT CAST({column} AS DOUBLE) AS x FROM described)"""
        for column in columns
    ]
    return f"WITH described AS ({query}) {' UNION ALL '.join(selects)}"


def _safe_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({expr} AS {data_type}) END"


CLEAN_HISTORY = f"""
SELECT obs_id, id, region_code,
       {parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp,
       {parse_date_sql("fetch_date")} AS fetch_date,
       trending_rank, snippet.title AS video_title, snippet.channel_id AS channel_id,
       category_name, channel_name,
       {parse_count_sql("statistics.view_count")} AS view_count,
       {parse_count_sql("statistics.like_count")} AS like_count,
       {parse_count_sql("statistics.comment_count")} AS comment_count,
       {parse_count_sql("channel_subscriber_count")} AS channel_subscriber_count,
       {parse_count_sql("channel_view_count")} AS channel_view_count,
       {parse_count_sql("channel_video_count")} AS channel_video_count,
       schema_version
FROM chart_observations
"""

VIDEO_HISTORY = f"""
WITH rated AS (
    SELECT *, CASE WHEN view_count > 0 THEN (like_count + comment_count) / view_count END AS engagement_rate
    FROM ({CLEAN_HISTORY})
), stepped AS (
    SELECT obs_id,
           lag(trending_rank) OVER pair AS previous_rank,
           CAST(lag(trending_rank) OVER pair AS BIGINT) - trending_rank AS rank_movement,
           row_number() OVER pair AS trending_observations,
           {hours_between_sql("min(fetch_timestamp) OVER pair", "fetch_timestamp")} AS hours_trending,
           {hours_between_sql("lag(fetch_timestamp) OVER pair", "fetch_timestamp")} AS elapsed_hours,
           view_count - lag(view_count) OVER pair AS view_growth,
           like_count - lag(like_count) OVER pair AS like_growth,
           comment_count - lag(comment_count) OVER pair AS comment_growth,
           engagement_rate - lag(engagement_rate) OVER pair AS engagement_rate_movement
    FROM rated WHERE fetch_timestamp IS NOT NULL
    WINDOW pair AS (PARTITION BY id, region_code ORDER BY fetch_timestamp, obs_id)
)
SELECT *, hours_trending / 24 AS days_trending,
       view_growth / nullif(elapsed_hours, 0) AS view_velocity,
       like_growth / nullif(elapsed_hours, 0) AS like_velocity,
       comment_growth / nullif(elapsed_hours, 0) AS comment_velocity
FROM rated LEFT JOIN stepped USING (obs_id)
"""

PRESENCE_AGGREGATES = """count(*) AS observations, count(DISTINCT id) AS unique_videos,
              count(DISTINCT fetch_date) AS active_days"""
GROWTH_AGGREGATES = "avg(view_velocity) AS average_view_velocity, avg(engagement_rate) AS average_engagement_rate"


def replace_history_source(query: str, history_sql: str, load_order: str) -> str:
    """Rewrite a ``CLEAN_HISTORY`` query to read typed rows from ``history_sql``, assigning obs_id by ``load_order``."""
    return f"""
    WITH other_history AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY {load_order}) AS obs_id, COLUMNS(lambda name: name != 'obs_id')
        FROM ({history_sql})
    )
    FROM ({query.replace(CLEAN_HISTORY, "FROM other_history")})
    """
