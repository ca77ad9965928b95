"""DuckDB SQL for the queries on the catalog."""

from ranktide.plans.inputs_sql import (
    category_lens,
    parse_count_sql,
    parse_date_sql,
    describe_sql,
    parse_timestamp_sql,
    week_start_sql,
    utc_date_sql,
)


def _divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division with half-even (banker's) rounding."""
    abs_dividend = f"abs(CAST({dividend} AS HUGEINT))"
    quotient = f"({abs_dividend} // {divisor})"
    twice_remainder = f"2 * ({abs_dividend} % {divisor})"
    return f"sign({dividend}) * ({quotient} + CAST({twice_remainder} + {quotient} % 2 > {divisor} AS INT))"


VIDEO_CATALOG = f"""
WITH first_rows AS (
    SELECT id AS video_id, coalesce(snippet.title, '') AS title,
           coalesce(snippet.channel_title, '') AS channel_title, coalesce(snippet.channel_id, '') AS channel_id,
           coalesce(snippet.category_id, '') AS category_id, coalesce(content_details.duration, '') AS duration,
           coalesce(left(snippet.description, 300), '') AS description,
           coalesce(array_to_string(snippet.tags, '|'), '') AS tags,
           coalesce({parse_count_sql("statistics.view_count")}, 0) AS view_count,
           coalesce({parse_count_sql("statistics.like_count")}, 0) AS like_count,
           coalesce({parse_count_sql("statistics.comment_count")}, 0) AS comment_count,
           coalesce(listed.title, 'Other') AS category,
           {parse_timestamp_sql("snippet.published_at")} AS published_at, {parse_date_sql("fetch_date")} AS fetch_date
    FROM chart_observations LEFT JOIN video_categories listed ON listed.category_id = snippet.category_id
    WHERE published_at IS NOT NULL QUALIFY obs_id = min(obs_id) OVER (PARTITION BY id)
)
SELECT *, CAST(fetch_date - {utc_date_sql("published_at")} AS INT) AS days_since_publish,
       {_divide_half_even_sql("CAST(like_count + comment_count AS HUGEINT) * 100000", "view_count")} / 1000
           AS engagement_pct
FROM first_rows WHERE view_count > 0
"""

CATALOG_PROFILE = describe_sql(
    VIDEO_CATALOG, ("view_count", "like_count", "comment_count", "engagement_pct")
)

TOP_CHANNELS = f"""
WITH videos AS (SELECT *, count(*) OVER (PARTITION BY channel_title, category) AS peers FROM ({VIDEO_CATALOG}))
SELECT channel_title, CAST(row_number() OVER (ORDER BY sum(view_count) DESC, channel_title) AS INT) AS position,
       count(*) AS video_count, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes, median(view_count) AS median_views,
       avg(engagement_pct) AS average_engagement_pct, avg(comment_count) AS average_comments,
       first(category ORDER BY peers DESC, category) AS main_category,
       CAST({_divide_half_even_sql("sum(view_count)", "count(*)")} AS BIGINT) AS views_per_video,
       CAST({_divide_half_even_sql("sum(like_count)", "count(*)")} AS BIGINT) AS likes_per_video
FROM videos GROUP BY channel_title QUALIFY position <= 8
"""

TOP_CHANNEL_MONTHLY = f"""
SELECT channel_title, CAST(date_trunc('month', {utc_date_sql("published_at")}) AS DATE) AS month_start,
       count(*) AS video_count, median(view_count) AS median_views
FROM ({VIDEO_CATALOG}) SEMI JOIN ({TOP_CHANNELS}) USING (channel_title) GROUP BY ALL
"""

ENGAGEMENT_LEADERS = f"""
SELECT channel_title, CAST(row_number() OVER keenest AS INT) AS position, count(*) AS video_count,
       avg(engagement_pct) AS average_engagement_pct
FROM ({VIDEO_CATALOG}) GROUP BY channel_title HAVING video_count >= 5
WINDOW keenest AS (ORDER BY round(avg(engagement_pct), 10) DESC, channel_title) QUALIFY position <= 3
"""

CATEGORY_ENGAGEMENT_SPREAD = f"""
SELECT category, count(*) AS video_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INT) AS position,
       min(engagement_pct) AS min_value, quantile_cont(engagement_pct, 0.25) AS p25,
       median(engagement_pct) AS p50, quantile_cont(engagement_pct, 0.75) AS p75,
       max(engagement_pct) AS max_value
FROM ({VIDEO_CATALOG}) GROUP BY category
"""

LOG_VIEWS_HISTOGRAM = f"""
WITH logs AS (SELECT ln(1 + view_count) AS x FROM ({VIDEO_CATALOG})), extent AS (
    SELECT min(x) = max(x) AS flat, min(x) - if(flat, 0.5, 0) AS low, max(x) + if(flat, 0.5, 0) AS high
    FROM logs HAVING count(*) > 0
), bins AS (
    SELECT bin, flat, low + (high - low) / 40 * (bin - 1) AS lower_edge,
           low + (high - low) / 40 * bin AS upper_edge
    FROM (SELECT *, CAST(unnest(range(1, 41)) AS INT) AS bin FROM extent)
)
SELECT bin, lower_edge, upper_edge, count(x) AS video_count
FROM bins LEFT JOIN logs ON if(flat, bin = 21, x >= lower_edge AND (x < upper_edge OR bin = 40)) GROUP BY ALL
"""

WEEKLY_MEDIANS = f"""
WITH videos AS ({VIDEO_CATALOG})
SELECT category_lens, {week_start_sql(utc_date_sql("published_at"))} AS week_start, count(*) AS video_count,
       median(view_count) AS median_views, median(like_count) AS median_likes
FROM {category_lens("videos", "category")} GROUP BY ALL HAVING video_count >= 3
"""
