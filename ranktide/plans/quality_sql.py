"""DuckDB SQL for data quality queries on the chart history."""

from ranktide.operators.quality import CHECKED_FIELDS
from ranktide.plans.inputs_sql import (
    CLEAN_HISTORY,
    parse_date_sql,
    hours_between_sql,
    lens_sql,
)

_EXPECTED_MARKETS = "['CA', 'GB', 'IN', 'US']"
_NON_NULL_CHANNEL_FIELD_COUNT = """(
    CAST(channel_name IS NOT NULL AS INT)
    + list_count([channel_subscriber_count, channel_view_count, channel_video_count])
)"""
_STORED_ENRICHMENT_PCT = f"100 * avg(CAST({_NON_NULL_CHANNEL_FIELD_COUNT} = 4 AS INT))"

UNTIMED_OBSERVATIONS = f"SELECT * FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NULL"

SNAPSHOT_COMPLETENESS = f"""
SELECT region_code, fetch_timestamp, count(*) AS records_received, count(*) - 100 AS record_difference,
       CAST(count(*) AS DOUBLE) AS completion_pct,
       if(count(*) < 100, 'below_expected', 'complete') AS record_status
FROM ({CLEAN_HISTORY}) WHERE fetch_timestamp IS NOT NULL GROUP BY region_code, fetch_timestamp
"""

SHORTEST_SNAPSHOTS = f"{SNAPSHOT_COMPLETENESS} ORDER BY records_received, region_code, fetch_timestamp LIMIT 15"

_INTERVALS = f"""
SELECT *, {hours_between_sql("previous_time", "fetch_timestamp")} AS gap_hours,
       if(gap_hours > 9, greatest(CAST(round_even(gap_hours / 6, 0) AS BIGINT) - 1, 1), 0) AS lost
FROM (
    SELECT *, lag(fetch_timestamp) OVER (PARTITION BY region_code ORDER BY fetch_timestamp) AS previous_time
    FROM ({SNAPSHOT_COMPLETENESS})
)
"""

COLLECTION_GAPS = f"""
SELECT region_code, previous_time AS gap_start, fetch_timestamp AS gap_end, gap_hours,
       lost AS estimated_missing_windows
FROM ({_INTERVALS}) WHERE gap_hours > 9
"""

LONGEST_SNAPSHOT_INTERVALS = f"""
SELECT region_code, fetch_timestamp, records_received, previous_time, gap_hours
FROM ({_INTERVALS}) WHERE gap_hours IS NOT NULL ORDER BY gap_hours DESC, region_code, fetch_timestamp LIMIT 20
"""

REGION_COLLECTION_SUMMARY = f"""
SELECT region_code, count(*) AS snapshots, count(*) FILTER (records_received < 100) AS below_expected,
       min(records_received) AS min_records, max(records_received) AS max_records,
       avg(records_received) AS average_records, median(records_received) AS median_records,
       avg(gap_hours) AS average_gap_hours, median(gap_hours) AS median_gap_hours,
       max(gap_hours) AS max_gap_hours, count(*) FILTER (gap_hours > 9) AS large_gaps,
       CAST(sum(lost) AS BIGINT) AS estimated_missing_windows
FROM ({_INTERVALS}) GROUP BY region_code
"""

MISSING_FIELDS = f"""
WITH checked AS (
    SELECT CAST(fetch_date AS VARCHAR) AS day, unnest({list(CHECKED_FIELDS)}) AS field,
           unnest([{", ".join(f"{field} IS NULL" for field in CHECKED_FIELDS)}]) AS missing
    FROM ({CLEAN_HISTORY})
)
SELECT scope, field, count(*) AS total_rows, count(*) FILTER (missing) AS missing_count,
       100 * missing_count / total_rows AS missing_pct
FROM {lens_sql("checked", "scope", "day", "all")} GROUP BY scope, field
"""

DUPLICATE_OBSERVATIONS = f"""
WITH members AS (
    SELECT obs_id, id, region_code, fetch_timestamp, trending_rank,
           count(*) OVER same AS copies, obs_id > min(obs_id) OVER same AS is_extra
    FROM ({CLEAN_HISTORY}) WINDOW same AS (PARTITION BY id, region_code, fetch_timestamp) QUALIFY copies > 1
)
SELECT *, 100 * count(*) OVER () / (SELECT count(*) FROM chart_observations) AS duplicate_pct FROM members
"""

DAILY_REGION_PRESENCE = f"""
WITH days AS (
    SELECT fetch_date, list(DISTINCT region_code) AS present
    FROM ({CLEAN_HISTORY}) WHERE fetch_date IS NOT NULL GROUP BY fetch_date
)
SELECT fetch_date, len(present) AS region_count,
       len([r FOR r IN present IF NOT list_contains({_EXPECTED_MARKETS}, r)]) AS unexpected_count,
       [r FOR r IN {_EXPECTED_MARKETS} IF NOT list_contains(present, r)] AS missing_regions,
       list_has_all(present, {_EXPECTED_MARKETS}) AS all_regions_present
FROM days
"""

ENRICHMENT_COMPLETENESS = f"""
WITH grouped AS (
    SELECT unnest(['all', 'region_code', 'schema_version']) AS dimension,
           unnest(['all', region_code, schema_version]) AS group_value,
           category_name, {_NON_NULL_CHANNEL_FIELD_COUNT} AS known
    FROM ({CLEAN_HISTORY})
)
SELECT dimension, group_value, count(*) AS observations, count(*) - count(category_name) AS missing_category,
       count(*) FILTER (known < 4) AS missing_channel, count(*) FILTER (known = 0) AS no_channel_data,
       100 * count(category_name) / count(*) AS category_completeness_pct,
       100 * count(*) FILTER (known = 4) / count(*) AS channel_completeness_pct
FROM grouped GROUP BY dimension, group_value
"""

UNENRICHED_OBSERVATIONS = f"""
SELECT obs_id, id, region_code, fetch_timestamp, fetch_date, schema_version
FROM ({CLEAN_HISTORY}) WHERE {_NON_NULL_CHANNEL_FIELD_COUNT} = 0
"""

MARKET_HEALTH = f"""
WITH seen AS (
    SELECT region_code, if(list_contains({_EXPECTED_MARKETS}, region_code), 'present', 'unexpected') AS coverage,
           count(*) AS observations, count(DISTINCT {parse_date_sql("fetch_date")}) AS active_days,
           {_STORED_ENRICHMENT_PCT} AS enrichment_pct
    FROM chart_observations GROUP BY region_code
)
SELECT * FROM seen
UNION ALL SELECT region_code, 'missing', 0, 0, NULL
FROM (SELECT unnest({_EXPECTED_MARKETS}) AS region_code) ANTI JOIN seen USING (region_code)
"""

DATA_HEALTH = f"""
WITH best_day AS (
    SELECT * FROM ({DAILY_REGION_PRESENCE}) ORDER BY all_regions_present DESC, fetch_date DESC LIMIT 1
)
SELECT (SELECT fetch_date FROM best_day) AS latest_complete,
       CAST(coalesce((SELECT 4 - len(missing_regions) FROM best_day), 0) AS INT) AS region_coverage,
       {_STORED_ENRICHMENT_PCT} AS enrichment_pct,
       100 * avg(CAST(category_name IS NOT NULL AS INT)) AS category_pct,
       (SELECT count(*) FROM ({DUPLICATE_OBSERVATIONS}) WHERE is_extra) AS duplicate_count,
       (SELECT count(*) FROM ({SNAPSHOT_COMPLETENESS}) WHERE records_received < 100)
           AS below_expected_snapshots
FROM chart_observations
"""
