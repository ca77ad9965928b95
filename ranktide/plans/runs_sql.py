"""DuckDB SQL for collector health queries."""

from ranktide.plans.inputs_sql import describe_sql, hours_between_sql, utc_date_sql
from ranktide.plans.quality_sql import DATA_HEALTH

_AS_OF = "TIMESTAMPTZ '2025-02-09 00:00:00+00'"
_NEWEST_FIRST = "ORDER BY ended_at DESC, run_id DESC"
_RUN_COUNTS = """count(*) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS successful_runs,
                 count(*) FILTER (status = 'FAILED') AS failed_runs,
                 100 * successful_runs / greatest(total_runs, 1) AS success_rate_pct"""

_AUDITS = """
SELECT *, records_fetched - records_written AS record_write_difference
FROM (
    SELECT run_id, ended_at, status, error_type, coalesce(records_fetched, 0) AS records_fetched,
           coalesce(records_written, 0) AS records_written, coalesce(retry_count, 0) AS retry_count
    FROM run_audits
)
"""

RUN_HEALTH_SUMMARY = f"""
SELECT {_RUN_COUNTS}, 100 * failed_runs / greatest(total_runs, 1) AS failure_rate_pct,
       CAST(coalesce(sum(retry_count), 0) AS BIGINT) AS total_retries,
       coalesce(max(retry_count), 0) AS max_retries, count(*) FILTER (retry_count > 0) AS runs_with_retries,
       CAST(coalesce(sum(records_fetched), 0) AS BIGINT) AS total_fetched,
       CAST(coalesce(sum(records_written), 0) AS BIGINT) AS total_written,
       count(*) FILTER (records_fetched <> records_written) AS mismatch_runs,
       first(run_id {_NEWEST_FIRST}) FILTER (status = 'SUCCESS') AS last_success_run_id,
       max(ended_at) FILTER (status = 'SUCCESS') AS last_success_at,
       {hours_between_sql("last_success_at", _AS_OF)} AS freshness_hours,
       CASE freshness_hours <= 9 WHEN true THEN 'FRESH' WHEN false THEN 'STALE' END AS freshness_status
FROM ({_AUDITS})
"""

RUN_STATUS_COUNTS = "SELECT status, count(*) AS runs FROM run_audits GROUP BY status"

RUN_RECORD_PROFILE = describe_sql(
    _AUDITS, ("records_fetched", "records_written", "record_write_difference")
)

DAILY_RUN_HEALTH = f"""
SELECT {utc_date_sql("ended_at")} AS run_date, {_RUN_COUNTS},
       if(failed_runs > 0, 'DEGRADED', 'HEALTHY') AS health_status
FROM run_audits GROUP BY run_date
"""

RUNS_TO_REVIEW = f"""
SELECT *, status = 'FAILED' AS is_failed, retry_count > 0 AS has_retries,
       record_write_difference <> 0 AS has_mismatch, row_number() OVER ({_NEWEST_FIRST}) <= 8 AS is_recent
FROM ({_AUDITS}) QUALIFY is_failed OR has_retries OR has_mismatch OR is_recent
"""

FAILURE_TYPES = """
SELECT coalesce(error_type, 'UNKNOWN') AS error_type, count(*) AS failure_count
FROM run_audits WHERE status = 'FAILED' GROUP BY ALL
"""

HEALTH_VERDICT = f"""
WITH latest AS (SELECT * FROM run_audits {_NEWEST_FIRST} LIMIT 1), figures AS (
    SELECT coalesce((SELECT status FROM latest), 'Unavailable') AS latest_status,
           (SELECT {hours_between_sql("ended_at", _AS_OF)} FROM latest) AS freshness_hours,
           region_coverage, duplicate_count, enrichment_pct
    FROM ({DATA_HEALTH})
)
SELECT *, latest_status = 'SUCCESS' AS audit_ok, coalesce(freshness_hours <= 9, false) AS freshness_ok,
       region_coverage = 4 AS collection_ok, coalesce(enrichment_pct >= 95, false) AS enrichment_ok,
       if(audit_ok, [], ['audit']) || if(freshness_ok, [], ['freshness'])
           || if(collection_ok, [], ['collection']) || if(duplicate_count = 0, [], ['duplicates']) AS issues,
       if(len(issues) = 0, 'Healthy', 'Needs attention') AS verdict
FROM figures
"""
