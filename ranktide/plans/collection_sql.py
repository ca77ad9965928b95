"""DuckDB SQL for the queries on fetched charts and archived files."""

from ranktide.plans.inputs_sql import window_start

FETCH_OUTCOMES = f"""
WITH checked AS (
    SELECT DISTINCT ON (fetch_id) *, {window_start("fetched_at")} AS window_start,
           CAST(coalesce(len(videos), 0) AS INT) AS records,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN records = 0 THEN 'empty'
                WHEN list_bool_or([v.id IS NULL OR v.snippet IS NULL OR v.statistics IS NULL FOR v IN videos])
                    THEN 'missing_field'
                WHEN list_unique([v.id FOR v IN videos]) < records THEN 'duplicate_id' END AS fault
    FROM chart_fetches
), stopped AS (
    SELECT *, if(count(fault) OVER earlier > 0, 'not_reached', fault) AS rejection,
           strftime(make_timestamp(epoch_us(window_start)), 'raw/trending/year=%Y/month=%m/day=%d/region=')
               || region_code || strftime(make_timestamp(epoch_us(window_start)), '/window=%H/') AS folder
    FROM checked
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN rejection IS NOT NULL THEN rejection
               WHEN row_number() OVER (PARTITION BY folder, rejection ORDER BY fetched_at, fetch_id) > 1
                    OR EXISTS (FROM snapshot_files WHERE starts_with(object_key, folder)) THEN 'skipped'
               ELSE 'written' END AS outcome
FROM stopped
"""

VALIDATE_FETCHES = f"""
SELECT fetch_id, run_id, region_code, window_start, records, outcome FROM ({FETCH_OUTCOMES})
"""

CHANNELS_TO_LOOK_UP = """
SELECT DISTINCT * FROM (
    SELECT fetch_id, unnest([v.snippet.channel_id FOR v IN videos]) AS channel_id FROM chart_fetches
) WHERE channel_id <> ''
"""

SNAPSHOT_BODIES = """
SELECT DISTINCT object_key, body FROM snapshot_files WHERE object_key LIKE 'raw/trending/%.json'
"""

MALFORMED_SNAPSHOT_FILES = f"""
SELECT object_key FROM ({SNAPSHOT_BODIES})
WHERE json_type(if(json_valid(body), body, 'null')) NOT IN ('OBJECT', 'ARRAY')
"""
