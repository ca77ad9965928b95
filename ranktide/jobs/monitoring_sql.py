"""DuckDB SQL for the model-independent columns of the monitoring output."""

from ranktide.jobs.ingest_sql import MERGED_HISTORY
from ranktide.plans.inputs_sql import replace_history_source
from ranktide.plans.prediction_sql import PREDICTION_FEATURES, TRAINING_DATASET

MONITORED_ROWS = f"""
SELECT id, region_code, fetch_date, trending_rank, observations_so_far, view_velocity, channel_view_count,
       regions_trending_today, still_trending_tomorrow, count(*) OVER (PARTITION BY fetch_date) AS day_rows
FROM ({replace_history_source(TRAINING_DATASET, MERGED_HISTORY, "obs_id")})
WHERE fetch_date >= (SELECT max(fetch_date) FROM ({PREDICTION_FEATURES}))
"""
