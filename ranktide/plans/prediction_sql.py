"""DuckDB SQL for next-day chart persistence features, labels, train/test split and baselines."""

from ranktide.plans.inputs_sql import CLEAN_HISTORY, VIDEO_HISTORY, describe_sql
from ranktide.plans.momentum_sql import DAILY_LAST_OBSERVATION
from ranktide.prediction.features import NUMERIC_FEATURES

PREDICTION_FEATURES = f"""
WITH history AS ({VIDEO_HISTORY}), reach AS (
    SELECT id, fetch_date, count(DISTINCT region_code) AS regions_trending_today FROM history GROUP BY ALL
)
SELECT id, region_code, fetch_date, fetch_timestamp, coalesce(category_name, 'Unknown') AS category_name,
       trending_rank, previous_rank, rank_movement, trending_observations AS observations_so_far,
       hours_trending AS hours_trending_so_far, days_trending AS days_trending_so_far,
       view_count, view_growth, view_velocity, like_velocity, comment_velocity,
       engagement_rate, engagement_rate_movement AS engagement_movement,
       channel_subscriber_count, channel_view_count, channel_video_count,
       regions_trending_today, CAST(regions_trending_today >= 2 AS INT) AS cross_region_today
FROM history JOIN reach USING (id, fetch_date) WHERE obs_id IN (SELECT obs_id FROM ({DAILY_LAST_OBSERVATION}))
"""

NEXT_DAY_TARGET = f"""
WITH days AS (SELECT DISTINCT id, region_code, fetch_date FROM ({CLEAN_HISTORY}) WHERE fetch_date IS NOT NULL),
eves AS (SELECT id, region_code, fetch_date - 1 AS fetch_date, 1 AS stayed FROM days),
market_eves AS (SELECT DISTINCT region_code, fetch_date, true AS collected FROM eves)
SELECT id, region_code, fetch_date, coalesce(collected, false) AS has_next_day_collection,
       if(collected, coalesce(stayed, 0), NULL) AS still_trending_tomorrow
FROM days LEFT JOIN market_eves USING (region_code, fetch_date) LEFT JOIN eves USING (id, region_code, fetch_date)
"""

TARGET_DISTRIBUTION = f"""
SELECT coalesce(CAST(still_trending_tomorrow AS VARCHAR), 'unknown') AS label, count(*) AS row_count,
       100 * nullif(count(still_trending_tomorrow), 0) / sum(count(still_trending_tomorrow)) OVER ()
           AS share_pct,
       min(fetch_date) AS first_date, max(fetch_date) AS last_date
FROM ({NEXT_DAY_TARGET}) GROUP BY still_trending_tomorrow
"""

TRAINING_DATASET = f"""
SELECT * EXCLUDE (fetch_timestamp, has_next_day_collection)
FROM ({PREDICTION_FEATURES}) JOIN ({NEXT_DAY_TARGET}) USING (id, region_code, fetch_date)
WHERE has_next_day_collection
"""

TEMPORAL_SPLIT = f"""
WITH days AS (
    SELECT fetch_date, count(*) AS row_count, count(*) FILTER (still_trending_tomorrow = 1) AS positives
    FROM ({TRAINING_DATASET}) GROUP BY fetch_date
), start AS (
    SELECT fetch_date FROM days
    QUALIFY row_number() OVER (ORDER BY fetch_date) - 1 = count(*) OVER () * 4 // 5
)
SELECT fetch_date,
       CASE WHEN fetch_date >= (FROM start) THEN 'test' WHEN fetch_date <= (FROM start) - 2 THEN 'train'
            ELSE 'purged' END AS split,
       row_count, positives, positives / row_count AS positive_share
FROM days
"""

SPLIT_DATASET = f"""
SELECT dataset.*, split FROM ({TRAINING_DATASET}) dataset JOIN ({TEMPORAL_SPLIT}) USING (fetch_date)
"""

FEATURE_PROFILE = describe_sql(PREDICTION_FEATURES, NUMERIC_FEATURES, "feature")

FEATURE_VALUE_COUNTS = f"""
SELECT feature, value, count(*) AS row_count
FROM (
    SELECT unnest(['category_name', 'region_code', 'regions_trending_today']) AS feature,
           unnest([category_name, region_code, CAST(regions_trending_today AS VARCHAR)]) AS value
    FROM ({PREDICTION_FEATURES})
)
GROUP BY feature, value
"""

BASELINE_METRICS = f"""
WITH dataset AS ({SPLIT_DATASET}), scores AS (
    SELECT unnest(['Majority Baseline', 'Rank Baseline']) AS model, still_trending_tomorrow AS label,
           unnest([
               (SELECT if(avg(still_trending_tomorrow) > 0.5, 1, 0) FROM dataset WHERE split = 'train'),
               coalesce(1 - trending_rank / 101, 0)
           ]) AS score
    FROM dataset WHERE split = 'test'
), tally AS (
    SELECT model, label, score, count(*) AS n FROM scores GROUP BY ALL
), areas AS (
    SELECT model, sum(p.n * q.n * (sign(p.score - q.score) + 1) / 2) / sum(p.n * q.n) AS roc_auc
    FROM tally p JOIN tally q USING (model) WHERE p.label = 1 AND q.label = 0 GROUP BY model
), outcomes AS (
    SELECT model, count(*) FILTER (score > 0.5 AND label = 1) AS tp,
           count(*) FILTER (score > 0.5 AND label = 0) AS fp,
           count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
           count(*) FILTER (score <= 0.5 AND label = 1) AS fn
    FROM (VALUES ('Majority Baseline'), ('Rank Baseline')) models(model) LEFT JOIN scores USING (model)
    GROUP BY model
)
SELECT model, tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
       (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       if(tp = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1, roc_auc
FROM outcomes LEFT JOIN areas USING (model)
"""
