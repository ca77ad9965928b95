"""Model monitoring: evaluate a saved model's predictions on data archived after it was trained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ranktide.domain import VIDEO_REGION_KEY, VIDEO_REGION_DAY_KEY
from ranktide.jobs.ingest import update_history
from ranktide.jobs.scoring import saved_model
from ranktide.operators.cleaning import CLEAN_COLUMNS
from ranktide.operators.grouping import attach, stage_lookup
from ranktide.operators.momentum import video_history
from ranktide.plans.inputs import load_observations
from ranktide.prediction.experiment import rank_baseline_probability
from ranktide.prediction.features import LABEL, training_dataset
from ranktide.prediction.metrics import compute_grouped_metrics
from ranktide.prediction.scoring import newest_day
from ranktide.sources.sinks import write_table
from ranktide.sources.storage import resolve_output_folder, staging_scope

_SHOWN = (
    "trending_rank",
    "observations_so_far",
    "view_velocity",
    "channel_view_count",
    "regions_trending_today",
)


@staging_scope()
def monitor_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    train_first: bool = False,
) -> DataFrame:
    """Score rows on or after the loaded history's latest date, and return them with daily evaluation metrics.

    The archive is merged into the stored history first, so features and labels span both existing and new rows.
    Scored rows are written to ``monitored_rows`` and daily metrics to ``daily_quality``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    model = saved_model(spark, data_dir, output_path, model_dir, train_first)
    start_date = newest_day(load_observations(spark, data_dir))
    merged = (
        update_history(spark, data_dir, output_path, collect=False)
        .read()
        .select(*CLEAN_COLUMNS)
    )
    is_monitored = col("fetch_date") >= start_date
    # Features only look back within a video-region pair, so skip pairs last seen before the monitoring period.
    active_observations = attach(
        merged,
        stage_lookup(merged.filter(is_monitored).select(*VIDEO_REGION_KEY).distinct()),
        VIDEO_REGION_KEY,
        "semi",
    )
    dataset = training_dataset(video_history(active_observations).filter(is_monitored))
    scored = write_table(
        model.score(dataset, [*VIDEO_REGION_DAY_KEY, *_SHOWN, LABEL]),
        f"{output_path}/monitored_rows",
    )
    daily_metrics = write_table(daily_quality(scored), f"{output_path}/daily_quality")
    # The metrics table has one row per day, so it is small enough to broadcast.
    return scored.join(broadcast(daily_metrics), "fetch_date").select(
        *scored.columns, *daily_metrics.columns[1:]
    )


def daily_quality(scored: DataFrame) -> DataFrame:
    """Compute the row count, model metrics and rank-baseline ROC-AUC for each day."""
    model_metrics = compute_grouped_metrics(scored, ["fetch_date"]).selectExpr(
        "fetch_date",
        "rows AS day_rows",
        "accuracy AS day_accuracy",
        "f1 AS day_f1",
        "roc_auc AS day_roc_auc",
    )
    baseline_metrics = compute_grouped_metrics(
        scored.withColumn("probability", rank_baseline_probability()), ["fetch_date"]
    )
    return model_metrics.join(
        baseline_metrics.selectExpr("fetch_date", "roc_auc AS day_rank_auc"),
        "fetch_date",
    )
