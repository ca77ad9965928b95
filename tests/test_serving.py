"""Tests for scoring with a saved model and the outputs published from its predictions."""

import json
import math
import statistics
from itertools import groupby

import pyarrow as pa
import pytest
from ranktide.jobs.monitoring import monitor_predictions
from ranktide.jobs.monitoring_sql import MONITORED_ROWS
from ranktide.jobs.training import build_training_dataset
from ranktide.plans.inputs import load_experiment
from ranktide.plans.momentum import latest_video_state
from ranktide.plans.prediction_sql import PREDICTION_FEATURES
from ranktide.prediction.classifiers import Logistic
from tests.support.results import assert_same_table, collect_records, run_sql, values
from tests.support.tables import timestamp_at, item


@pytest.fixture(scope="module")
def model_dir(spark, tiny_dir, tmp_path_factory):
    """Save a model trained on the tiny dataset, so most categories and markets in other datasets are unseen."""
    model_path = str(tmp_path_factory.mktemp("model"))
    load_experiment(spark, tiny_dir).fit(Logistic).save(model_path)
    return model_path


def test_monitoring_scores_newly_archived_days_and_matches_reference_metrics(
    spark, tiny_dir, model_dir
):
    def compute_roc_auc(rows, score_fn):
        positives, negatives = (
            [score_fn(row) for row in rows if row["still_trending_tomorrow"] == label]
            for label in (1, 0)
        )
        return (
            statistics.fmean(
                (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
            )
            if positives and negatives
            else None
        )

    monitored_df = monitor_predictions(spark, tiny_dir, model_dir=model_dir)
    expected = run_sql(tiny_dir, MONITORED_ROWS)
    assert expected.num_rows > 0
    assert_same_table(monitored_df.select(expected.column_names).toArrow(), expected)
    for _, group in groupby(
        collect_records(monitored_df, "fetch_date"), lambda row: row["fetch_date"]
    ):
        rows = list(group)
        assert [
            rows[0][name] for name in ("day_accuracy", "day_roc_auc", "day_rank_auc")
        ] == pytest.approx(
            [
                statistics.fmean(
                    row["prediction"] == row["still_trending_tomorrow"] for row in rows
                ),
                compute_roc_auc(rows, lambda row: row["probability"]),
                compute_roc_auc(
                    rows,
                    lambda row: (
                        0
                        if row["trending_rank"] is None
                        else 101 - row["trending_rank"]
                    ),
                ),
            ]
        )
