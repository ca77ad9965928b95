"""Tests for feature leakage, classification metrics and model evaluation on held-out days."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ranktide.domain import VIDEO_REGION_DAY_KEY
from ranktide.jobs import training
from ranktide.operators.cleaning import filter_valid_timestamps
from ranktide.operators.momentum import video_history
from ranktide.plans import prediction
from ranktide.plans.inputs import load_experiment, load_observations
from ranktide.plans.prediction_sql import TRAINING_DATASET
from ranktide.prediction import features
from ranktide.prediction.classifiers import Forest
from ranktide.prediction.experiment import Experiment
from ranktide.prediction.features import LABEL
from ranktide.prediction.metrics import (
    build_classification_report,
    compute_classification_metrics,
)
from ranktide.prediction.models import PersistenceModel
from ranktide.sources.sinks import read_json
from tests.support.learning import ReferenceLogisticRegression, roc_auc
from tests.support.results import assert_same_table, collect_records, run_sql, values
from tests.support.tables import date_at, observation


def test_features_do_not_leak_future_observations(spark, tiny_dir):
    observations_df = load_observations(spark, tiny_dir)
    dates = values(
        observations_df.select("fetch_date").dropna().distinct(), "fetch_date"
    )
    is_within_cutoff = col("fetch_date") <= dates[len(dates) // 2]
    cutoff_timestamp = (
        filter_valid_timestamps(observations_df)
        .filter(is_within_cutoff)
        .agg(F.max("fetch_timestamp"))
        .scalar()
    )
    is_future = coalesce(
        ~is_within_cutoff & (col("fetch_timestamp") > cutoff_timestamp), lit(False)
    )
    assert observations_df.filter(is_future).count() > 0
    features_with_future, features_without_future = (
        features.build_prediction_features(video_history(df))
        .filter(is_within_cutoff)
        .toArrow()
        for df in (observations_df, observations_df.filter(~is_future))
    )
    assert_same_table(features_without_future, features_with_future)


def test_label_is_null_when_market_was_not_collected_next_day(spark, tables):
    rows = [
        observation("a", 0),
        observation("b", 0),
        observation("a", 24),
        observation("a", 72),
    ]
    data_dir = tables(chart_observations=[*rows, observation("a", 48, region="GB")])
    labels_df = prediction.next_day_target(spark, data_dir).filter("region_code = 'US'")
    assert values(labels_df, "fetch_date", "id", LABEL) == [
        (date_at(0), "a", 1),
        (date_at(0), "b", 0),
        (date_at(1), "a", None),
        (date_at(3), "a", None),
    ]


def test_temporal_split_purges_day_before_test_period(spark, tables):
    data_dir = tables(
        chart_observations=[observation("a", 24 * day) for day in range(11)]
    )
    splits = values(
        prediction.temporal_split(spark, data_dir), "split", order=["fetch_date"]
    )
    assert splits == ["train"] * 7 + ["purged"] + ["test"] * 2


def test_dataset_job_writes_labeled_rows_and_reports_unknown_labels(
    spark, awkward_dir, tmp_path
):
    dataset = training.build_training_dataset(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_table(dataset, run_sql(awkward_dir, TRAINING_DATASET))
    label_counts = dict(
        values(read_json(spark, f"{tmp_path}/label_distribution"), "label", "row_count")
    )
    assert (
        label_counts["0"] + label_counts["1"] == dataset.num_rows
        and label_counts["unknown"] > 0
    )


def test_dataset_job_rejects_empty_history(spark, empty_dir):
    with pytest.raises(ValueError, match="is empty"):
        training.build_training_dataset(spark, empty_dir)


def test_validation_rejects_duplicate_or_missing_labels(spark, tables):
    data_dir = tables(chart_observations=list(map(observation, "abc")))
    targets_df = prediction.next_day_target(spark, data_dir)
    invalid_df = targets_df.filter("id != 'a'").unionByName(
        targets_df.filter("id = 'b'")
    )
    with pytest.raises(ValueError, match="for 2 video days"):
        features.validate_one_to_one(
            prediction.prediction_features(spark, data_dir).join(
                invalid_df, list(VIDEO_REGION_DAY_KEY), "left"
            )
        )


@pytest.mark.parametrize(
    "query",
    [
        prediction.logistic_fit,
        prediction.forest_scores,
        prediction.feature_importance,
        training.train_compare_models,
        training.evaluate_best_model,
    ],
)
def test_single_class_dataset_returns_empty_typed_result(spark, tables, query):
    single_class_rows = [observation("a", 24 * day) for day in range(11)]
    result_df = query(spark, tables(chart_observations=single_class_rows))
    assert result_df.count() == 0 and "void" not in dict(result_df.dtypes).values()


def test_metrics_match_hand_computed_values(spark):
    labels = [1, 1, 1, 0, 0, 1, 0, 0, 0, 0]
    scores = [0.9, 0.9, 0.6, 0.9, 0.7, 0.5, 0.5, 0.0, -0.1, 0.0]
    scored_df = spark.createDataFrame(pa.table({LABEL: labels, "probability": scores}))
    metrics_df = compute_classification_metrics(
        {"m": scored_df, "unscored": scored_df.limit(0)}
    )
    scored_metrics, unscored_metrics = (
        list(row.values())[1:] for row in collect_records(metrics_df, "model")
    )
    assert scored_metrics == pytest.approx(
        [3, 2, 4, 1, 0.7, 0.6, 0.75, 2 / 3, roc_auc(labels, scores)]
    )
    assert unscored_metrics == [0] * 8 + [None]

    report_df = build_classification_report(metrics_df.filter("model = 'm'"))
    assert values(
        report_df,
        "label",
        "support",
        "predicted_0",
        "predicted_1",
        "precision",
        "recall",
    ) == [
        ("0", 6, 4, 2, 0.8, 4 / 6),
        ("1", 4, 1, 3, 0.6, 0.75),
        ("macro avg", 10, None, None, pytest.approx(0.7), pytest.approx(17 / 24)),
        ("weighted avg", 10, None, None, pytest.approx(0.72), pytest.approx(0.7)),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_logistic_objective_is_within_tolerance_of_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference = ReferenceLogisticRegression(data_dir)
    coefficients = dict(
        values(prediction.logistic_fit(spark, data_dir), "term", "coefficient")
    )
    assert set(coefficients) == set(reference.terms)
    assert reference.objective(
        np.array([coefficients[term] for term in reference.terms])
    ) <= 1.001 * reference.objective(reference.weights)


def test_models_perform_comparably_to_reference_on_held_out_days(
    spark, sample_dir, tmp_path
):
    reference = ReferenceLogisticRegression(sample_dir)
    logistic, majority, forest = collect_records(
        training.train_compare_models(spark, sample_dir, str(tmp_path)), "model"
    )
    split_sizes = reference.rows.split.value_counts()
    assert (forest["train_rows"], forest["test_rows"]) == (
        split_sizes["train"],
        split_sizes["test"],
    )
    assert (majority["roc_auc"], majority["selected"]) == (0.5, False)
    assert logistic["roc_auc"] == pytest.approx(reference.test_auc, abs=0.005)
    assert forest["roc_auc"] >= reference.test_auc - 0.03
    assert (forest["selected"], logistic["selected"]) == (
        forest["f1"] > logistic["f1"],
        logistic["f1"] > forest["f1"],
    )
    assert values(read_json(spark, f"{tmp_path}/split_summary"), "split") == [
        "purged",
        "test",
        "train",
    ]


def test_forest_identifies_predictive_feature(spark, tables):
    # Six new videos enter each day. Only the top three trend for one more day, at rank 50.
    rows = [
        observation(f"{day}-{rank}", 24 * day, rank)
        for day in range(21)
        for rank in range(1, 7)
    ]
    rows += [
        observation(f"{day}-{rank}", 24 * day + 24, 50)
        for day in range(20)
        for rank in range(1, 4)
    ]
    data_dir = tables(chart_observations=rows)
    outcomes = values(prediction.forest_scores(spark, data_dir), LABEL, "prediction")
    assert outcomes == [(0, 0)] * 24 + [(1, 1)] * 12
    ranked_features = values(
        prediction.feature_importance(spark, data_dir), "position", "feature"
    )
    assert len(ranked_features) == 20 and ranked_features[0] == (1, "trending_rank")


def test_saved_best_model_predictions_match_evaluation_report(
    spark, awkward_dir, tmp_path
):
    negative_class, positive_class, *_ = collect_records(
        training.evaluate_best_model(spark, awkward_dir, str(tmp_path)), "label"
    )
    saved_model = PersistenceModel.load(spark, f"{tmp_path}/model")
    outcomes = values(
        load_experiment(spark, awkward_dir).test_scores(saved_model),
        LABEL,
        "prediction",
    )
    assert saved_model.name == positive_class["model"]
    for label, row in enumerate([negative_class, positive_class]):
        assert [row["predicted_0"], row["predicted_1"]] == [
            outcomes.count((label, predicted)) for predicted in (0, 1)
        ]


def test_forest_has_expected_size_ignores_test_labels_and_round_trips(
    spark, awkward_dir, tmp_path
):
    experiment = load_experiment(spark, awkward_dir)
    model = experiment.fit(Forest)
    subforests = model.classifier.groves
    assert sum(subforest.getNumTrees for subforest in subforests) == 300
    assert {
        (subforest.getMaxDepth(), subforest.getMinInstancesPerNode())
        for subforest in subforests
    } == {(15, 5)}

    importances = values(
        model.importances(count=1000), "importance", order=["position"]
    )
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)

    first_test_day = experiment.rows("test").agg(F.min("fetch_date")).first()[0]
    flipped_label = when(col("fetch_date") >= first_test_day, 1 - col(LABEL)).otherwise(
        col(LABEL)
    )
    Experiment(experiment.dataset.withColumn(LABEL, flipped_label)).fit(Forest).save(
        str(tmp_path)
    )
    edge_case_df = experiment.rows("test").withColumns(
        {"category_name": lit("Never seen"), "view_count": lit(None).cast("bigint")}
    )
    scores = collect_records(
        model.score(edge_case_df, VIDEO_REGION_DAY_KEY), *VIDEO_REGION_DAY_KEY
    )
    assert scores == collect_records(
        PersistenceModel.load(spark, str(tmp_path)).score(
            edge_case_df, VIDEO_REGION_DAY_KEY
        ),
        *VIDEO_REGION_DAY_KEY,
    )
    assert len(scores) == experiment.row_count("test") and all(
        0 <= row["probability"] <= 1 for row in scores
    )
