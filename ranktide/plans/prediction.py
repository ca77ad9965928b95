"""Feature, label and model queries for predicting next-day chart persistence."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.plans.inputs import load_experiment, load_history, load_observations
from ranktide.prediction import features
from ranktide.prediction.classifiers import Forest, Logistic
from ranktide.prediction.experiment import Experiment
from ranktide.prediction.metrics import compute_classification_metrics
from ranktide.sources.storage import frees_scratch, stage, stores_result
from ranktide.sources.tables import empty_table


def prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day model features for each video, market and day."""
    return features.build_prediction_features(load_history(spark, data_dir))


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each video was still on the chart the next day; the label is null if unknown."""
    return features.build_next_day_target(load_observations(spark, data_dir))


@stores_result
def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of next-day labels: retained, dropped out and unknown."""
    return features.label_distribution(next_day_target(spark, data_dir))


@stores_result
def temporal_split(
    spark: SparkSession, data_dir: str, test_fraction: float = features.TEST_FRACTION
) -> DataFrame:
    """Assign each date to the train, purged or test split."""
    return features.temporal_split(
        features.build_labelled_ranks(load_observations(spark, data_dir)), test_fraction
    )


@stores_result
def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature."""
    return features.profile_features(
        stage(prediction_features(spark, data_dir).select(*features.NUMERIC_FEATURES))
    )


@stores_result
def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows by category, by market, and by the number of markets reached that day."""
    return features.count_feature_values(prediction_features(spark, data_dir))


@stores_result
def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class and rank-only baselines that a model should outperform."""
    experiment = Experiment(
        stage(features.build_labelled_ranks(load_observations(spark, data_dir)))
    )
    return compute_classification_metrics(experiment.baseline_scores())


@stores_result
def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients, or an empty DataFrame if the model cannot be trained."""
    experiment = load_experiment(spark, data_dir)
    if not experiment.is_trainable:
        return empty_table(spark, "term string, coefficient double")
    return experiment.fit(Logistic).coefficients()


@frees_scratch
def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test set predictions, or an empty DataFrame if it cannot be trained."""
    experiment = load_experiment(spark, data_dir)
    if not experiment.is_trainable:
        key_schema = "id string, region_code string, fetch_date date"
        return empty_table(
            spark,
            f"{key_schema}, {features.LABEL} int, probability double, prediction int",
        )
    return experiment.test_scores(experiment.fit(Forest))


@stores_result
def feature_importance(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the random forest's top features by importance, or an empty DataFrame if it cannot be trained."""
    experiment = load_experiment(spark, data_dir)
    if not experiment.is_trainable:
        return empty_table(spark, "position int, feature string, importance double")
    return experiment.fit(Forest).importances(count)
