"""Model training jobs: dataset creation, preprocessing, model comparison and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranktide.domain import VIDEO_REGION_DAY_KEY
from ranktide.operators.grouping import union_all
from ranktide.plans.inputs import load_experiment, load_history, load_observations
from ranktide.prediction import features
from ranktide.prediction.classifiers import Forest
from ranktide.prediction.experiment import ModelComparison, Experiment
from ranktide.prediction.features import NUMERIC_FEATURES, TEST, TRAIN
from ranktide.prediction.metrics import EVALUATION_METRICS, build_classification_report
from ranktide.prediction.models import MODEL_FOLDER, PersistenceModel
from ranktide.sources.sinks import write_json, write_table
from ranktide.sources.storage import (
    frees_scratch,
    resolve_output_folder,
    stage,
    staging_scope,
)


@staging_scope()
def build_training_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the labelled daily features, and write a label distribution report."""
    if load_observations(spark, data_dir).isEmpty():
        raise ValueError(
            f"The history in {data_dir} is empty, so there is nothing to learn from."
        )
    output_path = resolve_output_folder(spark, output_dir)
    features_df = stage(features.build_labelled_features(load_history(spark, data_dir)))
    features.validate_one_to_one(features_df)
    write_json(
        features.label_distribution(features_df), f"{output_path}/label_distribution"
    )
    return write_table(
        features.filter_labelled(features_df), f"{output_path}/training_dataset"
    )


@frees_scratch
def preprocess_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, and return the transformed training and test rows."""
    experiment = load_experiment(spark, data_dir)
    experiment.preprocessing.save(
        f"{resolve_output_folder(spark, output_dir)}/preprocessing"
    )
    df = union_all(
        experiment.rows(split).withColumn("split", lit(split))
        for split in (TRAIN, TEST)
    )
    preprocessed_df = experiment.preprocessing.apply(
        df if experiment.row_count(TRAIN) else df.limit(0)
    )
    return preprocessed_df.select(
        *VIDEO_REGION_DAY_KEY,
        "split",
        *NUMERIC_FEATURES,
        "category_slot",
        "region_slot",
    )


@staging_scope()
def train_compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models on a chronological split, then write and return test metrics for them and the baseline."""
    output_path = resolve_output_folder(spark, output_dir)
    experiment = load_experiment(spark, data_dir)
    return _write_comparison(experiment, experiment.compete(), output_path)


@staging_scope()
def evaluate_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models, save the better one under ``model``, and write and return its classification report."""
    output_path = resolve_output_folder(spark, output_dir)
    experiment = load_experiment(spark, data_dir)
    comparison = experiment.compete()
    _write_comparison(experiment, comparison, output_path)
    if comparison.winner is not None:
        _save_best_model(spark, experiment, comparison, output_path)
    return write_table(
        build_classification_report(comparison.metrics.filter("selected")),
        f"{output_path}/class_report",
    )


def _write_comparison(
    experiment: Experiment, comparison: ModelComparison, output_path: str
) -> DataFrame:
    write_json(experiment.splits, f"{output_path}/split_summary")
    count_cols = [
        lit(experiment.row_count(split)).cast("bigint").alias(f"{split}_rows")
        for split in (TRAIN, TEST)
    ]
    return write_table(
        comparison.metrics.select(
            "model", *count_cols, *EVALUATION_METRICS, "selected"
        ),
        f"{output_path}/model_comparison",
    )


def _save_best_model(
    spark: SparkSession,
    experiment: Experiment,
    comparison: ModelComparison,
    output_path: str,
) -> None:
    """Save the best model, verify its predictions after reloading, and write its importances or coefficients."""
    best_model = comparison.winner
    model_dir = f"{output_path}/{MODEL_FOLDER}"
    best_model.save(model_dir)
    reloaded_scores_df = experiment.test_scores(PersistenceModel.load(spark, model_dir))
    if not comparison.winner_scores.exceptAll(reloaded_scores_df).isEmpty():
        raise RuntimeError(
            f"The model saved in {model_dir} does not predict what it did before it was saved."
        )
    weights_df = (
        best_model.importances()
        if isinstance(best_model.classifier, Forest)
        else best_model.coefficients()
    )
    write_table(weights_df, f"{output_path}/model_inputs")
