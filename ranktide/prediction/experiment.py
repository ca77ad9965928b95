"""Train models on a dataset's earlier dates and evaluate them on the most recent ones."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from ranktide.domain import EXPECTED_RECORDS, VIDEO_REGION_DAY_KEY
from ranktide.prediction.classifiers import (
    Classifier,
    Forest,
    Logistic,
    get_training_partition_count,
)
from ranktide.prediction.features import (
    LABEL,
    TEST,
    TEST_FRACTION,
    TRAIN,
    split_summary,
    temporal_split,
)
from ranktide.prediction.metrics import (
    select_best_model,
    compute_classification_metrics,
)
from ranktide.prediction.models import PersistenceModel
from ranktide.prediction.preprocessing import Preprocessing
from ranktide.sources.storage import stage

MAJORITY_BASELINE = "Majority Baseline"
RANK_BASELINE = "Rank Baseline"


def rank_baseline_probability() -> Column:
    """Return a baseline probability from rank alone: higher-ranked videos are more likely to stay on the chart."""
    return zeroifnull(1 - col("trending_rank") / (EXPECTED_RECORDS + 1))


class ModelComparison(NamedTuple):
    """Test metrics per model, with the best flagged as ``selected``. Empty if no model could be trained."""

    metrics: DataFrame
    winner: PersistenceModel | None = None
    winner_scores: DataFrame | None = None


class Experiment:
    """A labelled dataset split by date. The dataset is read repeatedly, so it should be a materialised table."""

    def __init__(self, dataset: DataFrame, test_fraction: float = TEST_FRACTION):
        self.dataset = dataset
        self.splits = stage(split_summary(temporal_split(dataset, test_fraction)))
        self._parts = {summary.split: summary for summary in self.splits.collect()}

    def rows(self, split: str) -> DataFrame:
        """Return the rows of a split, using a date range filter that is pushed down to the scan."""
        summary = self._parts.get(split)
        return self.dataset.filter(
            col("fetch_date").between(summary.first_date, summary.last_date)
            if summary
            else "false"
        )

    def row_count(self, split: str) -> int:
        """Return the number of rows in a split."""
        return self._parts[split].row_count if split in self._parts else 0

    @property
    def is_trainable(self) -> bool:
        """Whether the training set contains both classes."""
        return 0 < self._train_positives < self.row_count(TRAIN)

    @cached_property
    def preprocessing(self) -> Preprocessing:
        """The preprocessing steps, fitted on the training set only."""
        return Preprocessing.fit(self.rows(TRAIN))

    def fit(self, classifier_cls: type[Classifier]) -> PersistenceModel:
        """Fit a classifier on the training set."""
        if not self.is_trainable:
            raise ValueError(
                "No model can be trained: the training days do not hold both labels."
            )
        vectors = self._training_vectors(classifier_cls.INPUTS).persist()
        try:
            return PersistenceModel(self.preprocessing, classifier_cls.fit(vectors))
        finally:
            vectors.unpersist()

    def test_scores(self, model: PersistenceModel) -> DataFrame:
        """Score the test set, keeping each row's key and label."""
        return model.score(self.rows(TEST), [*VIDEO_REGION_DAY_KEY, LABEL])

    def baseline_scores(self) -> dict[str, DataFrame]:
        """Score the test set with the training majority class baseline and the rank baseline."""
        baselines = {
            MAJORITY_BASELINE: lit(
                float(2 * self._train_positives > self.row_count(TRAIN))
            ),
            RANK_BASELINE: rank_baseline_probability(),
        }
        return {
            name: self.rows(TEST).withColumn("probability", probability)
            for name, probability in baselines.items()
        }

    def compete(self) -> ModelComparison:
        """Train both classifiers and evaluate them against the majority baseline on the test set."""
        scores = {MAJORITY_BASELINE: self.baseline_scores()[MAJORITY_BASELINE]}
        if not self.is_trainable:
            return ModelComparison(
                compute_classification_metrics(scores)
                .withColumn("selected", lit(False))
                .limit(0)
            )
        models = {
            classifier_cls.NAME: self.fit(classifier_cls)
            for classifier_cls in (Logistic, Forest)
        }
        scores |= {name: self.test_scores(model) for name, model in models.items()}
        metrics = stage(compute_classification_metrics(scores))
        best_name = select_best_model(metrics, list(models)).first().model
        return ModelComparison(
            metrics.withColumn("selected", col("model") == best_name),
            models[best_name],
            scores[best_name],
        )

    @property
    def _train_positives(self) -> int:
        return self._parts[TRAIN].positives if TRAIN in self._parts else 0

    def _training_vectors(self, features_column: str) -> DataFrame:
        """Vectorise the training set, partitioning and sorting it deterministically so that fits are reproducible."""
        partition_count = get_training_partition_count(
            self.dataset.sparkSession, self.row_count(TRAIN)
        )
        vectors = self.preprocessing.vectorise(self.rows(TRAIN))
        label = (
            col(LABEL)
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}})
        )
        return (
            vectors.repartition(partition_count, *VIDEO_REGION_DAY_KEY)
            .sortWithinPartitions(*VIDEO_REGION_DAY_KEY)
            .select(label, features_column)
        )
