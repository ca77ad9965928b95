"""A trained chart persistence model that bundles preprocessing and a classifier for scoring and storage."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from ranktide.operators.grouping import create_labels_table, get_top_n
from ranktide.prediction.classifiers import Classifier, Forest, Logistic
from ranktide.prediction.metrics import predicts_positive
from ranktide.prediction.preprocessing import Preprocessing
from ranktide.sources.storage import exists, read_text_file, write_note

# Model subfolder within a job's output folder.
MODEL_FOLDER = "model"

_CLASSIFIERS = {
    classifier_cls.NAME: classifier_cls for classifier_cls in (Logistic, Forest)
}
_MANIFEST = "model.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model is available for scoring."""


@dataclass(frozen=True)
class PersistenceModel:
    """Predicts whether a video will be on the same market's chart the next day."""

    preprocessing: Preprocessing
    classifier: Classifier

    @property
    def name(self) -> str:
        """The classifier name."""
        return self.classifier.NAME

    def score(
        self, features: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return each row's ``probability`` and ``prediction``, with ``passthrough_columns`` unchanged."""
        vectors = self.preprocessing.vectorise(
            features.withColumn("kept", struct(*passthrough_columns))
        )
        scored_df = self.classifier.probabilities(vectors, ["kept"])
        prediction = predicts_positive("probability").cast("int")
        return scored_df.select("kept.*", "probability", prediction.alias("prediction"))

    def coefficients(self) -> DataFrame:
        """Return the logistic regression coefficients, including the intercept."""
        intercept = create_labels_table(self._spark, "term", ["intercept"])
        return self._input_weights("term", "coefficient").unionByName(
            intercept.withColumn("coefficient", lit(self.classifier.model.intercept))
        )

    def importances(self, count: int = 20) -> DataFrame:
        """Return the random forest's top ``count`` features by importance."""
        importances_df = self._input_weights("feature", "importance")
        return get_top_n(importances_df, [desc("importance"), "feature"], count).select(
            "position", *importances_df.columns
        )

    def save(self, folder: str) -> None:
        """Save this model as the current version in ``folder``.

        Artifacts are written to a new subfolder and the manifest is updated last, so an interrupted save leaves
        the previous model usable and running scoring jobs can still read their files.
        """
        version = f"version-{uuid.uuid4().hex}"
        self.preprocessing.save(f"{folder}/{version}/preprocessing")
        self.classifier.save(self._spark, f"{folder}/{version}/classifier")
        write_note(
            self._spark,
            f"{folder}/{_MANIFEST}",
            json.dumps({"name": self.name, "version": version}),
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a complete saved model."""
        return exists(spark, f"{folder}/{_MANIFEST}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the current model version from ``folder``."""
        if not cls.is_saved(spark, folder):
            raise ModelNotFoundError(
                f"No model is saved in {folder}. Train one with evaluate_best_model."
            )
        manifest = json.loads(read_text_file(spark, f"{folder}/{_MANIFEST}"))
        version_folder = f"{folder}/{manifest['version']}"
        classifier = _CLASSIFIERS[manifest["name"]].load(
            spark, f"{version_folder}/classifier"
        )
        return cls(
            Preprocessing.load(spark, f"{version_folder}/preprocessing"), classifier
        )

    @property
    def _spark(self) -> SparkSession:
        return self.preprocessing.vocabulary.sparkSession

    def _input_weights(self, name_column: str, weight_column: str) -> DataFrame:
        weights = self.classifier.input_weights()
        weights_df = self._spark.createDataFrame(
            pa.table({"index": range(len(weights)), weight_column: weights})
        )
        named_weights_df = self.preprocessing.input_names().join(weights_df, "index")
        return named_weights_df.select(col("name").alias(name_column), weight_column)
