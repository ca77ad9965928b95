"""Brute-force reference implementations of the metrics and logistic regression."""

import numpy as np
import pandas as pd

from ranktide.jobs.training_sql import PREPROCESSED_FEATURES
from ranktide.plans.prediction_sql import TRAINING_DATASET
from ranktide.prediction.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from tests.support.results import run_sql


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


class ReferenceLogisticRegression:
    """L2-regularised logistic regression, fitted by Newton's method on the training split of ``data_dir``."""

    def __init__(self, data_dir):
        self.rows = run_sql(
            data_dir,
            f"""SELECT prepared.*, category_name, {LABEL}
                FROM ({PREPROCESSED_FEATURES}) prepared
                JOIN ({TRAINING_DATASET}) USING (id, region_code, fetch_date)""",
        ).to_pandas()
        is_train = self.rows.split == "train"
        one_hot = pd.get_dummies(
            self.rows[list(CATEGORICAL_FEATURES)], prefix_sep="=", dtype=float
        )
        known_one_hot = one_hot.loc[:, one_hot[is_train].any()]
        design_matrix = pd.concat(
            [self.rows[list(NUMERIC_FEATURES)], known_one_hot], axis=1
        ).assign(intercept=1.0)
        self.terms = list(design_matrix.columns)
        self._inputs, self._labels = (
            design_matrix[is_train].to_numpy(),
            self.rows[LABEL][is_train].to_numpy(),
        )
        self._penalised = np.array(
            [term != "intercept" for term in self.terms], dtype=float
        )

        self.weights = np.zeros(len(self.terms))
        for _ in range(30):
            p = 1 / (1 + np.exp(-self._inputs @ self.weights))
            gradient = (
                self._inputs.T @ (p - self._labels) + self._penalised * self.weights
            )
            hessian = (self._inputs.T * p * (1 - p)) @ self._inputs + np.diag(
                self._penalised
            )
            self.weights -= np.linalg.solve(hessian, gradient)
        self.test_auc = roc_auc(
            self.rows[LABEL][~is_train],
            design_matrix[~is_train].to_numpy() @ self.weights,
        )

    def objective(self, weights):
        """Return the total log loss plus half the sum of squared coefficients, excluding the intercept."""
        logits = self._inputs @ weights
        return (np.logaddexp(0, logits) - self._labels * logits).sum() + (
            self._penalised * weights**2
        ).sum() / 2
