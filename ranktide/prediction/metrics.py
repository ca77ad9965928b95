"""Exact classification metrics computed from label and ``probability`` columns. The positive class is 1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ranktide.functions.aggregates import sum_or_zero
from ranktide.operators.grouping import create_labels_table, union_all
from ranktide.operators.quantiles import with_cumulative_weight
from ranktide.prediction.features import LABEL

DECISION_THRESHOLD = 0.5

OUTCOMES = ("true_positives", "false_positives", "true_negatives", "false_negatives")
CLASS_METRICS = ("precision", "recall", "f1")
EVALUATION_METRICS = ("accuracy", *CLASS_METRICS, "roc_auc")


def predicts_positive(probability_column: str) -> Column:
    """Return whether the probability exceeds the decision threshold."""
    return col(probability_column) > DECISION_THRESHOLD


def compute_classification_metrics(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute confusion matrix counts and ``EVALUATION_METRICS`` per model, including models with no scored rows."""
    scored_df = union_all(
        df.select(lit(name).alias("model"), LABEL, "probability")
        for name, df in scores.items()
    )
    models = create_labels_table(scored_df.sparkSession, "model", list(scores))
    metrics = models.join(
        compute_grouped_metrics(scored_df, ["model"]), "model", "left"
    )
    return metrics.fillna(0, [*OUTCOMES, "accuracy", *CLASS_METRICS]).select(
        "model", *OUTCOMES, *EVALUATION_METRICS
    )


def compute_grouped_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count (``rows``), confusion matrix counts and ``EVALUATION_METRICS`` per group.

    ROC-AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half.
    A cumulative count of negatives below each distinct score avoids generating the pairs.
    """
    score_counts = scored_df.groupBy(*keys, "probability").agg(
        F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives")
    )
    positives = col("positives")
    negatives = col("negatives")
    predicted_positive = predicts_positive("probability")
    concordant_pairs = F.sum(positives * (col("cumulative") - negatives / 2))
    aggregated_df = (
        with_cumulative_weight(score_counts, keys, "probability", "negatives")
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("rows"),
            sum_or_zero(when(predicted_positive, positives)).alias("true_positives"),
            sum_or_zero(when(predicted_positive, negatives)).alias("false_positives"),
            sum_or_zero(when(~predicted_positive, negatives)).alias("true_negatives"),
            sum_or_zero(when(~predicted_positive, positives)).alias("false_negatives"),
            try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )
    tp, fp, tn, fn = map(col, OUTCOMES)
    return aggregated_df.withColumns(
        {
            "accuracy": _divide_or_zero(tp + tn, col("rows")),
            **_class_metrics(tp, fp, fn),
        }
    )


def select_best_model(metrics: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return the metrics row of the candidate with the highest F1, breaking ties by ROC-AUC."""
    candidate_metrics = metrics.filter(col("model").isin(list(candidates)))
    return candidate_metrics.orderBy(desc("f1"), desc("roc_auc"), "model").limit(1)


def build_classification_report(metrics: DataFrame) -> DataFrame:
    """Build each model's confusion matrix and per-class metrics, with macro and weighted averages."""
    tp, fp, tn, fn = map(col, OUTCOMES)
    negative_metrics = _class_metrics(tn, fn, fp)
    positive_metrics = _class_metrics(tp, fp, fn)
    row_count = tp + fp + tn + fn
    null_bigint = lit(None).cast("bigint")

    def build_report_row(
        label: str,
        support: Column,
        predicted_0: Column,
        predicted_1: Column,
        positive_weight: Column | float,
    ) -> Column:
        return struct(
            lit(label).alias("label"),
            "model",
            support.alias("support"),
            predicted_0.alias("predicted_0"),
            predicted_1.alias("predicted_1"),
            *[
                (
                    negative_metrics[name] * (1 - positive_weight)
                    + positive_metrics[name] * positive_weight
                ).alias(name)
                for name in CLASS_METRICS
            ],
        )

    report_rows = array(
        build_report_row("0", tn + fp, tn, fp, 0.0),
        build_report_row("1", fn + tp, fn, tp, 1.0),
        build_report_row("macro avg", row_count, null_bigint, null_bigint, 0.5),
        build_report_row(
            "weighted avg",
            row_count,
            null_bigint,
            null_bigint,
            _divide_or_zero(fn + tp, row_count),
        ),
    )
    return metrics.select(inline(report_rows))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _divide_or_zero(tp, tp + fp),
        "recall": _divide_or_zero(tp, tp + fn),
        "f1": _divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))
