"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame functions.

The estimate is the mean and covariance of a cohort's most concentrated subset, which makes it robust to outliers. It is
fitted with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute all distances under the current
estimate, keep the nearest members, and refit. Each step lowers the determinant.

A step is one aggregation over all members. Moments are summed in narrow distance bins, which are selected in ascending
order, with a fractional weight for the last one. A cohort's rows are never sorted or collected, whatever its size.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    every,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    median,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from ranktide.llm.tables import lookup_join
from ranktide.sources.storage import frees_scratch, stage

# Distance bins are log-spaced: each extends about 5% further in squared distance than the previous one.
_RINGS_PER_E_FOLD = 20
# Stop iterating once no determinant decreases by more than about 1%.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_STEPS = 30
# Fraction of a normal distribution retained for the final, reweighted estimate.
_REWEIGHTING_QUANTILE = 0.975


@frees_scratch
def fit_cohorts(
    members: DataFrame, min_spreads: Sequence[float], support: float, min_size: int
) -> DataFrame:
    """Fit an MCD estimate for each cohort in ``members`` (cohort, vector) with at least ``min_size`` rows.

    Returns cohort, size, ``centre``, ``precision`` (the inverse covariance, in row-major order) and ``log_det``.
    ``support`` is the fraction of members in the MCD subset. The squares of ``min_spreads`` are added to the
    variances, so a feature that is constant within the subset still has a non-zero scale.
    """
    dimensions = len(min_spreads)

    def compute_distances(current_models: DataFrame) -> DataFrame:
        return with_squared_distance(
            lookup_join(members, current_models, ["cohort"], "size"), dimensions
        )

    def run_c_step(current_models: DataFrame, fraction: float) -> DataFrame:
        subset_moments = _inlier_moments(
            compute_distances(current_models), dimensions, fraction
        )
        return stage(
            _estimate_from_moments(
                subset_moments, min_spreads, _consistency_factor(fraction, dimensions)
            )
        )

    # Medians carry no covariance information, so first fit on a smaller subset that is unlikely to contain outliers.
    models = run_c_step(
        stage(_initialize_from_medians(members, min_spreads, min_size)), support / 2
    )
    for step in range(_MAX_STEPS):
        models = run_c_step(models, support)
        if step and models.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    # Aggregate both inliers and outliers, because Spark would push a filter's entire expression down into the join.
    is_inlier = col("squared_distance") <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, dimensions
    )
    grouped = compute_distances(models).groupBy("cohort", "size", "log_det", is_inlier)
    moments = grouped.agg(
        *_moment_sums(dimensions), every(is_inlier).alias("inside")
    ).filter("inside")
    return stage(_estimate_from_moments(moments, min_spreads).drop("gain"))


def with_squared_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``squared_distance``: the squared Mahalanobis distance from ``vector`` to ``centre`` under ``precision``."""
    offsets = {
        f"offset_{i}": expr(f"vector[{i}] - centre[{i}]") for i in range(dimensions)
    }

    def build_row_term(i: int) -> str:
        diagonal = f"`precision`[{i * dimensions + i}] * offset_{i}"
        off_diagonal = [
            f"`precision`[{i * dimensions + j}] * offset_{j}"
            for j in range(i + 1, dimensions)
        ]
        return f"offset_{i} * ({diagonal} + 2 * ({' + '.join(off_diagonal) or 0}))"

    squared_distance = F.abs(expr(" + ".join(map(build_row_term, range(dimensions)))))
    return (
        df.withColumns(offsets)
        .withColumn("squared_distance", squared_distance)
        .drop(*offsets)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate the chi-square quantile using the Wilson-Hilferty transformation."""
    return (
        degrees_of_freedom
        * _cube_root_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _cube_root_distribution(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5)


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's variance to that of its central ``fraction``."""
    cutoff = chi_square_quantile(fraction, dimensions) / (dimensions + 2)
    return fraction / _cube_root_distribution(dimensions + 2).cdf(cutoff ** (1 / 3))


def _initialize_from_medians(
    members: DataFrame, min_spreads: Sequence[float], min_size: int
) -> DataFrame:
    """Build a robust initial estimate. Rounding keeps the aggregation state of each exact median small."""
    medians = [
        median(rint(col("vector")[i] / (s / 4))) * (s / 4)
        for i, s in enumerate(min_spreads)
    ]
    precision = [
        (i == j) / spread**2
        for i, spread in enumerate(min_spreads)
        for j in range(len(min_spreads))
    ]
    return (
        members.groupBy("cohort")
        .agg(count("*").alias("size"), array(*medians).alias("centre"))
        .filter(col("size") >= min_size)
        .withColumns({"precision": lit(precision), "log_det": lit(float("inf"))})
    )


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Return the SQL terms to sum for a mean and covariance, keyed by output column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "n": "1D",
        **{f"sum_{i}": f"vector[{i}]" for i in range(dimensions)},
        **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    ]


def _inlier_moments(
    distances: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute the moments of the ``fraction`` of each cohort closest to its centre."""
    distance_bin = floor(log1p("squared_distance") * _RINGS_PER_E_FOLD).alias("ring")
    bin_moments = distances.groupBy("cohort", "size", "log_det", distance_bin).agg(
        *_moment_sums(dimensions)
    )
    n_preceding = F.sum("n").over(Window.partitionBy("cohort").orderBy("ring")) - col(
        "n"
    )
    return (
        bin_moments.withColumn(
            "part", least((fraction * col("size") - n_preceding) / col("n"), lit(1.0))
        )
        .filter(col("part") > 0)
        .groupBy("cohort", "size", "log_det")
        .agg(
            *[
                expr(f"sum(part * {name}) AS {name}")
                for name in _moment_expressions(dimensions)
            ]
        )
    )


def _estimate_from_moments(
    moments: DataFrame, min_spreads: Sequence[float], correction: float = 1.0
) -> DataFrame:
    """Compute each cohort's centre, precision and ``gain`` (decrease in log determinant) from its inlier moments."""
    dimensions = len(min_spreads)
    covariance = ", ".join(
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {(i == j) * min_spreads[i] ** 2}D"
        for i, j in product(range(dimensions), repeat=2)
    )
    return moments.withColumn(
        "solved", _invert(expr(f"array({covariance})"), dimensions)
    ).selectExpr(
        "cohort",
        "size",
        f"array({', '.join(f'sum_{i} / n' for i in range(dimensions))}) AS centre",
        "solved.matrix AS `precision`",
        "log_det - solved.log_det AS gain",
        "solved.log_det",
    )


def _invert(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by in-place Gauss-Jordan elimination, returning ``matrix`` and ``log_det``."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["matrix"]
        pivot = cells[k * size + k]

        def update_cell(value: Column, index: Column) -> Column:
            row, column = floor(index / size), index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return struct(
            transform(cells, update_cell).alias("matrix"),
            (state["log_det"] + log(pivot)).alias("log_det"),
        )

    initial_state = struct(matrix.alias("matrix"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
