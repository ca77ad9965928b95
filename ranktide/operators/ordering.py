"""Window functions for skewed groups that may be too large for one task.

A standard window sends a whole group to one task. Here a group can be split into contiguous buckets instead.
Each bucket is aggregated to one summary row, a window over the summaries computes each bucket's carry value
from the other buckets, and the buckets are then processed in parallel. The result is identical to that of a
standard window.

* ``with_bucketed_measures``: the caller supplies a column that splits every group finely enough, such as the day.
* ``with_range_partitioned_measures``: range partitioning picks the boundaries. For a few known large groups.
* ``with_window_measures_by_group_size``: a standard window or range partitioning, given the largest group size.
* ``with_window_measures``: a standard window, except for keys detected as skewed. For many, mostly small groups.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from ranktide.functions.columns import ColumnOrName
from ranktide.operators.grouping import attach, stage_lookup
from ranktide.sources.storage import stage

SKEW_THRESHOLD_SETTING = "spark.ranktide.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD = 200_000

# Expected number of sampled rows for a group exactly at the skew threshold.
_SKEW_SAMPLE_HITS = 100

_BUCKET = "_part"

Order = Sequence[ColumnOrName]


class WindowMeasure(NamedTuple):
    """A window function, with the summary and carry steps needed to evaluate it per bucket."""

    # Computes a row's value from the window over its bucket and the bucket's carry value (null if there is none).
    value: Callable[[WindowSpec, Column], Column]
    # Builds the aggregate that summarises a bucket, given the sort order.
    summary: Callable[[Order], Column]
    # Computes a bucket's carry value from the summary column and the window over its group's buckets.
    carry: Callable[[str, WindowSpec], Column]


def lag_measure(column: str) -> WindowMeasure:
    """Build a measure for the previous row's value. The sort order must be ascending and have no ties."""
    return WindowMeasure(
        value=lambda row_window, carry: call_function(
            "lag", column, lit(1), carry
        ).over(row_window),
        summary=lambda order: max_by(column, struct(*order)),
        carry=lambda summary, summary_window: lag(summary).over(summary_window),
    )


def lead_measure(column: str) -> WindowMeasure:
    """Build a measure for the next row's value. The sort order must be ascending and have no ties."""
    return WindowMeasure(
        value=lambda row_window, carry: call_function(
            "lead", column, lit(1), carry
        ).over(row_window),
        summary=lambda order: min_by(column, struct(*order)),
        carry=lambda summary, summary_window: lead(summary).over(summary_window),
    )


def running_total_measure(weight: ColumnOrName) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null weight, including the current row."""
    return WindowMeasure(
        value=lambda row_window, carry: F.sum(weight).over(
            _cumulative_frame(row_window, 0)
        )
        + coalesce(carry, lit(0)),
        summary=lambda order: F.sum(weight),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _cumulative_frame(summary_window, -1)
        ),
    )


def row_number_measure() -> WindowMeasure:
    """Build a measure for the 1-based row number within a group."""
    return running_total_measure(lit(1))


def min_measure(column: str) -> WindowMeasure:
    """Build a measure for the minimum over the whole group."""
    return WindowMeasure(
        value=lambda row_window, carry: coalesce(
            carry, F.min(column).over(_unbounded_frame(row_window))
        ),
        summary=lambda order: F.min(column),
        carry=lambda summary, summary_window: F.min(summary).over(
            _unbounded_frame(summary_window)
        ),
    )


def max_measure(column: str) -> WindowMeasure:
    """Build a measure for the maximum over the whole group."""
    return WindowMeasure(
        value=lambda row_window, carry: coalesce(
            carry, F.max(column).over(_unbounded_frame(row_window))
        ),
        summary=lambda order: F.max(column),
        carry=lambda summary, summary_window: F.max(summary).over(
            _unbounded_frame(summary_window)
        ),
    )


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Order, **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` partitioned by ``keys``, distributing skewed groups across tasks.

    A quick sampling job over the key columns detects skew first. It only selects each group's execution
    strategy and never affects the result. Without skewed keys the plan is one shuffle and one sort.
    """
    skewed_keys_df = _find_skewed_keys(df, keys)
    if skewed_keys_df.isEmpty():
        return _apply_group_measures(df, keys, order, measures)
    skewed_keys_df = stage_lookup(skewed_keys_df)
    non_skewed_df = _apply_group_measures(
        attach(df, skewed_keys_df, keys, "anti"), keys, order, measures
    )
    return non_skewed_df.unionByName(
        with_range_partitioned_measures(
            attach(df, skewed_keys_df, keys, "semi"), keys, order, **measures
        )
    )


def with_window_measures_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    max_group_size: int,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` partitioned by ``keys``, given that no group exceeds ``max_group_size`` rows."""
    if max_group_size > _get_skew_threshold(df):
        return with_range_partitioned_measures(df, keys, order, **measures)
    return _apply_group_measures(df, keys, order, measures)


def with_range_partitioned_measures(
    df: DataFrame, keys: Sequence[str], order: Order, **measures: WindowMeasure
) -> DataFrame:
    """Add ``measures`` partitioned by ``keys``, or over the whole table, using evenly sized range partitions.

    The partitioned rows are staged because re-evaluating a range shuffle could pick different boundaries. The
    carry values are staged too, so that Spark knows how small they are and joins them without a shuffle.
    """
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order).withColumn(_BUCKET, spark_partition_id())
    )
    return _apply_bucket_measures(
        partitioned_df,
        stage(_compute_bucket_carries(partitioned_df, keys, order, measures)),
        keys,
        order,
        measures,
    )


def with_bucketed_measures(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order: Order,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` partitioned by ``keys``, split by a ``bucket_expr`` that must be non-decreasing in ``order``."""
    bucketed_df = df.withColumn(_BUCKET, bucket_expr)
    return _apply_bucket_measures(
        bucketed_df,
        _compute_bucket_carries(bucketed_df, keys, order, measures),
        keys,
        order,
        measures,
    )


def _compute_bucket_carries(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Return one row per bucket with the carry values from the other buckets in its group."""
    summary_window = Window.partitionBy(*keys).orderBy(_BUCKET)
    return (
        bucketed_df.groupBy(*keys, _BUCKET)
        .agg(
            *[measure.summary(order).alias(name) for name, measure in measures.items()]
        )
        .withColumns(
            {
                _carry_column_name(name): measure.carry(name, summary_window)
                for name, measure in measures.items()
            }
        )
        .drop(*measures)
    )


def _apply_bucket_measures(
    bucketed_df: DataFrame,
    carries_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    row_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    measure_exprs = {
        name: measure.value(row_window, col(_carry_column_name(name)))
        for name, measure in measures.items()
    }
    return (
        attach(bucketed_df, carries_df, [*keys, _BUCKET])
        .withColumns(measure_exprs)
        .drop(_BUCKET, *map(_carry_column_name, measures))
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _apply_group_measures(
    df: DataFrame, keys: Sequence[str], order: Order, measures: dict[str, WindowMeasure]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    null_carry = lit(None)
    return df.withColumns(
        {
            name: measure.value(group_window, null_carry)
            for name, measure in measures.items()
        }
    )


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    threshold = _get_skew_threshold(df)
    fraction = min(1.0, _SKEW_SAMPLE_HITS / threshold)
    sample_counts_df = (
        df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    )
    return sample_counts_df.filter(col("count") > threshold * fraction).select(*keys)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
