"""Tests that skew-handling operators return exact results and distribute work across partitions."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ranktide.operators import ordering
from ranktide.operators.grouping import attach, get_top_n_per_group
from ranktide.operators.quantiles import compute_quantiles, with_average_rank
from ranktide.sources.storage import stage
from tests.support.results import collect_records, values
from tests.support.spark import get_executed_plan, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_window_measures_match_standard_window_for_skewed_and_regular_groups(spark):
    rng = random.Random(3)
    group_sizes = {"crowded": 300, None: 90, "ordinary": 12, "single": 1}
    groups = {
        key: [rng.choice([None, -4, 2, 9]) for _ in range(size - 1)] + [5]
        for key, size in group_sizes.items()
    }
    expected = [
        {
            "key": key,
            "step": step,
            "x": x,
            "before": xs[step - 1] if step else None,
            "after": [*xs, None][step + 1],
            "number": step + 1,
            "so_far": list(accumulate(range(len(xs))))[step],
            "low": min(filter(None, xs)),
            "high": max(filter(None, xs)),
        }
        for key, xs in groups.items()
        for step, x in enumerate(xs)
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(expected, len(expected)))
    )
    result_df = ordering.with_window_measures(
        df.select("key", "step", "x"),
        ["key"],
        ["step"],
        before=ordering.lag_measure("x"),
        after=ordering.lead_measure("x"),
        number=ordering.row_number_measure(),
        so_far=ordering.running_total_measure("step"),
        low=ordering.min_measure("x"),
        high=ordering.max_measure("x"),
    )
    assert collect_records(result_df, "key", "step") == sorted(
        expected, key=lambda row: row["key"] or ""
    )

    partitions_pdf = (
        result_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        partitions_pdf[partitions_pdf.key == "crowded"].task.value_counts().max()
        <= group_sizes["crowded"] / 2
    )


def test_global_row_number_follows_descending_order(spark):
    numbered_df = ordering.with_range_partitioned_measures(
        spark.range(500), [], [desc("id")], number=ordering.row_number_measure()
    )
    assert values(numbered_df, "id", "number") == [
        (value, 500 - value) for value in range(500)
    ]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.lognormal(5, 4, 400) * rng.choice([-1, 0, 1], 400),
        "all in one band": 1000 + rng.random(301),
        "mostly equal": np.array([7.0] * 200 + [1.0, 9.0]),
        "far apart": np.array([-1e300, 1e-300, 1e300, 1e300]),
        "single": np.array([0.0]),
    }
    rows = [{"key": key, "x": x} for key, xs in groups.items() for x in [*xs, None]] + [
        {"key": "no values"}
    ]
    probabilities = {"lowest": 0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "highest": 1}
    actual = collect_records(
        compute_quantiles(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            ["key"],
            "x",
            **probabilities,
        )
    )
    assert {row["key"] for row in actual} == set(groups)
    for row in actual:
        expected = np.quantile(groups[row["key"]], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-12
        )


def test_average_ranks_match_pandas(spark):
    pdf = pd.DataFrame(
        {"key": [0, 1] * 60, "x": np.random.default_rng(2).integers(-8, 8, 120) / 4}
    )
    ranked_df = with_average_rank(spark.createDataFrame(pa.table(pdf)), ["key"], "x")
    expected = sorted(zip(pdf.key, pdf.x, pdf.groupby("key").x.rank()))
    assert values(ranked_df, "key", "x", "rank") == expected


@pytest.fixture
def one_hot_key(spark):
    return stage(
        spark.range(30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
        )
    )


def test_aggregate_join_allows_aqe_to_split_skewed_partition(
    spark, one_hot_key, capsys
):
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, low_skew_thresholds):
        joined_df = attach(one_hot_key, one_hot_key.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_top_n_limit_is_applied_before_shuffle(one_hot_key, capsys):
    plan = get_executed_plan(
        get_top_n_per_group(one_hot_key, ["key"], ["x"], 3), capsys
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
