"""Tests that physical plans avoid unnecessary scans and shuffles."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col

from ranktide.plans import categories, collection, lifecycle, markets, momentum, quality
from ranktide.plans.inputs import load_history
from ranktide.prediction import classifiers, features
from tests.support.results import values
from tests.support.spark import get_executed_plan, settings


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query, **options: get_executed_plan(
            query(spark, tiny_dir, **options), capsys
        )


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        momentum.video_momentum,
        momentum.growth_acceleration,
        momentum.latest_video_state,
        momentum.rank_volatility,
    ],
)
def test_momentum_uses_one_shuffle_and_one_sort(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("Exchange "), plan.count(" Sort [")) == (1, 1)


@pytest.mark.parametrize("query", [categories.category_trends, markets.regional_trends])
def test_trends_compute_medians_and_other_aggregates_in_one_scan(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_unused_columns_are_pruned(plan_of):
    key_columns = {"obs_id", "id", "region_code", "fetch_timestamp"}
    assert get_scanned_columns(plan_of(momentum.rank_volatility)) == {
        *key_columns,
        "trending_rank",
    }
    assert get_scanned_columns(plan_of(lifecycle.cohort_survival)) == {
        *key_columns,
        "fetch_date",
    }
    assert get_scanned_columns(plan_of(quality.collection_gaps)) == {
        "region_code",
        "fetch_timestamp",
    }


def test_title_scan_prunes_description_and_tags(plan_of):
    scanned_columns = get_scanned_columns(plan_of(lifecycle.lifecycle_summary))
    assert "title" in scanned_columns and not {"description", "tags"} & scanned_columns


def test_video_filter_is_pushed_down(plan_of):
    plan = plan_of(momentum.video_drilldown)
    pushed_filters = re.findall(r"PushedFilters: \[(\w*)", plan)
    assert pushed_filters and set(pushed_filters) == {"In"}


def test_existing_window_lookup_does_not_scan_file_bodies(plan_of):
    scanned_columns = get_scanned_columns(plan_of(collection.validate_fetches))
    assert "object_key" in scanned_columns and "body" not in scanned_columns


def test_top_local_videos_avoids_global_sort(plan_of):
    plan = plan_of(markets.top_local_videos)
    assert (
        "WindowGroupLimit" in plan
        and "rangepartitioning" not in plan
        and "ranktide-stage" not in plan
    )


def test_training_dataset_scans_and_shuffles_history_once(spark, tiny_dir, capsys):
    with patch.object(features, "stage", wraps=features.stage) as stage_spy:
        training_df = features.training_dataset(load_history(spark, tiny_dir))
    (staged_plan,) = (
        get_executed_plan(call.args[0], capsys) for call in stage_spy.call_args_list
    )
    assert (staged_plan.count("FileScan"), staged_plan.count("Exchange ")) == (1, 1)
    assert not any("chart_observations" in file for file in training_df.inputFiles())


def test_forest_scoring_avoids_shuffle_regardless_of_pass_count(
    spark, capsys, monkeypatch
):
    feature_vector = array_to_vector(array(col("id") % 7 / 1, col("id") % 5 / 1))
    df = spark.range(200).select(
        "id",
        (col("id") % 7 > 2).cast("double").alias("label"),
        feature_vector.alias("features"),
    )
    subforests = [
        RandomForestClassifier(numTrees=2, maxDepth=2, seed=seed).fit(df)
        for seed in range(3)
    ]
    scored_dfs = [
        subforest.transform(df).withColumn("vote", vector_to_array("probability")[1])
        for subforest in subforests
    ]
    expected = [
        sum(scores) / 3
        for scores in zip(
            *(values(scored_df, "vote", order=["id"]) for scored_df in scored_dfs)
        )
    ]

    def explain_and_stage(input_df, original_stage=classifiers.stage):
        input_df.explain()
        return original_stage(input_df)

    monkeypatch.setattr(classifiers, "stage", explain_and_stage)
    for nodes_per_pass in (1, 1000):
        monkeypatch.setattr(classifiers, "_NODES_PER_PASS", nodes_per_pass)
        assert (
            values(
                classifiers.Forest(subforests).probabilities(df, ["id"]),
                "probability",
                order=["id"],
            )
            == expected
        )
        assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("query", [markets.reach_by_window, categories.content_leaders])
def test_summary_cleans_up_intermediate_staged_tables(spark, tiny_dir, query):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_folders = set(scratch_dir.iterdir())
    result_df = query(spark, tiny_dir)
    assert [
        pq.read_table(folder).num_rows
        for folder in set(scratch_dir.iterdir()) - existing_folders
    ] == [result_df.count()]
