"""Tests that jobs avoid unnecessary shuffles and storage."""

import gzip
import json
import re
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from ranktide.jobs import monitoring
from ranktide.operators import performance, quality
from ranktide.plans.inputs import load_history, load_observations
from ranktide.prediction import features
from ranktide.sources import history_table, sinks
from ranktide.sources.storage import stage
from ranktide.sources.tables import read_table
from tests.support.results import assert_same_table, values
from tests.support.spark import get_executed_plan, settings
from tests.support.tables import make_fetch, observation

# Stub model that returns fixed, synthetic predictions.
STUB_MODEL = SimpleNamespace(
    name="Constant",
    score=lambda df, passthrough_columns: df.selectExpr(
        *passthrough_columns, "0.75D AS probability", "1 AS prediction"
    ),
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def data(tables):
    rows = [
        observation("a", 0, 3),
        observation("a", 24, 1),
        *[observation("ended", 0, 2)] * 2,
    ]
    return tables(
        chart_observations=rows, chart_fetches=[make_fetch(1, hours=30, ids="ba")]
    )


def test_history_append_skips_shuffle_when_rows_fill_output_files(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(history_table, "_ROWS_PER_FILE", 2)
    history = history_table.HistoryTable(spark, str(tmp_path))
    observations_df = load_observations(spark, data)
    with patch.object(
        history_table, "partitioned_append", side_effect=AssertionError("shuffled")
    ):
        history.add_loaded(observations_df, 0)
    assert_same_table(
        history.read().select(observations_df.columns).toArrow(),
        observations_df.toArrow(),
    )


def test_partial_aggregates_store_sums_per_group_not_per_rank(spark, data):
    partial_aggregates_df = performance._compute_partial_aggregates(
        load_observations(spark, data), ["region_code"], ["average_rank"]
    )
    actual = values(partial_aggregates_df, "rank", "count", "average_rank_sum")
    assert actual == [(None, 0, 8), (1, 1, None), (2, 2, None), (3, 1, None)]


def test_training_dataset_joins_collection_dates_without_shuffle(spark, data, capsys):
    plan = get_executed_plan(
        features.training_dataset(load_history(spark, data)), capsys
    )
    assert not re.search(r"Exchange hashpartitioning\(\S*region_code", plan)


def test_duplicate_detection_groups_only_duplicated_rows(spark, data):
    with patch.object(quality, "attach", wraps=quality.attach) as attach_spy:
        duplicates_df = quality.duplicate_observations(stage(load_history(spark, data)))
    assert values(attach_spy.call_args.args[0], "id") == ["ended"] * 2
    assert values(duplicates_df, "is_extra", "copies", "duplicate_pct") == [
        (False, 2, 50),
        (True, 2, 50),
    ]


def test_monitoring_builds_full_history_only_for_videos_in_monitored_period(
    spark, data, monkeypatch
):
    captured_rows = []

    def video_history_spy(observations_df, build_history=monitoring.video_history):
        captured_rows.extend(values(observations_df, "id", "trending_rank"))
        return build_history(observations_df)

    monkeypatch.setattr(monitoring, "saved_model", lambda *args: STUB_MODEL)
    monkeypatch.setattr(monitoring, "video_history", video_history_spy)
    monitoring.monitor_predictions(spark, data)
    assert captured_rows == [("a", 1), ("a", 3)]


def test_written_tables_are_compressed_with_zstandard(spark, tmp_path):
    df = spark.range(4, numPartitions=1).selectExpr("id", "0 AS day")
    sinks.write_partitioned(
        sinks.write_table(df, f"{tmp_path}/plain"), f"{tmp_path}/daily", "day"
    )
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 2
