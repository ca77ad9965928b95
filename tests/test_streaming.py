"""Tests for streaming tables with late, duplicate and interrupted batches."""

import json
import os

import pyarrow.parquet as pq
import pytest

from ranktide.plans.collection_sql import FETCH_OUTCOMES
from ranktide.sources.ledgers import ChangedInputError
from ranktide.streaming import replay
from ranktide.streaming.live_tables import ArchivedObservations, FirstSnapshots
from tests.support.results import collect_records, run_sql, values
from tests.support.tables import timestamp_at, item, observation, write_tables


def test_ingests_late_arriving_files_from_nested_folders(spark, tmp_path):
    for hours, name in [(0, "window=00/new"), (-24 * 90, "late")]:
        path = (
            tmp_path / f"raw/trending/year=2025/month=01/day=06/region=US/{name}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps([item("a", hours)], indent=1))
        os.utime(path, (timestamp_at(hours).timestamp(),) * 2)
        ingested_df = replay.stream_archive_ingest(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert values(ingested_df, "fetch_timestamp") == [
        timestamp_at(-24 * 90),
        timestamp_at(0),
    ]


def test_deduplicates_valid_fetches_per_region_and_window(spark, awkward_dir):
    expected_windows = run_sql(
        awkward_dir,
        f"""SELECT region_code, window_start, list(fetch_id) AS candidates
            FROM ({FETCH_OUTCOMES}) WHERE fault IS NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    snapshots = collect_records(
        replay.stream_first_snapshot(spark, awkward_dir), "region_code", "window_start"
    )
    for window, row in zip(expected_windows, snapshots, strict=True):
        assert row["fetch_id"] in window["candidates"]
        assert row["skipped_fetches"] == len(window["candidates"]) - 1


def test_replaced_input_file_raises_error_with_file_name(spark, tmp_path):
    data_dir = write_tables(tmp_path, chart_observations=[observation("a", 0)])
    output_dir = f"{tmp_path}/output"
    for _ in range(2):
        assert values(
            replay.stream_window_counts(spark, data_dir, output_dir), "records_received"
        ) == [1]
    write_tables(
        tmp_path, chart_observations=[observation("a", hours) for hours in (0, 6, 12)]
    )
    with pytest.raises(ChangedInputError, match="chart_observations.parquet"):
        replay.stream_window_counts(spark, data_dir, output_dir)
