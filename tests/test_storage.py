"""Tests for scratch storage, sinks and batch tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ranktide.concurrency import map_concurrently
from ranktide.sources import sinks
from ranktide.sources.storage import (
    frees_scratch,
    qualify_uri,
    create_scratch_folder,
    resolve_output_folder,
    stage,
    staging_scope,
)
from tests.support.results import collect_records, values
from tests.support.stops import SimulatedCrashError, crash_before_marker
from tests.support.tables import timestamp_at


def get_table_folder(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_stage_writes_to_checkpoint_dir(spark):
    (file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_staging_scope_deletes_only_tables_staged_within_it(spark):
    existing_folder = get_table_folder(stage(spark.range(1)))
    with staging_scope():
        scoped_folders = map_concurrently(
            spark, lambda size: get_table_folder(stage(spark.range(size))), [1, 2]
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and get_table_folder(stage(spark.range(1))).exists()


def test_frees_scratch_retains_only_staged_tables_referenced_by_result(spark):
    folders = {}

    @frees_scratch
    def count_twice():
        source_df = stage(spark.range(10))
        direct_df = stage(source_df.groupBy().count())
        subquery_df = stage(source_df.groupBy().count())
        folders.update(
            large=get_table_folder(source_df),
            direct=get_table_folder(direct_df),
            in_subquery=get_table_folder(subquery_df),
        )
        return direct_df.withColumn("again", subquery_df.scalar())

    with staging_scope():
        assert values(count_twice(), "count", "again") == [(10, 10)]
        assert [name for name, folder in folders.items() if folder.exists()] == [
            "direct",
            "in_subquery",
        ]
    assert not any(folder.exists() for folder in folders.values())


def test_qualify_uri_adds_filesystem_scheme(spark, tmp_path):
    assert qualify_uri(spark, f"{tmp_path}/a b") == (tmp_path / "a b").as_uri()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )


def test_resolve_output_folder_rejects_existing_file(spark, tmp_path):
    (tmp_path / "taken").write_text("keep me")
    with pytest.raises(NotADirectoryError):
        resolve_output_folder(spark, str(tmp_path / "taken"))


def test_json_writes_non_finite_numbers_as_null_and_preserves_microseconds(
    spark, tmp_path
):
    df = spark.sql(
        """SELECT double('NaN') AS a, array(struct(double('-inf') AS b, 0.5D AS c)) AS nested,
                  string(NULL) AS text, TIMESTAMP '2025-01-06T00:00:00.000001Z' AS time"""
    )
    written_df = sinks.write_json(df, f"{tmp_path}/rows")
    (file,) = (tmp_path / "rows").glob("*.json")
    expected = {"a": None, "nested": [{"b": None, "c": 0.5}], "text": None}
    assert json.loads(file.read_text()) == {
        **expected,
        "time": "2025-01-06T00:00:00.000001Z",
    }
    assert collect_records(written_df) == [
        {**expected, "time": timestamp_at(0).replace(microsecond=1)}
    ]


def test_read_json_rejects_incomplete_write(spark, tmp_path):
    sinks.write_json(spark.range(1), f"{tmp_path}/rows")
    with crash_before_marker(sinks, "_schema"), pytest.raises(SimulatedCrashError):
        sinks.write_json(spark.range(2), f"{tmp_path}/rows")
    with pytest.raises(FileNotFoundError):
        sinks.read_json(spark, f"{tmp_path}/rows")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        "#1 \U0001f600",
    ]
    df = spark.createDataFrame(pa.table({"text": texts, "number": range(len(texts))}))
    assert (
        values(sinks.write_csv(df, f"{tmp_path}/rows"), "text", order=["number"])
        == texts
    )


def test_csv_serializes_arrays_as_json(spark, tmp_path):
    df = spark.sql("SELECT array('a', 'b,c') AS ids")
    assert values(sinks.write_csv(df, f"{tmp_path}/rows"), "ids") == ['["a","b,c"]']
