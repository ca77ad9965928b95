"""Input loaders for queries and jobs.

A ``data_dir`` normally contains the input tables. If one is missing, the loaders fall back to the equivalent job
output when it exists. Observations are read from the first available source:

1. the ``chart_observations`` table;
2. ``history/``, maintained by the merge and collection jobs;
3. ``video_history/``, written by ``build_intelligence``;
4. the snapshot archive, as a table or a directory tree.
"""

from pyspark.sql import DataFrame, SparkSession

from ranktide.domain import VIDEO_REGION_KEY
from ranktide.operators.cleaning import CLEAN_COLUMNS, mark_as_typed, clean_observations
from ranktide.operators.momentum import video_history
from ranktide.operators.snapshots import (
    compute_raw_snapshot_sizes,
    compute_snapshot_sizes,
)
from ranktide.prediction.experiment import Experiment
from ranktide.prediction.features import training_dataset
from ranktide.sources.archive import (
    ARCHIVE_PREFIX,
    filter_archived_items,
    assign_observation_ids,
    parse_files,
    read_archive_folder,
    video_fields,
)
from ranktide.sources.audit_log import AUDIT_FOLDER, read_audit_log
from ranktide.sources.history_table import HistoryTable
from ranktide.sources.sinks import read_partitioned
from ranktide.sources.storage import exists, frees_scratch, stage
from ranktide.sources.tables import has_table, read_table

VIDEO_HISTORY = "video_history"

_RAW_HISTORY = "chart_observations"


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed observations."""
    if _uses_precomputed_history(spark, data_dir):
        return load_history(spark, data_dir).select(*CLEAN_COLUMNS)
    return load_source_observations(spark, data_dir)


def load_source_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed observations from their source, ignoring any precomputed video history."""
    if not has_table(spark, data_dir, _RAW_HISTORY):
        if (history_table := HistoryTable(spark, data_dir)).is_stored:
            return history_table.read().select(*CLEAN_COLUMNS)
        if has_archive(spark, data_dir):
            items = filter_archived_items(load_parsed_archive(spark, data_dir)).dropna(
                subset=VIDEO_REGION_KEY
            )
            return assign_observation_ids(stage(items)).select(*CLEAN_COLUMNS)
    return clean_observations(read_table(spark, data_dir, _RAW_HISTORY))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed observations with their momentum metrics."""
    if _uses_precomputed_history(spark, data_dir):
        return mark_as_typed(read_partitioned(spark, f"{data_dir}/{VIDEO_HISTORY}"))
    return video_history(load_source_observations(spark, data_dir))


def load_snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each snapshot."""
    if has_table(spark, data_dir, _RAW_HISTORY):
        return compute_raw_snapshot_sizes(read_table(spark, data_dir, _RAW_HISTORY))
    return compute_snapshot_sizes(load_observations(spark, data_dir))


@frees_scratch
def load_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Build an experiment from the labelled dataset, split by date."""
    return Experiment(stage(training_dataset(load_history(spark, data_dir))))


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive from the ``snapshot_files`` table, falling back to the snapshot directory tree."""
    if has_archive_tree(spark, data_dir):
        return read_archive_folder(spark, data_dir)
    return read_table(spark, data_dir, "snapshot_files")


def load_parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive into item rows, retaining files that have no items."""
    return parse_files(
        load_snapshot_files(spark, data_dir),
        keys_may_repeat=not has_archive_tree(spark, data_dir),
    )


def load_archived_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive with video text fields. Redelivered files are not deduplicated, to avoid a shuffle."""
    return parse_files(
        load_snapshot_files(spark, data_dir), keys_may_repeat=False, fields=video_fields
    )


def load_run_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit records from the ``run_audits`` table, falling back to the JSON audit log."""
    if _is_replaced_by_folder(spark, data_dir, "run_audits", AUDIT_FOLDER):
        return read_audit_log(spark, data_dir)
    return read_table(spark, data_dir, "run_audits")


def has_archive(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the archive exists as either a table or a directory tree."""
    return has_table(spark, data_dir, "snapshot_files") or has_archive_tree(
        spark, data_dir
    )


def has_archive_tree(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the archive exists as a directory tree and not as a table."""
    return _is_replaced_by_folder(spark, data_dir, "snapshot_files", ARCHIVE_PREFIX)


def _uses_precomputed_history(spark: SparkSession, data_dir: str) -> bool:
    return (
        _is_replaced_by_folder(spark, data_dir, _RAW_HISTORY, VIDEO_HISTORY)
        and not HistoryTable(spark, data_dir).is_stored
    )


def _is_replaced_by_folder(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> bool:
    return exists(spark, f"{data_dir}/{folder}") and not has_table(
        spark, data_dir, table
    )
