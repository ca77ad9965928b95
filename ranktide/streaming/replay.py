"""Jobs that replay the input tables into the live tables. Each takes ``(spark, data_dir, output_dir)``.

Each job streams an input table's files in micro-batches of at most ``batch_bytes`` (but at least one file) and
returns the live table once it has caught up. A rerun with the same ``output_dir`` ingests only newly added files.

A stream cannot retract ingested data, so if a file has been replaced or removed, the job fails and reports its path.
Set ``files_may_expire`` to allow removals for inputs with a retention policy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranktide.plans.inputs import has_archive_tree
from ranktide.sources.archive import ARCHIVE_PREFIX, stream_archive_folder
from ranktide.sources.ledgers import (
    FILE_VERSIONS_SCHEMA,
    Ledger,
    list_file_versions,
    require_unchanged,
)
from ranktide.sources.storage import (
    UNLIMITED_FILE_AGE_OPTIONS,
    is_file,
    resolve_output_folder,
)
from ranktide.sources.tables import require_columns, table_path
from ranktide.streaming.live_tables import (
    ArchivedObservations,
    FirstSnapshots,
    GapAlerts,
    LatestStates,
    LiveTable,
    WindowCounts,
)

BATCH_BYTES = 16 << 30


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_may_expire: bool = False,
) -> DataFrame:
    """Append snapshot items to a live table as files arrive in the input table or the archive directory tree."""
    live_table = ArchivedObservations(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_observations"
    )
    if not has_archive_tree(spark, data_dir):
        return _ingest_parquet_stream(
            spark,
            live_table,
            table_path(data_dir, "snapshot_files"),
            batch_bytes,
            files_may_expire,
        )
    snapshot_files_df = list_file_versions(
        spark, f"{data_dir}/{ARCHIVE_PREFIX}"
    ).filter("endswith(path, '.json')")
    return _run_stream(
        live_table,
        stream_archive_folder(spark, data_dir, batch_bytes),
        snapshot_files_df,
        files_may_expire,
    )


def stream_first_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_may_expire: bool = False,
) -> DataFrame:
    """Store the first valid fetch per market and window as fetches arrive."""
    live_table = FirstSnapshots(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_snapshots"
    )
    return _ingest_parquet_stream(
        spark,
        live_table,
        table_path(data_dir, "chart_fetches"),
        batch_bytes,
        files_may_expire,
    )


def stream_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_may_expire: bool = False,
) -> DataFrame:
    """Count records per market and window as observations arrive."""
    live_table = WindowCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_window_counts"
    )
    return _ingest_parquet_stream(
        spark,
        live_table,
        table_path(data_dir, "chart_observations"),
        batch_bytes,
        files_may_expire,
    )


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_may_expire: bool = False,
) -> DataFrame:
    """Update the state of each video and market as observations arrive."""
    live_table = LatestStates(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_states"
    )
    return _ingest_parquet_stream(
        spark,
        live_table,
        table_path(data_dir, "chart_observations"),
        batch_bytes,
        files_may_expire,
    )


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    files_may_expire: bool = False,
) -> DataFrame:
    """Create and update outage alerts as observations arrive."""
    live_table = GapAlerts(
        spark, f"{resolve_output_folder(spark, output_dir)}/live_gap_alerts"
    )
    return _ingest_parquet_stream(
        spark,
        live_table,
        table_path(data_dir, "chart_observations"),
        batch_bytes,
        files_may_expire,
    )


def _ingest_parquet_stream(
    spark: SparkSession,
    live_table: LiveTable,
    source_path: str,
    batch_bytes: int,
    files_may_expire: bool,
) -> DataFrame:
    """Stream a Parquet table into a live table, reading the source files in place."""
    files_df = list_file_versions(spark, source_path)
    if not files_df.isEmpty():
        require_columns(
            spark.read.parquet(source_path),
            StructType.fromDDL(live_table.INPUT_SCHEMA).names,
            source_path,
        )
    # The file stream source only accepts folders and globs, so a single file needs a glob that matches only itself.
    pattern = (
        f"{source_path[:-1]}[{source_path[-1]}]"
        if is_file(spark, source_path)
        else source_path
    )
    reader = spark.readStream.schema(live_table.INPUT_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return _run_stream(live_table, reader.parquet(pattern), files_df, files_may_expire)


def _run_stream(
    live_table: LiveTable,
    stream_df: DataFrame,
    files_df: DataFrame,
    files_may_expire: bool,
) -> DataFrame:
    require_unchanged(
        Ledger(
            files_df.sparkSession,
            f"{live_table.folder}/input_files",
            FILE_VERSIONS_SCHEMA,
        ),
        files_df,
        files_may_expire,
    )
    live_table.start(stream_df).awaitTermination()
    return live_table.read()
