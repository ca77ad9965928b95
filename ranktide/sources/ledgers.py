"""Ledgers that track what a job has ingested, for incremental reads and input change detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ranktide.sources.sinks import create_append_writer
from ranktide.sources.storage import stage
from ranktide.sources.tables import read_table_or_empty

FILE_VERSIONS_SCHEMA = "path string, size bigint, modified timestamp"

# Up to this many values are inlined as an IN filter, which enables file skipping. Larger sets use a semi join.
_MAX_IN_LIST_VALUES = 5_000


class ChangedInputError(ValueError):
    """A previously ingested input file has been replaced or removed."""


@dataclass(frozen=True)
class Ledger:
    """A persistent, append-only set of entries."""

    spark: SparkSession
    folder: str
    schema: str

    def read(self) -> DataFrame:
        """Read all entries."""
        return read_table_or_empty(self.spark, self.folder, self.schema)

    def unrecorded(self, entries_df: DataFrame) -> DataFrame:
        """Materialize and return the distinct entries that are not yet in the ledger."""
        return stage(entries_df.subtract(self.read()))

    def record(self, entries_df: DataFrame) -> None:
        """Append entries to the ledger."""
        if not entries_df.isEmpty():
            create_append_writer(entries_df.hint("rebalance")).parquet(self.folder)


def list_file_versions(spark: SparkSession, location: str) -> DataFrame:
    """List the path, size and modification time of a file, or of all files under a folder, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files_df.selectExpr(
        "_metadata.file_path AS path", "length AS size", "modificationTime AS modified"
    )


def filter_by_values(df: DataFrame, column: Column, values_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value is in ``values_df``, a materialized single-column table."""
    if values_df.count() <= _MAX_IN_LIST_VALUES:
        return df.filter(column.isin([value for (value,) in values_df.collect()]))
    return df.join(values_df.toDF("_wanted"), column == col("_wanted"), "semi")


def require_unchanged(
    ledger: Ledger, current_files_df: DataFrame, files_may_expire: bool
) -> None:
    """Record input file versions. Raise if a recorded file was replaced, or removed without ``files_may_expire``."""
    changed_df = ledger.read().subtract(current_files_df)
    if changed_file := (
        changed_df.join(current_files_df, "path", "semi")
        if files_may_expire
        else changed_df
    ).first():
        raise ChangedInputError(
            f"{changed_file.path} was replaced or removed after it had been read. "
            "Deliver new rows as new files, or start again with another output folder."
        )
    ledger.record(current_files_df.subtract(ledger.read()))
