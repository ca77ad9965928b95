"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranktide.sources.schemas import INPUT_TABLE_SCHEMAS
from ranktide.sources.storage import exists


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema.

    An explicit schema silently fills missing columns with nulls, so the stored columns are validated.
    """
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"The input table {path} does not exist.")
    df = spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, name)
    return df


def read_table_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet table maintained by a job, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(folder)
        if exists(spark, folder)
        else empty_table(spark, schema)
    )


def require_columns(df: DataFrame, expected_cols: Iterable[str], name: str) -> None:
    """Raise ``MissingColumnsError`` listing any expected columns missing from ``df``."""
    actual_cols = set(df.columns)
    missing_cols = [column for column in expected_cols if column not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{name} lacks the columns: {', '.join(missing_cols)}"
        )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
