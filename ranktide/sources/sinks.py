"""Parquet, JSON and CSV writers for job results, with matching readers."""

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, transform, when
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from ranktide.sources.storage import (
    PARQUET_COMPRESSION,
    exists,
    read_text_file,
    write_note,
)

# Keep null fields, and write timestamps as ISO 8601 strings in UTC with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180 quoting without trimming: titles contain quotes, commas, newlines and leading or trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": JSON_OPTIONS["timeZone"],
    "timestampFormat": JSON_OPTIONS["timestampFormat"],
}

_SCHEMA_FILE = "_schema"


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(folder, compression=PARQUET_COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitioned(rows: DataFrame, folder: str, column: str) -> DataFrame:
    """Like ``write_table``, but partitioned by ``column``. The schema file is written last as a completion marker."""
    writer = rows.hint("rebalance", column).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(
        folder, mode="overwrite", partitionBy=column, compression=PARQUET_COMPRESSION
    )
    write_note(rows.sparkSession, f"{folder}/{_SCHEMA_FILE}", rows.schema.json())
    return read_partitioned(rows.sparkSession, folder)


def read_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_partitioned``, even if empty. Raise if the write did not complete."""
    schema = _read_stored_schema(spark, folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append writer that is safe to use even if an earlier application crashed mid-write.

    Hadoop's committer publishes all committed task files under its attempt ID, which is normally 0 for every
    job. With a random attempt ID, it discards the failed job's files instead of publishing them.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def append_missing(rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Append one row per key not already in the Parquet table, so reruns are idempotent."""
    spark = rows.sparkSession
    rows = rows.dropDuplicates(list(keys))
    if exists(spark, folder):
        stored_df = spark.read.schema(rows.schema).parquet(folder)
        rows = rows.join(stored_df, list(keys), "anti").select(rows.columns)
    create_append_writer(rows).parquet(folder)


def partitioned_append(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Create a writer that appends to a partitioned table.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    return create_append_writer(rows.hint("rebalance", *partition_by)).partitionBy(
        *partition_by
    )


def write_json(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Overwrite a folder with UTF-8 JSON Lines and return a DataFrame backed by the written files.

    NaN and infinity are not valid JSON and are written as null. The schema file is written last, so it also
    serves as a completion marker.
    """
    sanitized_cols = {
        field.name: _nullify_non_finite(col(field.name), field.dataType)
        for field in rows.schema
        if _contains_floats(field.dataType)
    }
    rows.withColumns(sanitized_cols).write.mode("overwrite").options(
        **JSON_OPTIONS
    ).json(folder, compression=compression)
    write_note(rows.sparkSession, f"{folder}/{_SCHEMA_FILE}", rows.schema.json())
    return read_json(rows.sparkSession, folder)


def read_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_json`` using its stored schema. Raise if the write did not complete."""
    return (
        spark.read.schema(_read_stored_schema(spark, folder))
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(folder)
    )


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with CSV files, including headers, and return a DataFrame backed by them.

    CSV does not support arrays or structs, so these are serialized as JSON strings.
    """
    nested_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | StructType)
    ]
    flat_df = rows.withColumns(
        {name: to_json(name, JSON_OPTIONS) for name in nested_cols}
    )
    flat_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)
    return read_csv(rows.sparkSession, folder, flat_df.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. An unquoted empty field is null; a quoted one is an empty string."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", nullValue="\0")
        .csv(folder)
    )


def _read_stored_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(
        json.loads(read_text_file(spark, f"{folder}/{_SCHEMA_FILE}"))
    )


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, DoubleType | FloatType)


def _nullify_non_finite(value: Column, data_type: DataType) -> Column:
    """Replace NaN and infinity with null, recursing into arrays and structs."""
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _nullify_non_finite(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < float("inf"), value)
