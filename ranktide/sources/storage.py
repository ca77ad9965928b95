"""Shared storage utilities: marker files, listings and scratch space on any file system accessible to Spark."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Produces smaller files than Spark's default codec, Snappy.
PARQUET_COMPRESSION = "zstd"

# By default, the file stream source ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

Parameters = ParamSpec("Parameters")
Result = TypeVar("Result")

# Maps the folder name of each table staged in a scope to its cleanup callback.
_StagingScope = dict[str, Callable[[], None]]
_active_staging_scope: ContextVar[_StagingScope | None] = ContextVar(
    "staging_scope", default=None
)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a scratch table and return a DataFrame backed by it.

    Use this for results reused by several downstream steps. Unlike a cache, the table survives executor loss,
    still supports column pruning, and gives Spark an accurate size for join planning. It is deleted when the
    enclosing ``staging_scope`` exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    if (scope := _active_staging_scope.get()) is not None:
        scope[folder.rpartition("/")[2]] = partial(_delete_staged_folder, spark, folder)
    rows.write.mode("append").parquet(folder, compression=PARQUET_COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope() -> Iterator[_StagingScope]:
    """Delete the tables staged in a block or function on exit. Use for code that persists its own results."""
    scope: _StagingScope = {}
    token = _active_staging_scope.set(scope)
    try:
        yield scope
    finally:
        _active_staging_scope.reset(token)
        for cleanup in scope.values():
            cleanup()


def frees_scratch(
    function: Callable[Parameters, Result],
) -> Callable[Parameters, Result]:
    """Decorate a function to delete the tables it staged, except those its result depends on.

    The result must be a DataFrame or an object with DataFrame attributes. Retained tables move to the outer scope.
    """

    @wraps(function)
    def wrapper(*args: Parameters.args, **kwargs: Parameters.kwargs) -> Result:
        with staging_scope() as scope:
            result = function(*args, **kwargs)
            retained = (
                {
                    name: scope.pop(name)
                    for name in _find_scanned_folders(result)
                    if name in scope
                }
                if scope
                else {}
            )
        if (outer_scope := _active_staging_scope.get()) is not None:
            outer_scope.update(retained)
        return result

    return wrapper


def stores_result(
    function: Callable[Parameters, DataFrame],
) -> Callable[Parameters, DataFrame]:
    """Decorate a function to stage its result and delete its intermediates. Use for small results of large tables."""
    return frees_scratch(
        wraps(function)(lambda *args, **kwargs: stage(function(*args, **kwargs)))
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the session's checkpoint directory. It is deleted when the application ends."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/ranktide-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output root: ``output_dir``, created if missing, or a new scratch folder if it is None."""
    if output_dir is None:
        return create_scratch_folder(spark, "output")
    if not output_dir.strip():
        raise ValueError("The output location is empty.")
    file_system, path = _resolve_hadoop_path(spark, output_dir)
    if file_system.isFile(path) or not file_system.mkdirs(path):
        raise NotADirectoryError(
            f"The output location {output_dir} cannot be used as a folder."
        )
    return output_dir.rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a URI with scheme and authority, for readers that are unaware of Spark's default file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def write_note(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a marker or another small metadata file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a text file written by ``write_note``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(f"{location} does not exist.")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _delete_staged_folder(spark: SparkSession, staged_folder: str) -> None:
    """Delete a folder created by ``stage``."""
    file_system, path = _resolve_hadoop_path(spark, staged_folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def _find_scanned_folders(result: object) -> Iterator[str]:
    """Yield the names of the folders a result scans. ``DataFrame.inputFiles`` would miss scans in subqueries."""
    if not isinstance(result, DataFrame):
        for attribute in vars(result).values():
            yield from (
                _find_scanned_folders(attribute)
                if isinstance(attribute, DataFrame)
                else ()
            )
        return
    converters = result.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters

    def to_java_array(scala_seq):
        return converters.asJava(scala_seq).toArray()

    plan = result._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for query in (plan, *to_java_array(plan.subqueriesAll()))
        for leaf in to_java_array(query.collectLeaves())
    ]
    for relation in (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ):
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            yield from (
                path.getName()
                for path in to_java_array(relation.location().rootPaths().take(1))
            )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
