"""Streams of Arrow batches inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_UNPACK_CHUNK_ROWS = 64
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20


def map_records(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Run ``convert`` over the rows of each partition, as tuples that travel in Arrow batches of bounded size."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)
    return rows.mapInArrow(
        lambda batches: _iter_batches(convert(_iter_records(batches)), arrow_schema),
        result_type,
    )


def rebatch_by_key(
    batches: Batches, key: str, rows: int = 50_000
) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``key`` into tables of about ``rows`` rows, without dividing a key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group and sum(map(len, waiting)) + last_group >= rows:
            yield pa.Table.from_batches([*waiting, batch[:last_group]])
            waiting = [batch[last_group:]]
        else:
            waiting.append(batch)
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _UNPACK_CHUNK_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _UNPACK_CHUNK_ROWS).columns
                )
            )


def _iter_batches(records: Iterable[tuple], schema: pa.Schema) -> Batches:
    waiting, size = [], 0
    for record in records:
        waiting.append(record)
        size += sum(len(value) for value in record if type(value) in (str, bytes, list))
        if len(waiting) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield _to_record_batch(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield _to_record_batch(waiting, schema)


def _to_record_batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*records), schema)],
        schema,
    )
