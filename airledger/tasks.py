"""Helpers for running I/O, such as HTTP requests and file reads, inside Spark tasks."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Records = Iterator[dict]

# Keep batches small: rows use several times more memory as Python objects than in Arrow.
_BATCH_ROWS = 1_000
_BATCH_BYTES = 2 * 2**20
_TASK_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 256 * 2**10


def extended(schema: StructType, added: str) -> StructType:
    """Return `schema` with the columns from the DDL string `added` appended."""
    return StructType(schema.fields + StructType.fromDDL(added).fields)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Records:
    for batch in filter(len, batches):
        slice_rows = max(
            1, min(_BATCH_ROWS, _BATCH_BYTES * len(batch) // max(batch.nbytes, 1))
        )
        for start in range(0, len(batch), slice_rows):
            yield from batch.slice(start, slice_rows).to_pylist()


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition, with input and output rows as dicts. Missing keys become null.

    Only a few megabytes of input or output are buffered at a time, regardless of partition size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(_iter_records(batches)):
            buffer.append(record)
            buffer_size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (bytes, str))
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_exactly(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition into exactly `tasks` partitions (default: one per core), even for small inputs.

    Spark optimizes away a repartition on the keys of a preceding aggregation, then coalesces the
    small partitions. Partitioning on a hash of the keys prevents this.
    """
    return df.repartition(tasks or get_default_parallelism(df), F.xxhash64(*keys))


def repartition_by_size(files_df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition a file listing, scaling the partition count with the total file size."""
    total_bytes = files_df.agg(F.sum(size_bytes + _OPEN_COST_BYTES)).first()[0] or 0
    return files_df.repartition(
        max(get_default_parallelism(files_df), math.ceil(total_bytes / _TASK_BYTES))
    )
