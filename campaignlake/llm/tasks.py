"""Helpers for running Python functions over Arrow batches in Spark tasks with bounded memory."""

import functools
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campaignlake.shipping import ship_library

type Batches = Iterator[pa.RecordBatch]

# An output batch is flushed at this many rows, or at this many bytes of string and binary values.
BATCH_ROWS = 2048
BATCH_BYTES = 4 << 20

# Python workers share off-heap memory with the executor's buffers, so these settings keep the buffers small.
_SMALL_BUFFER_CONF = {
    # Several copies of each input batch are held in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    # Each vectored read thread retains a buffer as large as a column chunk.
    "parquet.hadoop.vectored.io.enabled": False,
}
_STEP_CACHES = []


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. Each call is one step for ``cached_for_step``.

    Also applies any small-buffer settings that are not already configured on the session.
    """
    spark, step_id = df.sparkSession, uuid.uuid4().hex
    ship_library(spark)
    for name, value in _SMALL_BUFFER_CONF.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)

    def process_partition(batches: Batches) -> Batches:
        _clear_caches_on_step_change(step_id)
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition as tuples, transferring input and output in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: _iter_batches(func(_iter_rows(batches)), arrow_schema),
        schema,
    )


def cached_for_step[Function: Callable](func: Function) -> Function:
    """Cache a function's results across tasks in a Python worker, until the worker runs a different step."""
    _STEP_CACHES.append(cached := functools.cache(func))
    return cached


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


@functools.lru_cache(maxsize=1)
def _clear_caches_on_step_change(step_id: str) -> None:
    """Clear the step caches. Spark reuses Python workers, so cached data would otherwise accumulate across steps."""
    for cached in _STEP_CACHES:
        cached.cache_clear()


def _iter_rows(batches: Batches, slice_rows: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, slice_rows):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, slice_rows).columns
                ),
                strict=True,
            )


def _iter_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if len(buffer) >= BATCH_ROWS or buffer_bytes >= BATCH_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values, data_type) for values, data_type in columns], schema=schema
    )
