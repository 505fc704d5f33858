"""Helpers for applying vectorized functions to a binary column in size-bounded batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Shared = TypeVar("Shared")

SLICE_BYTES = 2**21


class WorkerBroadcast(Generic[Shared]):
    """An object broadcast with its code. Each Python worker deserializes it once and caches it across tasks."""

    def __init__(self, spark: SparkSession, value: Shared) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Shared:
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache["pickled"])
        return cache["loaded"]


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int}"


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `compute` to slices of the binary `source` column.

    Only `source` is sent to Python, and only once however often the new columns are used. It must not contain nulls.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch):
                yield make_record_batch(
                    compute(batch[row_slice]), arrow_schema
                ).to_struct_array()

    result_col = temp_column_name("computed")
    # Wrapping the UDF in explode stops Catalyst from inlining it into downstream filters and projections.
    result_df = df.withColumn(result_col, explode(array(compute_udf(source))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def make_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_bounded_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes` bytes. A larger value gets its own slice and is not split."""
    _, offsets = to_byte_buffer(values)
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and `offsets` without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
