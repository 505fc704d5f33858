"""Serialize points into binary batches so they can be routed to blocks in bulk instead of row by row.

Spark spends a few microseconds on every row it shuffles and passes to Python, which would outweigh the distance
computations. A payload (the `parcel` column) packs up to about a thousand points for the same block into one row.

A tile is a large payload that is materialized once. Tasks that need the same points all read the same tile,
so only one copy is stored on disk instead of one shuffled copy per task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.arrays import group_indices_by_key
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PARCEL_ROWS = 1024
PAYLOADS_PER_BATCH = 64

# The last tile of a partition may be up to 50% larger, to avoid processing a small remainder as its own tile.
TILE_ROWS = 100_000
MIN_TILE_ROWS = 2**12

# Maps a batch of points to parallel arrays of row indices and destination block ids.
BlockRouter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def serialize_by_block(points: DataFrame, router: BlockRouter) -> DataFrame:
    """Serialize points into rows of a destination `block` and a binary payload (`parcel`)."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, block_ids = router(batch)
            payload_rows = (
                _build_payload_row(block, batch.take(row_indices[positions]))
                for block, positions in group_indices_by_key(block_ids, PARCEL_ROWS)
            )
            while chunk := list(islice(payload_rows, PAYLOADS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk)

    return points.mapInArrow(serialize_partition, "block bigint, parcel binary")


def choose_tile_partition_count(spark: SparkSession, n_points: int) -> int:
    """Choose enough partitions that each holds only a few tiles and their cross join uses every core."""
    partitions_for_cores = min(
        math.sqrt(2 * spark.sparkContext.defaultParallelism), n_points / MIN_TILE_ROWS
    )
    return math.ceil(max(n_points / TILE_ROWS, partitions_for_cores, 1))


def serialize_tiles(points: DataFrame) -> DataFrame:
    """Serialize the points of each partition into rows with a single `tile` column, preserving their order."""
    tile_rows = TILE_ROWS

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = None
        for table in map(pa.table, batches):
            buffered = pa.concat_tables([buffered, table]) if buffered else table
            while len(buffered) > 1.5 * tile_rows:
                yield pa.record_batch(
                    {"tile": [serialize_points(buffered[:tile_rows])]}
                )
                buffered = buffered[tile_rows:]
        if buffered:
            yield pa.record_batch({"tile": [serialize_points(buffered)]})

    return points.mapInArrow(serialize_partition, "tile binary")


def cross_join_tiles(left_tiles: DataFrame, right_tiles: DataFrame) -> DataFrame:
    """Cross join two materialized DataFrames without a shuffle or a broadcast.

    Each task holds one partition of `right_tiles` in memory.
    """
    return left_tiles.crossJoin(right_tiles.hint("shuffle_replicate_nl"))


def serialize_points(points: pa.Table) -> bytes:
    """Serialize points into a single Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, points.schema) as writer:
        writer.write_table(points.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_points(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Arrow IPC payloads into a single table of points."""
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
    )


def _build_payload_row(block: int, points: pa.RecordBatch) -> dict:
    return {"block": block, "parcel": serialize_points(pa.table(points))}
