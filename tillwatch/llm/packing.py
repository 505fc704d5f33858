"""Pack tokenized documents into fixed-capacity training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split. Pieces are hash-partitioned into evenly sized shards, and Spark
sorts each shard by descending length. A task then streams the pieces into the best-fitting open sequence, so it
only keeps the open sequences in memory. Compared with a global packing, each shard wastes about half a sequence.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.llm.batches import (
    WorkerBroadcast,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.llm.word_memo import TOKEN_ID_DTYPE
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 4096
PIECES_PER_SHARD = 65_536
# A (doc_id, piece) key is salted across all shards once its rows exceed this fraction of a shard.
HOT_KEY_FRACTION = 1 / 16


def chunk_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length` and the binary `ids`. A null or empty text
    yields a single piece containing only the end-of-text token.
    """
    broadcast_encoder = WorkerBroadcast(documents.sparkSession, encoder)
    texts = documents.select(
        col(key).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    encoded = with_computed_columns(
        texts,
        col("text"),
        "ids binary",
        lambda values: [broadcast_encoder.value.encode(values)],
    )

    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    chunk_starts = sequence(lit(1), F.length("ids"), lit(capacity * bytes_per_id))
    chunks = transform(
        chunk_starts, lambda start: substring("ids", start, capacity * bytes_per_id)
    )
    return encoded.select("doc_id", posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / bytes_per_id).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Offsets are contiguous from 0. Ties in length are broken by `doc_id` and `piece`, so the result does not depend
    on input partitioning or row order. Duplicate rows are packed as separate pieces. Row position only affects
    shard assignment for hot keys, where very many rows share the same id (including null).
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    shard_col = temp_column_name("shard")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (shard_id, length) in enumerate(
                zip(batch[shard_col].to_pylist(), batch["length"].to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(capacity)
                bin_id, offset = packer.place(length)
                assignments[:, row] = bin_id * n_shards + shard_id, offset
            packed_batch = batch.drop_columns(shard_col).append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield packed_batch.append_column("offset", pa.array(assignments[1]))

    salted = _with_salt(pieces, shard_col, HOT_KEY_FRACTION * shard_pieces)
    partitioned = salted.withColumn(
        shard_col, pmod(shard_col, lit(n_shards))
    ).repartition(shard_col)
    sorted_pieces = partitioned.sortWithinPartitions(
        shard_col, desc("length"), "doc_id", "piece"
    )
    assignment_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    return sorted_pieces.mapInArrow(
        pack_partition, StructType(pieces.schema.fields + assignment_schema.fields)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated `ids`, `doc_ids` and `offsets` of its pieces, in offset order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _with_salt(pieces: DataFrame, salt_col: str, hot_key_threshold: float) -> DataFrame:
    """Add a pseudorandom bigint salt shared by at most `hot_key_threshold` pieces.

    Hot keys are salted by row position, which is stable across task retries because the input is checkpointed.
    """
    row_hash_col = temp_column_name("spare")
    count_col = temp_column_name("crowd")
    hashed = pieces.withColumn(salt_col, xxhash64("doc_id", "piece"))
    hot_keys = (
        hashed.groupBy(salt_col)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > hot_key_threshold)
    )
    flagged = join_lookup(
        hashed.withColumn(row_hash_col, xxhash64(monotonically_increasing_id())),
        hot_keys,
        [salt_col],
        "left",
    )
    return flagged.withColumn(salt_col, nvl2(count_col, row_hash_col, salt_col)).drop(
        row_hash_col, count_col
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree for logarithmic-time lookup.

    Leaf r is true if some bin has exactly r capacity remaining; an internal node is true if any leaf below it is.
    """

    def __init__(self, capacity: int) -> None:
        self.n_bins = 0
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)
        self._bins_with_room: dict[int, list[int]] = {}

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits in, opening a new bin if needed. Return the bin id and offset."""
        if size is None or not 1 <= size <= self._capacity:
            raise ValueError(
                f"a length of {size} does not fit a capacity of {self._capacity}"
            )
        remaining = self._least_room_from(size)
        if remaining is None:
            bin_id, remaining = self.n_bins, self._capacity
            self.n_bins += 1
        else:
            bin_id = self._bins_with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > size:
            self._bins_with_room.setdefault(remaining - size, []).append(bin_id)
            self._refresh(remaining - size)
        return bin_id, self._capacity - remaining

    def _least_room_from(self, size: int) -> int | None:
        node = self._first_leaf + size
        while not self._occupied[node]:
            # Move up while the node is a right child, then move to the next subtree on the right.
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._occupied[node] = bool(self._bins_with_room[remaining])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )
