"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

A store is a directory of three Parquet tables, so it works on any file system that Spark can write to.

- `dictionary`: one row with the trained dictionary, its SHA-256 and the bytes per id (2 or 4, little-endian).
- `blocks`: the documents, globally sorted by ascending id. Each row holds the concatenated frames of a few
  hundred documents, the hash of their dictionary, and an offset index that locates each frame.
- `shards`: for each file of blocks, the total token count of all preceding files. It is written last, so its
  presence marks the store as complete.

Reading one document decompresses only one frame.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.errors import InputError
from tillwatch.functions.draws import random_uniform
from tillwatch.llm.batches import (
    WorkerBroadcast,
    iter_bounded_slices,
    sizes_to_offsets,
    to_utf8_bytes,
)
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.llm.word_memo import TOKEN_ID_DTYPE
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.ordering import with_running_totals
from tillwatch.runtime import register_pickle_by_value, records_to_df
from tillwatch.sources.folders import HadoopPath

register_pickle_by_value(__name__)

DICTIONARY_BYTES = 2**16
TRAINING_DOCUMENTS = 2000
# Train on short documents only; longer ones have enough context to compress well without a dictionary.
TRAINING_TEXT_BYTES = 2**13
BLOCK_TEXT_BYTES = 2**21
ROW_GROUP_BYTES = 2**23
COMPRESSION_LEVEL = 3

DICTIONARY_SCHEMA = "sha256 string, content binary, id_bytes int"
BLOCK_SCHEMA = (
    "shard int, first_id bigint, last_id bigint, n_tokens bigint, dictionary_sha256 string, "
    "doc_ids array<bigint>, byte_offsets array<int>, token_offsets array<bigint>, frames binary"
)


@dataclass(frozen=True)
class FrameCodec:
    """Converts a document's token ids to and from one frame. An empty `dictionary` means plain zstandard."""

    dictionary: bytes
    id_bytes: int

    @classmethod
    def train(cls, documents: Iterable[bytes], max_token_id: int) -> "FrameCodec":
        """Train a dictionary on tokenized documents, falling back to an empty one if there is too little data."""
        plain_codec = cls(b"", 2 if max_token_id < 2**16 else 4)
        try:
            trained_dict = zstandard.train_dictionary(
                DICTIONARY_BYTES,
                [plain_codec.serialize(ids) for ids in documents],
                k=256,
                d=6,
                level=COMPRESSION_LEVEL,
            )
        except zstandard.ZstdError:
            return plain_codec
        return cls(trained_dict.as_bytes(), plain_codec.id_bytes)

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def serialize(self, ids: bytes) -> bytes:
        """Convert 32-bit token ids to the storage width."""
        return np.frombuffer(ids, TOKEN_ID_DTYPE).astype(f"<u{self.id_bytes}").tobytes()

    def compress(self, documents: Iterable[bytes]) -> list[bytes]:
        """Compress each document into one checksummed frame."""
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=self._loaded(), write_checksum=True
        )
        return [compressor.compress(self.serialize(ids)) for ids in documents]

    def decompress(self, frames: Iterable[bytes]) -> list[bytes]:
        """Decompress each frame into 32-bit token ids."""
        decompressed = map(
            zstandard.ZstdDecompressor(dict_data=self._loaded()).decompress, frames
        )
        return [
            np.frombuffer(ids, f"<u{self.id_bytes}").astype(TOKEN_ID_DTYPE).tobytes()
            for ids in decompressed
        ]

    def _loaded(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_token_store(
    documents: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> None:
    """Tokenize every document and write a new store at `path`, which must not already contain one.

    The dictionary is trained on at most `training_documents` short documents. Null ids sort first, and rows with
    duplicate ids are all stored, ordered by the XXH64 of their text. Null or empty text encodes to just the end id.
    """
    spark = documents.sparkSession
    broadcast_encoder = WorkerBroadcast(spark, encoder)
    texts = documents.select(
        col(key).cast("bigint").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )

    codec = FrameCodec.train(
        _sample_training_ids(texts, encoder, training_documents), encoder.highest_id
    )
    header = {
        "sha256": codec.sha256,
        "content": codec.dictionary,
        "id_bytes": codec.id_bytes,
    }
    records_to_df(spark, [header], DICTIONARY_SCHEMA).write.parquet(
        f"{path}/dictionary"
    )

    blocks_df = _build_blocks(_sort_texts(texts), broadcast_encoder, codec)
    write_options = {
        "compression": "none",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    blocks_df.write.options(**write_options).parquet(f"{path}/blocks")

    shard_sizes_df = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    offsets_df = with_running_totals(
        shard_sizes_df, [], ["shard"], {"end": col("n_tokens")}
    )
    offsets_df.select(
        "shard", (col("end") - col("n_tokens")).alias("shard_start")
    ).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens`, `frame_bytes` and binary `ids` for each document.

    `between` filters to an inclusive range of document ids; other row groups are skipped and other frames are not
    decompressed. An incomplete store raises `InputError`, and a block written with another dictionary fails the job.
    """
    if not HadoopPath(spark, f"{path}/shards/_SUCCESS").exists():
        raise InputError(f"there is no complete token store at {path}")
    header = spark.read.parquet(f"{path}/dictionary").first()
    codec = FrameCodec(bytes(header.content), header.id_bytes)

    blocks_df = _read_blocks(spark, path)
    if between:
        blocks_df = blocks_df.where(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )
    blocks_df = join_lookup(
        blocks_df, spark.read.parquet(f"{path}/shards"), ["shard"], row_bytes=32
    )

    mismatch_error = raise_error(
        lit(f"a block of {path} was compressed with another dictionary")
    )
    validated_doc_ids = when(
        col("dictionary_sha256") == codec.sha256, col("doc_ids")
    ).otherwise(mismatch_error)
    byte_offsets = col("byte_offsets")
    token_offsets = col("token_offsets")
    entries = transform(
        validated_doc_ids,
        lambda doc_id, i: struct(
            doc_id.alias("doc_id"),
            (col("shard_start") + token_offsets[i]).alias("start"),
            (token_offsets[i + 1] - token_offsets[i]).alias("n_tokens"),
            (byte_offsets[i + 1] - byte_offsets[i]).alias("frame_bytes"),
            byte_offsets[i].alias("byte_offset"),
        ),
    )
    if between:
        entries = F.filter(entries, lambda entry: entry["doc_id"].between(*between))

    def decompress_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_entries, frames in zip(batch["entries"], batch["frames"]):
                rows = pa.RecordBatch.from_struct_array(block_entries.values)
                byte_ranges = zip(
                    rows["byte_offset"].to_pylist(), rows["frame_bytes"].to_pylist()
                )
                ids = codec.decompress(
                    frames.as_buffer().slice(offset, size)
                    for offset, size in byte_ranges
                )
                yield rows.drop_columns("byte_offset").append_column(
                    "ids", pa.array(ids, pa.binary())
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, frame_bytes int, ids binary"
    return blocks_df.select(entries.alias("entries"), "frames").mapInArrow(
        decompress_blocks, schema
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _sample_training_ids(
    texts: DataFrame, encoder: DocumentEncoder, limit: int
) -> list[bytes]:
    short_texts_df = texts.where(length("text") <= TRAINING_TEXT_BYTES)
    sample_rows = bounded_sample(
        short_texts_df, random_uniform("dictionary", "doc_id", "text"), limit
    ).collect()
    return encoder.encode(
        pa.array([row.text for row in sample_rows], pa.binary())
    ).to_pylist()


def _sort_texts(texts: DataFrame) -> DataFrame:
    """Range-partition and sort the texts. Boundaries can split an id, or duplicates from different input partitions."""
    keyed_df = texts.withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange("doc_id", "digest", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "digest").select(
        "doc_id", "text"
    )


def _build_blocks(
    sorted_df: DataFrame, encoder: WorkerBroadcast[DocumentEncoder], codec: FrameCodec
) -> DataFrame:
    """Encode each partition of sorted texts as one shard of blocks. Token offsets are relative to the shard start."""
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_token_offset = 0
        for batch in batches:
            for block_slice in iter_bounded_slices(batch["text"], BLOCK_TEXT_BYTES):
                doc_ids = batch["doc_id"][block_slice].to_pylist()
                encoded_docs = encoder.value.encode(
                    batch["text"][block_slice]
                ).to_pylist()
                frames = codec.compress(encoded_docs)
                token_offsets = sizes_to_offsets(
                    [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded_docs]
                )
                block = {
                    "shard": TaskContext.get().partitionId(),
                    "first_id": next(
                        (doc_id for doc_id in doc_ids if doc_id is not None), None
                    ),
                    "last_id": doc_ids[-1],
                    "n_tokens": token_offsets[-1],
                    "dictionary_sha256": codec.sha256,
                    "doc_ids": doc_ids,
                    "byte_offsets": sizes_to_offsets([len(frame) for frame in frames]),
                    "token_offsets": block_token_offset + token_offsets,
                    "frames": b"".join(frames),
                }
                block_token_offset += token_offsets[-1]
                yield pa.RecordBatch.from_pylist([block], arrow_schema)

    return sorted_df.mapInArrow(compress_partition, schema)
