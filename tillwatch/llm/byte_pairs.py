"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries inside each Spark task.

Texts are pre-tokenized into words with `SPLIT_PATTERN`. Each word the worker has not yet cached is expanded to
one row per byte, and a recursive query applies the merge table until no mergeable pair remains. Decoding joins
token ids to their bytes and concatenates them in order. The vocabulary is broadcast, so no shuffle is needed.
"""

import base64
from collections.abc import Mapping
from importlib.resources import files
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillwatch.errors import InputError
from tillwatch.llm.batches import (
    WorkerBroadcast,
    iter_bounded_slices,
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    to_utf8_bytes,
    with_computed_columns,
)
from tillwatch.llm.word_memo import TOKEN_ID_DTYPE, CachedWordEncoder
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern for byte-level rank files: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LONG_WORD_BYTES = 64
DECODED_ID_BYTES = 2**20
NO_TOKEN = -1

_SQL = files(__package__) / "sql"
MERGE_PAIRS_SQL = (_SQL / "contract_pairs.sql").read_text()
MERGE_REPEATED_PAIRS_SQL = (_SQL / "contract_repeated_pairs.sql").read_text()
CONCAT_TOKEN_BYTES_SQL = (_SQL / "join_spellings.sql").read_text()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. All 256 single bytes must be tokens."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"{path} is not a byte-level vocabulary")
    return ranks


def encode_texts(
    documents: DataFrame, ranks: Mapping[bytes, int], text: str = "text"
) -> DataFrame:
    """Add `ids`, the token ids of each full text as little-endian 32-bit integers (empty for null or empty text)."""
    codec = WorkerBroadcast(documents.sparkSession, BytePairCodec(ranks))
    return with_computed_columns(
        documents,
        to_utf8_bytes(text),
        "ids binary",
        lambda texts: [codec.value.encode(texts)],
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "ids"
) -> DataFrame:
    """Add `decoded`, the bytes decoded from the token ids (empty for null ids). Out-of-vocabulary ids fail the job."""
    codec = WorkerBroadcast(df.sparkSession, BytePairCodec(ranks))
    return with_computed_columns(
        df,
        to_utf8_bytes(ids),
        "decoded binary",
        lambda values: [codec.value.decode(values)],
    )


def encode_and_decode(
    documents: DataFrame, ranks: Mapping[bytes, int], text: str = "text"
) -> DataFrame:
    """Apply `encode_texts` and then `decode_ids`, using one Python worker per task instead of two."""
    codec = WorkerBroadcast(documents.sparkSession, BytePairCodec(ranks))

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    return with_computed_columns(
        documents, to_utf8_bytes(text), "ids binary, decoded binary", round_trip
    )


class BytePairCodec:
    """BPE encoder and decoder, backed by a lazily opened in-process database of merge rules and token bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database: duckdb.DuckDBPyConnection | None = None
        self._memo: CachedWordEncoder | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids."""
        self._memo = self._memo or CachedWordEncoder(self._encode_each)
        return self._memo.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        chunks = (
            self._decode_each(ids[chunk_slice])
            for chunk_slice in iter_bounded_slices(ids, DECODED_ID_BYTES)
        )
        return pa.array(chain.from_iterable(chunks), pa.large_binary())

    def _encode_each(self, texts: list[str]) -> pa.Array:
        words_per_text = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
        bytes_by_word = {
            word: word.encode() for word in chain.from_iterable(words_per_text)
        }
        # Words that are already in the vocabulary need no merging.
        ids_by_word = {
            word: self._ranks[word_bytes].to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for word, word_bytes in bytes_by_word.items()
            if word_bytes in self._ranks
        }
        for statement, is_long in (
            (MERGE_PAIRS_SQL, False),
            (MERGE_REPEATED_PAIRS_SQL, True),
        ):
            if words := [
                word
                for word in bytes_by_word
                if word not in ids_by_word
                and (len(bytes_by_word[word]) > LONG_WORD_BYTES) == is_long
            ]:
                merged_ids = self._contract(
                    statement, pa.array(words, pa.large_binary())
                )
                ids_by_word.update(
                    zip(words, merged_ids.to_numpy(zero_copy_only=False), strict=True)
                )
        return pa.array(
            [b"".join(map(ids_by_word.get, words)) for words in words_per_text],
            pa.large_binary(),
        )

    def _contract(self, statement: str, words: pa.Array) -> pa.Array:
        buffer, offsets = to_byte_buffer(words)
        word_indices, positions = _list_indices_and_positions(offsets)
        tokens = self._byte_tokens[buffer]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = NO_TOKEN
        merged = self._query(
            statement,
            "letters",
            word=word_indices,
            place=positions,
            token=tokens,
            successor=next_tokens,
        )
        n_tokens = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return from_byte_buffer(
            merged["token"].to_numpy().astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(n_tokens) * TOKEN_ID_DTYPE.itemsize,
        )

    def _decode_each(self, ids: pa.Array) -> list[bytes]:
        buffer, offsets = to_byte_buffer(ids)
        doc_indices, positions = _list_indices_and_positions(
            offsets // TOKEN_ID_DTYPE.itemsize
        )
        tokens = buffer.view(TOKEN_ID_DTYPE).astype(np.int32)
        joined = self._query(
            CONCAT_TOKEN_BYTES_SQL,
            "ids",
            document=doc_indices,
            place=positions,
            token=tokens,
        ).to_pydict()
        if sum(joined["n_tokens"]) != len(tokens):
            raise ValueError("an id is not in the vocabulary")
        decoded = dict(zip(joined["document"], joined["decoded"], strict=True))
        return [decoded.get(doc_index, b"") for doc_index in range(len(ids))]

    def _query(
        self, statement: str, table_name: str, **columns: np.ndarray
    ) -> pa.Table:
        self._database = self._database or _open_vocabulary_db(self._ranks)
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()


def _open_vocabulary_db(ranks: Mapping[bytes, int]) -> duckdb.DuckDBPyConnection:
    """Open a database with `merges` (token pairs that concatenate to another token) and `spellings` (token bytes in hex)."""
    merges = [
        (ranks[token_bytes[:split]], ranks[token_bytes[split:]], rank)
        for token_bytes, rank in ranks.items()
        for split in range(1, len(token_bytes))
        if token_bytes[:split] in ranks and token_bytes[split:] in ranks
    ]
    database = duckdb.connect(config={"threads": 1})
    columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
    database.from_arrow(pa.table(columns, names=["token", "successor", "rank"])).create(
        "merges"
    )
    vocabulary = {
        "token": pa.array(ranks.values(), pa.int32()),
        "spelling": [token_bytes.hex() for token_bytes in ranks],
    }
    database.from_arrow(pa.table(vocabulary)).create("spellings")
    return database


def _list_indices_and_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list offsets, return each flattened element's list index and its position within that list."""
    list_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return list_indices, (np.arange(offsets[-1]) - offsets[list_indices]).astype(
        np.int32
    )
