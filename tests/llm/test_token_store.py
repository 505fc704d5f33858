"""Tests for writing token ids as compressed frames and reading them back."""

import hashlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, when
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_bytes,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillwatch.errors import InputError
from tillwatch.llm import token_store
from tillwatch.llm.token_store import FrameCodec, read_token_store, write_token_store
from tillwatch.llm.tokenizing import DocumentEncoder, vocabulary_path

ROWS = [
    *((doc_id, prose(doc_id % 40, doc_id)) for doc_id in range(700, 100, -1)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(vocabulary_path("byte_bpe_50k.json"), 2, by_word=True)


@pytest.fixture(scope="module")
def store(spark, encoder, tmp_path_factory):
    """Write a token store with several shards of several blocks each and return its path."""
    session = spark.newSession()
    path = str(tmp_path_factory.mktemp("tokens"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(token_store, "BLOCK_TEXT_BYTES", 5000)
        write_token_store(
            with_conflicting_columns(make_documents_df(session, ROWS)),
            encoder,
            path,
            training_documents=400,
        )
    return path


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows, offset = [], 0
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], digest(row[1] or ""))
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(token_ids), as_bytes(token_ids)))
        offset += len(token_ids)
    return rows


def digest(text):
    return int.from_bytes(xxh64_digest(text.encode(), seed=42), signed=True)


def read(spark, path, id_range=None):
    rows = (
        read_token_store(spark, path, id_range)
        .select("doc_id", "start", "n_tokens", "ids")
        .collect()
    )
    return sorted(map(tuple, rows), key=lambda row: row[1])


def test_round_trips_all_documents_in_id_order(spark, store, expected):
    assert read(spark, store) == expected


def test_reads_only_the_requested_id_range(spark, store, expected):
    assert read(spark, store, (300, 302)) == [
        row for row in expected if row[0] in (300, 301, 302)
    ]


def test_block_files_are_sorted_and_record_dictionary_checksum(store, expected):
    [header] = pq.read_table(f"{store}/dictionary").to_pylist()
    files = sorted(Path(store, "blocks").glob("*.parquet"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert (
        len(blocks) > len(files) > 1 and header["content"] and header["id_bytes"] == 2
    )
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == [
        row[0] for row in expected
    ]
    assert {block["dictionary_sha256"] for block in blocks} == {
        hashlib.sha256(header["content"]).hexdigest()
    }


@pytest.mark.usefixtures("many_partitions")
def test_null_ids_and_duplicate_rows_do_not_skew_shards(spark, encoder, tmp_path):
    remainder = col("id") % 3
    unique_text = concat(lit("text "), "id")
    documents_df = spark.range(2400, numPartitions=16).select(
        when(remainder == 1, col("id")).when(remainder == 2, 0).alias("doc_id"),
        when(remainder == 2, "the same text").otherwise(unique_text).alias("text"),
    )
    write_token_store(documents_df, encoder, str(tmp_path), training_documents=10)
    shard_sizes = Counter()
    for block in pq.read_table(tmp_path / "blocks").to_pylist():
        shard_sizes[block["shard"]] += len(block["doc_ids"])
    assert max(shard_sizes.values()) < 500

    rows = read(spark, str(tmp_path))
    assert [row[0] for row in rows] == [None] * 800 + [0] * 800 + list(
        range(1, 2400, 3)
    )
    assert all(
        previous[1] + previous[2] == current[1] for previous, current in pairwise(rows)
    )


def test_dictionary_improves_compression_of_unseen_short_documents(encoder):
    documents = encoder.encode(
        pa.array([prose(25, seed) for seed in range(700)], pa.binary())
    ).to_pylist()
    trained_codec = FrameCodec.train(documents[:500], 50_256)
    plain_codec = FrameCodec(b"", 2)
    trained_size, plain_size = (
        sum(map(len, codec.compress(documents[500:])))
        for codec in (trained_codec, plain_codec)
    )
    assert trained_size < 0.85 * plain_size


def test_large_vocabulary_uses_wide_token_ids():
    codec = FrameCodec.train([], 100_000)
    token_ids = as_bytes([100_000, 2])
    assert codec.decompress(codec.compress([token_ids])) == [token_ids]


def test_empty_store_is_readable_but_rejects_blocks_from_another_store(
    spark, encoder, store, tmp_path
):
    empty_dir = tmp_path / "empty"
    mixed_dir = tmp_path / "mixed"
    write_token_store(make_documents_df(spark, []), encoder, str(empty_dir))
    assert read(spark, str(empty_dir)) == []

    mixed_dir.mkdir()
    (mixed_dir / "dictionary").symlink_to(empty_dir / "dictionary")
    (mixed_dir / "blocks").symlink_to(Path(store, "blocks"))
    with pytest.raises(InputError):
        read(spark, str(mixed_dir))
    (mixed_dir / "shards").symlink_to(Path(store, "shards"))
    with pytest.raises(PySparkException, match="another dictionary"):
        read(spark, str(mixed_dir))
