"""Tests for per-word tokenization, chunking and best-fit bin packing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_CHARACTERS,
    make_documents_df,
    make_edge_case_documents,
)
from tillwatch.llm.packing import (
    BestFitPacker,
    chunk_documents,
    assemble_sequences,
    pack_pieces,
)
from tillwatch.llm.tokenizing import DocumentEncoder, vocabulary_path
from tillwatch.runtime import records_to_df


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    return [
        DocumentEncoder(vocabulary_path(request.param), 1, by_word=by_word)
        for by_word in (True, False)
    ]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(vocabulary_path("word_bpe_49k.json"), 1, by_word=True)


@settings(deadline=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARACTERS, max_size=25) | st.text(max_size=8), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    per_word_ids, full_text_ids = (
        enc.encode(pa.array(texts, pa.binary())) for enc in both_encoders
    )
    assert per_word_ids.equals(full_text_ids)


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda limit: st.tuples(st.just(limit), st.lists(st.integers(1, limit)))
    )
)
def test_segment_tree_bin_selection_matches_linear_search(case):
    capacity, sizes = case
    packer = BestFitPacker(capacity)
    bin_loads = Counter()
    for size in sizes:
        best_fit_load = max(
            (load for load in bin_loads.values() if load + size <= capacity), default=0
        )
        bin_id, offset = packer.place(size)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += size


@pytest.mark.parametrize("size", [None, 0, 9])
def test_packer_rejects_invalid_sizes(size):
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8).place(size)


def test_packing_is_dense_contiguous_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(1, 60, 3000)
    records = (
        {"doc_id": doc_id, "piece": 0, "length": length}
        for doc_id, length in enumerate(lengths)
    )
    chunks_df = records_to_df(spark, records, "doc_id long, piece int, length long")
    packed_rows = sorted(pack_pieces(chunks_df, 100, shard_pieces=1000).collect())
    assert packed_rows == sorted(
        pack_pieces(chunks_df.repartition(5), 100, shard_pieces=1000).collect()
    )

    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert len(packed_rows) == 3000 and max(end_offsets.values()) <= 100
    assert len(end_offsets) <= math.ceil(lengths.sum() / 100) + 3


@pytest.mark.parametrize("hot_id", [None, -1])
def test_skewed_doc_id_is_distributed_across_shards(spark, hot_id):
    records = (
        {"doc_id": i if i % 3 else hot_id, "piece": 0, "length": 10}
        for i in range(3000)
    )
    chunks_df = records_to_df(spark, records, "doc_id long, piece int, length long")
    packed_rows = pack_pieces(chunks_df, 100, shard_pieces=300).collect()
    assert (
        len({(row.sequence_id, row.offset) for row in packed_rows})
        == len(packed_rows)
        == 3000
    )
    assert sum(row.doc_id == hot_id for row in packed_rows) == 1000
    assert max(Counter(row.sequence_id % 10 for row in packed_rows).values()) < 400


def test_edge_case_rows_can_be_reconstructed_from_sequences(spark, encoder):
    packed_df = pack_pieces(
        chunk_documents(make_edge_case_documents(spark), encoder, 512), 512
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )

    full_text_encoder = DocumentEncoder(vocabulary_path("word_bpe_49k.json"), 1)
    encoded = full_text_encoder.encode(
        pa.array([text or "" for _, text in EDGE_CASE_ROWS], pa.binary())
    ).to_pylist()
    assert encoded[0] == b"\1\0\0\0"
    assert actual == Counter(
        (doc_id, start // 512, start, token_ids[4 * start : 4 * (start + 512)])
        for (doc_id, _), token_ids in zip(EDGE_CASE_ROWS, encoded, strict=True)
        for start in range(0, len(token_ids) // 4, 512)
    )


def test_document_at_max_length_is_not_split(spark, encoder):
    chunks_df = chunk_documents(
        make_documents_df(spark, [(1, "a " * 7), (2, "a " * 8)]), encoder, 8
    )
    assert sorted(chunks_df.select("doc_id", "length").collect()) == [
        (1, 8),
        (2, 1),
        (2, 8),
    ]


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        pack_pieces(chunk_documents(make_documents_df(spark, []), encoder)).collect()
        == []
    )
