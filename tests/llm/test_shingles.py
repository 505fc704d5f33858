"""Tests for vectorized shingle hashing, using one xxhash call per shingle as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS
from tillwatch.llm.batches import SLICE_BYTES
from tillwatch.llm.shingles import shingle_hashes
from tillwatch.llm.span_hashes import LONG_SPAN_BYTES, MIN_VECTORISED_SPANS, hash_spans

# All ASCII whitespace, the adjacent byte values, both letter cases, and non-ASCII uppercase and whitespace characters.
FRAGMENTS = [
    s.encode()
    for s in (*" \t\n\v\f\r", *"\0\b\x0e\x1f!", "a", "Z", "word", "É", "\xa0", "\x85")
]


def reference_shingle_hashes(text, n_words):
    words = text.lower().split()
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return [
        xxh64_intdigest(b" ".join(words[start : start + n_words]), 42)
        for start in starts
    ]


def assert_hashes_match_reference(texts, n_words):
    actual = shingle_hashes(pa.array([b"left out", *texts], pa.binary())[1:], n_words)
    assert [hashes.tolist() for hashes in actual] == [
        reference_shingle_hashes(text, n_words) for text in texts
    ]


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("spans_per_length", [0, 1, MIN_VECTORISED_SPANS])
def test_span_hashes_match_xxhash_for_all_lengths(seed, spans_per_length):
    rng = np.random.default_rng(0)
    content = rng.integers(0, 256, LONG_SPAN_BYTES + 45, np.uint8)
    lengths = rng.permutation(np.repeat(np.arange(len(content) + 1), spans_per_length))
    starts = rng.integers(0, len(content) - lengths + 1)
    expected = [
        xxh64_intdigest(content[start : start + size].tobytes(), seed)
        for start, size in zip(starts, lengths)
    ]
    assert hash_spans(content, starts, lengths, seed).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(b"".join), max_size=6
    ),
    st.integers(1, 5),
)
def test_shingles_do_not_cross_document_boundaries(texts, n_words):
    assert_hashes_match_reference(texts, n_words)


def test_edge_case_and_oversized_texts_are_hashed_without_truncation():
    edge_case_texts = [(text or "").encode() for _, text in EDGE_CASE_ROWS]
    assert_hashes_match_reference(
        [*edge_case_texts, b"x" * SLICE_BYTES + LONG_TEXT.encode(), b"", b"the end"], 3
    )
