"""Tests for byte-pair encoding in DuckDB, using tiktoken as the reference implementation."""

from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_CHARACTERS,
    as_bytes,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tillwatch.errors import InputError
from tillwatch.llm import word_memo
from tillwatch.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from tillwatch.llm.tokenizing import vocabulary_path


class Vocabulary:
    def __init__(self, name):
        self.ranks = read_ranks(vocabulary_path(name))
        self.codec = BytePairCodec(self.ranks)
        self._library = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )

    def expected(self, text):
        return as_bytes(self._library.encode_ordinary(text or ""))

    def check(self, texts):
        token_ids = self.codec.encode(pa.array(texts, pa.binary()))
        assert token_ids.to_pylist() == [self.expected(text) for text in texts]
        assert self.codec.decode(token_ids).to_pylist() == [
            text.encode() for text in texts
        ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary("byte_bpe_50k.tiktoken")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=25), min_size=20, max_size=40))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, texts):
    vocabulary.check(texts)


def test_very_long_words_match_tiktoken(vocabulary):
    long_word = "".join(filter(str.isalpha, prose(150, 0)))
    vocabulary.check(
        [
            "a" * 100_001,
            " " * 5000 + "x",
            "=-" * 3000,
            "漢字" * 500,
            long_word,
            "0" * 64,
            "0" * 65,
        ]
    )


def test_multilingual_vocabulary_with_cache_overflow(monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 1000)
    vocabulary = Vocabulary("byte_bpe_multi_50k.tiktoken")
    for language in ("ru", "fr", "ru"):
        vocabulary.check([prose(200, 0, language)])


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = decode_ids(
        encode_texts(make_edge_case_documents(spark), vocabulary.ranks),
        vocabulary.ranks,
    ).collect()
    expected = [
        (doc_id, vocabulary.expected(text), (text or "").encode(), "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.ids, row.decoded, row.score) for row in rows
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        encode_and_decode(make_documents_df(spark, []), vocabulary.ranks).collect()
        == []
    )


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(vocabulary, tmp_path):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.codec.decode(pa.array([as_bytes([5, 60_000])]))
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError):
        read_ranks(str(tmp_path / "ranks"))
