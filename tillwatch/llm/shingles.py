"""Vectorised hashing of word shingles (overlapping n-grams) for batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import iter_bounded_slices, sizes_to_offsets
from tillwatch.llm.span_hashes import hash_spans
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_SEED = 42


def shingle_hashes(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 hashes of each binary text's `n_words`-word shingles, in order and with duplicates.

    Words are split on ASCII whitespace and joined with single spaces, and ASCII letters are lowercased. A text with
    fewer than `n_words` words produces one shingle, and a text with no words produces none.
    """
    for batch_slice in iter_bounded_slices(texts):
        content, word_offsets, text_offsets = _normalise_words(
            texts[batch_slice].to_pylist()
        )
        word_counts = np.diff(text_offsets)
        widths = np.minimum(word_counts, n_words)
        n_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
        shingle_offsets = sizes_to_offsets(n_shingles)
        first_words = np.repeat(
            text_offsets[:-1] - shingle_offsets[:-1], n_shingles
        ) + np.arange(shingle_offsets[-1])
        starts = word_offsets[first_words]
        ends = word_offsets[first_words + np.repeat(widths, n_shingles)] - 1
        yield from np.split(
            hash_spans(content, starts, ends - starts, HASH_SEED), shingle_offsets[1:-1]
        )


def _normalise_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of lowercased, space-terminated words, the word offsets in bytes and the text offsets in words."""
    content = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    keep_mask = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    starts, ends = (
        (np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1).reshape(-1, 2).T
    )
    keep_mask[ends] = True
    normalised = content[keep_mask]
    word_offsets = sizes_to_offsets(ends - starts + 1)
    normalised[word_offsets[1:] - 1] = ord(" ")
    return (
        normalised,
        word_offsets,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )
