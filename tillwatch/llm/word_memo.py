"""Word-level encoding cache for tokenizers whose tokens never span word boundaries.

Throughout this package, token ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import to_byte_buffer, from_byte_buffer
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")

MEMO_BYTES = 96 * 2**20
ENTRY_OVERHEAD_BYTES = 128

# UTF-8 lead bytes that cannot start a whitespace character. All non-ASCII spaces start with C2 or E1 to E3.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class CachedWordEncoder:
    """Encodes texts word by word, keeping the token ids of recent words in a size-bounded cache."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text."""
        content, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        words = from_byte_buffer(content, word_offsets).dictionary_encode()
        distinct_word_ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = to_byte_buffer(distinct_word_ids.take(words.indices))
        return from_byte_buffer(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        if cache_misses := [word for word in words if word not in self._known]:
            encoded = self._encode_words(
                [word.decode(errors="replace") for word in cache_misses]
            )
            self._known.update(
                zip(cache_misses, encoded.to_numpy(zero_copy_only=False), strict=True)
            )
            self._size += (
                sum(map(len, cache_misses))
                + encoded.nbytes
                + ENTRY_OVERHEAD_BYTES * len(cache_misses)
            )
        return [self._known[word] for word in words]


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `content` into words.

    Splits occur at text boundaries, before a word's leading space, on both sides of its leading newline, and
    before a period or comma that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace_idx = np.flatnonzero(
        (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
    )
    leading_idx = whitespace_idx[
        _IS_VISIBLE_LEAD_BYTE[content[whitespace_idx + 1]]
        & ~is_boundary[whitespace_idx + 1]
    ]
    is_boundary[leading_idx] = is_boundary[
        leading_idx[content[leading_idx] == ord("\n")] + 1
    ] = True
    before_punct_idx = np.flatnonzero(
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_boundary[before_punct_idx[_IS_LETTER[content[before_punct_idx]]] + 1] = True
    return np.flatnonzero(is_boundary)
