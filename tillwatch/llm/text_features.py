"""Language-agnostic document features that measure character composition and repetition."""

import string
from collections.abc import Sequence
from operator import eq

import numpy as np
import zstandard

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "separators": b"|/\\_=",
    "markup": b"<>{}[]`",
    "symbols": b"#$%&*+@^~",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
WORD_RATIO_FEATURES = (
    "distinct_words",
    "stuttered_words",
    "repeated_triples",
    "short_words",
    "plain_words",
    "repeated_lines",
)
SIZE_FEATURES = ("log_words", "log_word_bytes", "log_line_words", "compressed_share")

# Each ratio is included twice: its square root is sensitive to small values, and the raw ratio to large ones.
_RATIO_FEATURES = (*BYTE_CLASSES, *WORD_RATIO_FEATURES)
FEATURE_NAMES = (
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
    *SIZE_FEATURES,
)

SHORT_WORD_BYTES = 3

_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per UTF-8 text. All values are finite, even for empty text."""
    compressor = zstandard.ZstdCompressor(level=1)
    return np.array(
        [_compute_feature_vector(text, compressor) for text in texts]
    ).reshape(len(texts), len(FEATURE_NAMES))


def _compute_feature_vector(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    words = text.lower().split()
    lines = list(filter(None, text.splitlines()))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)

    word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    trigram_hashes = np.sort(
        (word_hashes[:-2] * 1_000_003 + word_hashes[1:-1]) * 1_000_003 + word_hashes[2:]
    )
    word_counts = (
        len(set(words)),
        sum(map(eq, words, words[1:])),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
        np.count_nonzero(
            np.fromiter(map(len, words), np.int64, len(words)) <= SHORT_WORD_BYTES
        ),
        sum(map(bytes.isalpha, words)),
    )
    byte_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    duplicate_line_ratio = (len(lines) - len(set(lines))) / n_lines
    ratios = np.concatenate(
        [byte_counts / n_bytes, np.array(word_counts) / n_words, [duplicate_line_ratio]]
    )

    log_sizes = np.log([n_words, n_bytes / n_words, n_words / n_lines])
    return np.concatenate(
        [
            ratios,
            np.sqrt(ratios),
            log_sizes,
            [min(len(compressor.compress(text)) / n_bytes, 1)],
        ]
    )
