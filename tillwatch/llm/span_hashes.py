"""Vectorised XXH64 for many short spans of one buffer, following the xxHash specification.

The per-call overhead of the `xxhash` library far exceeds the cost of hashing a few words. Spans of equal length go
through the same steps, so each common length is hashed as one array. Rare lengths and long spans fall back to the
library.
"""

import numpy as np
from xxhash import xxh64_intdigest

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The five primes of XXH64.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5

# Vectorisation is faster given at least this many spans of the same length, each shorter than this many bytes.
MIN_VECTORISED_SPANS = 128
LONG_SPAN_BYTES = 255


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span in `content`. Spans may overlap or be empty."""
    padded = content.tobytes() + bytes(8)
    hashes = np.empty(len(starts), np.uint64)
    length_buckets = np.minimum(lengths, LONG_SPAN_BYTES).astype(np.uint8)
    indices_by_length = np.split(
        np.argsort(length_buckets, kind="stable"),
        np.cumsum(np.bincount(length_buckets))[:-1],
    )
    for length, indices in enumerate(indices_by_length):
        if length < LONG_SPAN_BYTES and len(indices) >= MIN_VECTORISED_SPANS:
            hashes[indices] = _hash_lanes(
                _read_lanes(padded, starts[indices], length // 8 + 1), length, seed
            )
        elif len(indices):
            spans = zip(starts[indices].tolist(), lengths[indices].tolist())
            hashes[indices] = [
                xxh64_intdigest(padded[start : start + size], seed)
                for start, size in spans
            ]
    return hashes


def _read_lanes(padded: bytes, starts: np.ndarray, n_lanes: int) -> np.ndarray:
    """Read `n_lanes` little-endian 64-bit words from each start offset, returning one row per lane."""
    width = 8 * n_lanes
    windows = np.ndarray(len(padded) - width + 1, f"V{width}", padded, strides=1)
    return np.ascontiguousarray(windows[starts].view("<u8").reshape(-1, n_lanes).T)


def _hash_lanes(lanes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash the first `length` bytes of each column: 32-byte stripes first, then the rest in 8, 4 and 1-byte steps."""
    n_stripe_lanes = length // 32 * 4
    if n_stripe_lanes:
        state = _hash_stripes(lanes[:n_stripe_lanes], seed)
    else:
        state = np.full(lanes.shape[1], (seed + PRIME_5) % 2**64, np.uint64)
    state += length
    for lane in lanes[n_stripe_lanes:-1]:
        state = _rotate_left(state ^ _xxh64_round(lane), 27) * PRIME_1 + PRIME_4

    tail = lanes[-1]
    if length & 4:
        state = (
            _rotate_left(state ^ (tail & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2 + PRIME_3
        )
        tail = tail >> 32
    for _ in range(length % 4):
        state = _rotate_left(state ^ (tail & 0xFF) * PRIME_5, 11) * PRIME_1
        tail = tail >> 8

    state = (state ^ state >> 33) * PRIME_2
    state = (state ^ state >> 29) * PRIME_3
    return state ^ state >> 32


def _hash_stripes(lanes: np.ndarray, seed: int) -> np.ndarray:
    """Feed the lanes round-robin into four accumulators, then merge the accumulators."""
    accumulators = [
        (seed + offset) % 2**64 for offset in (PRIME_1 + PRIME_2, PRIME_2, 0, -PRIME_1)
    ]
    for i, lane in enumerate(lanes):
        accumulators[i % 4] = _xxh64_round(lane, accumulators[i % 4])
    state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for accumulator in accumulators:
        state = (state ^ _xxh64_round(accumulator)) * PRIME_1 + PRIME_4
    return state


def _xxh64_round(lane: np.ndarray, accumulator: np.ndarray | int = 0) -> np.ndarray:
    return _rotate_left(lane * PRIME_2 + accumulator, 31) * PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
