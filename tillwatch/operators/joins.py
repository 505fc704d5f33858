"""Lookup joins optimized for skewed join keys and for lookups that match few rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.functions.draws import SEED
from tillwatch.runtime import materialize

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# A key is hot if it has at least HOT_KEY_ROWS rows, estimated by sampling a PROBE_SHARE fraction of the input.
HOT_KEY_ROWS = 100_000
PROBE_SHARE = 0.001

# `join_sparse_lookup` broadcasts lookups of up to FEW_ROWS rows. For larger ones it broadcasts a Bloom filter
# of SIEVE_WORDS 64-bit words.
FEW_ROWS = 2**19
SIEVE_WORDS = 2**20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: int = 128,
) -> DataFrame:
    """Join `rows` to `lookup`, which has one row of about `row_bytes` bytes per key, handling key skew.

    The lookup is counted and, if small enough, broadcast to avoid shuffling `rows`. Otherwise only its rows
    for hot keys are broadcast, and all other keys use a sort-merge join. The hot key estimate affects the
    query plan but never the result. `how` is "inner" or "left".
    """
    keys = list(keys)
    max_broadcast_rows = max(BROADCAST_THRESHOLD_BYTES // row_bytes, 1)
    lookup = materialize(lookup)
    if lookup.count() <= max_broadcast_rows:
        return rows.join(broadcast(lookup), keys, how)

    sampled_key_counts = (
        rows.select(*keys).sample(PROBE_SHARE, SEED).groupBy(*keys).count()
    )
    frequent_keys = sampled_key_counts.filter(
        col("count") >= HOT_KEY_ROWS * PROBE_SHARE
    )
    hot_keys = broadcast(
        materialize(
            frequent_keys.orderBy(desc("count")).limit(max_broadcast_rows).select(*keys)
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup.hint("merge"), keys, how)

    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_rows = rows.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, how)
    return hot_rows.unionByName(
        rows.join(hot_keys, keys, "left_anti").join(lookup.hint("merge"), keys, how)
    )


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, for a narrow lookup whose ids match only a small fraction of `rows`.

    If the lookup is too large to broadcast, a single-hash Bloom filter of its ids is broadcast instead. Only rows
    that pass the filter are shuffled; the rest are guaranteed to have no match.
    """
    lookup = materialize(lookup)
    if lookup.count() <= FEW_ROWS:
        return rows.join(broadcast(lookup), [key], how)

    key_hash = xxhash64(col(key).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = broadcast(
        materialize(
            lookup.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
    )
    might_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )
    joined = rows.join(bloom_filter, might_match, "left_semi").join(
        lookup.hint("merge"), [key], how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )
