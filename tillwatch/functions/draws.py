"""Deterministic pseudo-random values derived from a seed, a salt and a row key.

`rand(seed)` depends on partitioning and row order, so its output changes when a task is retried or the
input is repartitioned. A hash of the key is stable. Each use case passes its own salt so that, for example,
the test split is independent of undersampling.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def random_sort_key(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit integer. The hash is bijective on a single bigint key, so distinct ids never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def random_uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_sort_key(salt, *keys, seed=seed), 11) / float(
        2**53
    )


def random_int_below(
    bound: int | Column, salt: str, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniform integer in [0, `bound`)."""
    return pmod(random_sort_key(salt, *keys, seed=seed), lit(bound))
