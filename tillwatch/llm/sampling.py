"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame


def bounded_sample(df: DataFrame, random_key: Column, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest `random_key`, in ascending order. The key must be uniform in [0, 1).

    Rows are pre-filtered on the key before sorting, so task output does not grow with the size of the table.
    """
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.filter(random_key < fraction).orderBy(random_key).limit(limit)
