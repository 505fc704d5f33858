"""Ranks and running sums within groups that are too large for one task.

A window partitioned by class or by model version would sort most of a table in a single task. These
operators split each group into ranges and exchange only the per-range totals.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillwatch.operators.arrays import accumulate_runs
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize

BUCKET_BITS = 10


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum `<name>` and a group total `<name>_total` for each integer expression in `sums`.

    The running sum includes the current row. `order_by` must be unique within a group, which also keeps
    the range partitions balanced when groups are skewed. The rows are shuffled once: each partition
    computes local running sums, then adds the totals of the preceding partitions through a lookup join.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range bounds are resampled on every execution, so materialize the partition assignment before reusing it.
    partitioned_df = materialize(
        sorted_df.withColumn(
            "_piece", struct(spark_partition_id().alias("_range"), *keys)
        )
    )

    if partitioned_df.rdd.getNumPartitions() <= 1:
        group_window = Window.partitionBy("_piece")
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        totals = {
            f"{name}_total": F.sum(value).over(group_window)
            for name, value in sums.items()
        }
        running_sums = {
            name: F.sum(value).over(running_window) for name, value in sums.items()
        }
        return (
            partitioned_df.coalesce(1).withColumns(totals | running_sums).drop("_piece")
        )

    local_sum_cols = {name: f"_within_{name}" for name in sums}
    terms_df = partitioned_df.withColumns(
        {
            local_sum_cols[name]: zeroifnull(value).cast("bigint")
            for name, value in sums.items()
        }
    )
    local_sums_df = terms_df.mapInArrow(
        partial(accumulate_runs, key="_piece", names=[*local_sum_cols.values()]),
        terms_df.schema,
    )
    with_offsets = join_lookup(
        local_sums_df,
        _compute_range_offsets(partitioned_df, sums),
        ["_piece"],
        row_bytes=256,
    )
    global_sums = {
        name: col("_offsets")[name] + col(local_sum_cols[name]) for name in sums
    }
    return with_offsets.withColumns(global_sums).drop(
        "_piece", "_offsets", *local_sum_cols.values()
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, sums: Mapping[str, Column]
) -> DataFrame:
    """Return one row per range and group, with the sums over the group's preceding ranges and the group totals."""
    group_window = Window.partitionBy(col("_piece").withField("_range", lit(0)))
    preceding_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = partitioned_df.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return range_sums.select(
        "_piece",
        struct(
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in sums
            )
        ).alias("_offsets"),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a bigint column `name` with the 1-based row number within each group."""
    return with_running_totals(df, keys, order_by, {name: lit(1)}).drop(f"{name}_total")


class _ValueRange(NamedTuple):
    """An inclusive range [low, high] that contains `size` values of one group."""

    group: int
    low: int
    high: int
    size: int


def find_values_at_ranks(
    df: DataFrame,
    group_col: Column,
    value_col: Column,
    choose_ranks: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> dict[int, list[int | None]]:
    """Find the bigint values at the requested ranks within a small number of groups, without sorting.

    `choose_ranks` receives the size of each group and returns the 1-based ranks to find; rank 0 yields
    None. Each pass builds a histogram of about a thousand buckets per rank and narrows to the bucket that
    contains it, so a trillion hashes take four or five passes over two columns. The results can be used as
    thresholds to select an exact number of rows without shuffling the table.
    """
    values_df = materialize(
        df.select(group_col.alias("group"), value_col.cast("bigint").alias("value"))
    )
    buckets = _count_buckets(
        values_df.withColumns({"span": col("group"), "shift": lit(64 - BUCKET_BITS)})
    )
    group_sizes = {
        key: sum(bucket.size for bucket in group_buckets)
        for key, group_buckets in buckets.items()
    }
    target_ranks = choose_ranks(defaultdict(int, group_sizes))

    resolved: dict[tuple[int, int], int] = {}
    pending = {
        (key, rank): _find_bucket_for_rank(buckets[key], rank)
        for key in target_ranks
        for rank in target_ranks[key]
        if rank
    }
    while True:
        for target, (value_range, rank) in pending.items():
            if rank in (1, value_range.size) or value_range.low == value_range.high:
                resolved[target] = value_range.low if rank == 1 else value_range.high
        pending = {
            target: location
            for target, location in pending.items()
            if target not in resolved
        }
        if not pending:
            return {
                key: [resolved.get((key, rank)) for rank in ranks]
                for key, ranks in target_ranks.items()
            }
        buckets = _count_buckets(
            _filter_to_ranges(
                values_df, [value_range for value_range, _ in pending.values()]
            )
        )
        pending = {
            target: _find_bucket_for_rank(buckets[range_index], rank)
            for range_index, (target, (_, rank)) in enumerate(pending.items())
        }


def _filter_to_ranges(
    values_df: DataFrame, value_ranges: Sequence[_ValueRange]
) -> DataFrame:
    """Return the values in each range, with the range index (`span`) and the bit shift used to bucket them."""
    range_tags = []
    for range_index, value_range in enumerate(value_ranges):
        in_range = (col("group") == value_range.group) & col("value").between(
            value_range.low, value_range.high
        )
        shift = max((value_range.high - value_range.low).bit_length() - BUCKET_BITS, 0)
        range_tags.append(
            when(
                in_range,
                struct(lit(range_index).alias("span"), lit(shift).alias("shift")),
            )
        )
    return values_df.select("*", inline(array(*range_tags))).filter(
        col("span").isNotNull()
    )


def _count_buckets(values_df: DataFrame) -> dict[int, list[_ValueRange]]:
    """Return the non-empty buckets of each range (`span`), in ascending order."""
    histogram_df = values_df.groupBy(
        "span", "group", expr("shiftright(value, shift)")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    )
    buckets = defaultdict(list)
    for range_index, *bucket in sorted(
        histogram_df.select("span", *_ValueRange._fields).collect()
    ):
        buckets[range_index].append(_ValueRange(*bucket))
    return buckets


def _find_bucket_for_rank(
    buckets: Sequence[_ValueRange], rank: int
) -> tuple[_ValueRange, int]:
    """Return the bucket that contains `rank`, and the relative rank within that bucket."""
    for bucket in buckets:
        if rank <= bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise ValueError("a rank exceeds the size of its group")
