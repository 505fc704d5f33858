"""Exact and approximate quantiles of a `value` column, per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    signum,
    struct,
    when,
    zeroifnull,
)

from tillwatch.operators.joins import join_lookup
from tillwatch.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# Histogram buckets per natural log unit, used to bound exact quantiles; each is about 1.6% wide.
BUCKETS_PER_LOG_UNIT = 64


def compute_approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and percentile, with an estimate within 0.1% of the target rank, in a single pass."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        df.filter(col("value").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            lit(list(percentiles)).alias("pct"),
            percentile_approx("value", fractions, SKETCH_ACCURACY).alias("estimate"),
        )
    )
    exploded_df = estimates_df.select(
        *keys, "n_values", inline(arrays_zip("pct", "estimate"))
    )
    return exploded_df.select(*keys, "pct", "n_values", "estimate")


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, and one linearly interpolated column per entry of `quantiles`.

    Spark's `percentile` collects all distinct values of a group in one task. Here, a first pass builds a
    fine-grained histogram that bounds each quantile. A second pass clamps every value outside those intervals
    to an interval endpoint. This preserves the values at the target ranks and leaves few distinct values to shuffle.
    """
    non_null_df = df.filter(col("value").isNotNull()).select(*keys, "value")
    sorted_names = sorted(quantiles, key=quantiles.get)
    value = col("value")
    clamped_value = coalesce(
        *(
            when(value <= col(name).high, greatest(value, col(name).low))
            for name in sorted_names
        ),
        col(sorted_names[-1]).high,
    )
    with_bounds = join_lookup(
        non_null_df, _compute_quantile_bounds(non_null_df, keys, quantiles), keys
    )
    value_counts = with_bounds.groupBy(*keys, clamped_value.alias("value")).count()
    cumulative_df = with_running_totals(
        value_counts, keys, ["value"], {"upto": col("count")}
    )
    return cumulative_df.groupBy(*keys).agg(
        *(_interpolate(fraction).alias(name) for name, fraction in quantiles.items())
    )


def _compute_quantile_bounds(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `low` and `high` bounds for each quantile, per group."""
    # No double has a logarithm below -745, so bucket ids are monotonic in the value and bounded in number.
    magnitude = floor((log(F.abs("value")) + 746) * BUCKETS_PER_LOG_UNIT)
    histogram_df = df.groupBy(
        *keys, zeroifnull(signum("value").cast("int") * magnitude)
    ).agg(
        count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "upto": F.sum("count").over(group_window.orderBy("low")),
            "upto_total": F.sum("count").over(group_window),
        }
    )

    def build_bounds(fraction: float) -> Column:
        low = _value_at_position(floor(_quantile_position(fraction)), "low")
        high = _value_at_position(ceil(_quantile_position(fraction)), "high")
        return struct(low.alias("low"), high.alias("high"))

    return cumulative_df.groupBy(*keys).agg(
        *(build_bounds(fraction).alias(name) for name, fraction in quantiles.items())
    )


def _interpolate(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower = _value_at_position(floor(position), "value")
    upper = _value_at_position(ceil(position), "value")
    return lower + (upper - lower) * F.max(position - floor(position))


def _quantile_position(fraction: float) -> Column:
    return (col("upto_total") - 1) * fraction


def _value_at_position(position: Column, column_name: str) -> Column:
    """Return an aggregate that takes `column_name` from the row covering a 0-based position in its sorted group."""
    covers_position = (col("upto") - col("count") <= position) & (
        position < col("upto")
    )
    return F.max(when(covers_position, col(column_name)))
