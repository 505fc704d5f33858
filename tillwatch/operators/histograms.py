"""Equal-width histograms of a `value` column, with separate bin edges for each group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillwatch.functions.numeric import name_at
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.selection import unpivot_columns


def compute_histogram(df: DataFrame, keys: Sequence[str], n_bins: Column) -> DataFrame:
    """Compute the count and density for each group and bin, including empty bins.

    Bins span the group's minimum to maximum value, and the maximum falls in the last bin. A group whose
    values are all equal gets a range of width 1 centered on that value. `n_bins` may depend on the keys.
    """
    non_null = df.filter(col("value").isNotNull())
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = non_null.groupBy(*keys).agg(
        (F.min("value") - padding).alias("range_low"),
        (F.max("value") + padding).alias("range_high"),
    )

    range_width = col("range_high") - col("range_low")
    bin_no = least(
        floor(try_divide(col("value") - col("range_low"), range_width) * n_bins),
        n_bins - 1,
    )
    group_cols = [*keys, "range_low", "range_high"]
    counts = (
        join_lookup(non_null, ranges, keys)
        .groupBy(*group_cols, bin_no.cast("int").alias("bin_no"))
        .count()
    )
    counts_by_group = counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )

    bin_width = range_width / n_bins
    n_values = zeroifnull(try_element_at("counts", "bin_no"))
    return counts_by_group.withColumn(
        "bin_no", explode(sequence(lit(0), n_bins - 1))
    ).select(
        *keys,
        "bin_no",
        "range_low",
        bin_width.alias("bin_width"),
        n_values.alias("n_values"),
        try_divide(n_values, col("total") * bin_width).alias("density"),
    )


def compute_series_histograms(
    df: DataFrame, bins_by_column: Mapping[str, int], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram for each column in `bins_by_column` with its number of bins, keyed by `series_name`."""
    columns = list(bins_by_column)
    n_bins = get(lit(list(bins_by_column.values())), "position")
    histograms = compute_histogram(
        unpivot_columns(df, columns, keys), ["position", *keys], n_bins
    )
    return histograms.select(
        name_at(columns, "position").alias("series_name"), "*"
    ).drop("position")
