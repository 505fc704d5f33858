"""Summary statistics of a payment table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log1p,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numeric import (
    AMOUNT_CEILING,
    clip,
    finite_or_null,
    null_as_false,
    name_at,
)
from tillwatch.functions.timestamps import (
    SECONDS_PER_HOUR,
    format_iso_timestamp,
    time_key,
)
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.quantiles import QUARTILES, compute_exact_quantiles
from tillwatch.operators.selection import is_labelled, unpivot_columns
from tillwatch.schema import (
    AMOUNT_COL,
    FRAUD_LABEL,
    ID_COL,
    LABEL_COL,
    NORMAL,
    TIME_COL,
)

# Whiskers extend up to this many interquartile ranges; values within the tolerance of a fence are not outliers.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and summary statistics of the finite values, per group and column.

    The statistics are count, mean, sample standard deviation, min and max. Without `keys`, each column is
    padded with one null so that even an empty table yields one row per column. With `keys`, this also
    works on a streaming DataFrame.
    """
    values_df = unpivot_columns(df, columns, keys)
    n_padding_rows = 0 if keys else 1
    if n_padding_rows:
        positions_df = df.sparkSession.range(len(columns), numPartitions=1)
        values_df = values_df.union(
            positions_df.select(col("id").cast("int"), lit(None))
        )
    moments = values_df.groupBy(*keys, "position").agg(
        (count("*") - n_padding_rows).alias("n_rows"),
        count("value").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return moments.withColumn("column_name", name_at(columns, "position"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the statistics from `compute_column_moments` together with exact quartiles."""
    quartiles = compute_exact_quantiles(
        unpivot_columns(df, columns), ["position"], QUARTILES
    )
    stats_df = compute_column_moments(df, columns).join(quartiles, "position", "left")
    return stats_df.select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_box_plot_stats(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each feature and group."""
    group_keys = ["position", *keys]
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    values_df = unpivot_columns(df, features, keys).filter(value.isNotNull())
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - FENCE_TOLERANCE
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)

    with_quartiles = join_lookup(
        values_df, compute_exact_quantiles(values_df, group_keys, QUARTILES), group_keys
    )
    stats_df = with_quartiles.groupBy(*group_keys).agg(
        count("*").alias("n_values"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(least(inlier_value, q1)).alias("whisker_low"),
        F.max(greatest(inlier_value, q3)).alias("whisker_high"),
        count_if(is_low_outlier).alias("outliers_low"),
        count_if(is_high_outlier).alias("outliers_high"),
    )
    return stats_df.select(
        name_at(features, "position").alias("feature_name"), "*"
    ).drop("position")


def duration_hours(seconds: Column) -> Column:
    """Return an aggregate expression for the hours between the earliest and latest time."""
    return (F.max(seconds) - F.min(seconds)) / SECONDS_PER_HOUR


def summarize_classes(payments: DataFrame) -> DataFrame:
    """Summarize row count, class percentage, amounts and duration for normal, fraud, unlabelled and all payments."""
    segments = {
        "normal": col(LABEL_COL) == NORMAL,
        "fraud": col(LABEL_COL) == FRAUD_LABEL,
        "unlabelled": ~null_as_false(is_labelled()),
        "all": lit(True),
    }
    normal_count = count_if(segments["normal"])
    fraud_count = count_if(segments["fraud"])
    not_applicable = lit(None).cast("double")

    def summarize_segment(name: str, in_segment: Column) -> Column:
        amount = when(in_segment, col(AMOUNT_COL))
        class_pct = try_divide(100.0 * count_if(in_segment), normal_count + fraud_count)
        return struct(
            lit(name).alias("segment"),
            count_if(in_segment).alias("n_rows"),
            (class_pct if name in ("normal", "fraud") else not_applicable).alias(
                "class_pct"
            ),
            (
                try_divide(normal_count, fraud_count)
                if name == "all"
                else not_applicable
            ).alias("imbalance_ratio"),
            avg(amount).alias("mean_amount"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            duration_hours(when(in_segment, col(TIME_COL))).alias("duration_hours"),
        )

    cleaned_df = payments.withColumns(
        {AMOUNT_COL: finite_or_null(AMOUNT_COL), TIME_COL: finite_or_null(TIME_COL)}
    )
    summaries = array(
        *(summarize_segment(name, in_segment) for name, in_segment in segments.items())
    )
    return cleaned_df.agg(summaries.alias("segments")).select(inline("segments"))


def derive_report_fields(payments: DataFrame) -> DataFrame:
    """Derive the per-payment amount and time columns used in profiles and reports."""
    amount = finite_or_null(AMOUNT_COL)
    return payments.select(
        ID_COL,
        log1p(amount).alias("log_amount"),
        F.abs(amount).alias("abs_amount"),
        clip(amount, 0.0, AMOUNT_CEILING).alias("clipped_amount"),
        (finite_or_null(TIME_COL) / SECONDS_PER_HOUR).alias("elapsed_hours"),
        format_iso_timestamp(col("event_ts")).alias("event_iso"),
        time_key(col("event_ts")).alias("time_key"),
    )
