"""Drift detection between current data and the model's training data.

Both datasets are first reduced to a few moments per feature, so only partial aggregates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.numeric import EPSILON, null_as_false, relative_drop
from tillwatch.operators.baselines import Baseline
from tillwatch.operators.profile import compute_column_moments
from tillwatch.operators.selection import count_by_class
from tillwatch.runtime import materialize
from tillwatch.schema import (
    FEATURE_COLS,
    FRAUD_LABEL,
    LABEL_COL,
    NORMAL,
    get_feature_columns,
)

LOW, MEDIUM, HIGH, CRITICAL = ALERT_LEVELS = ("low", "medium", "high", "critical")

# A feature or the fraud rate has drifted when its drift score exceeds this threshold.
DRIFT_THRESHOLD = 0.1

# The alert level rises from medium to high when the number of drifted features exceeds this limit.
DRIFTED_FEATURE_LIMIT = 3


def compute_feature_profile(
    df: DataFrame, features: Sequence[str] = FEATURE_COLS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of the finite values per group and feature."""
    moments = compute_column_moments(df, features, keys).withColumnRenamed(
        "column_name", "feature_name"
    )
    return moments.select(
        *keys,
        "position",
        "feature_name",
        "n_rows",
        "n_values",
        "mean_value",
        "std_value"
    )


def merge_profiles(partial_profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `compute_feature_profile` results for disjoint subsets of rows into one profile per group."""
    group_cols = [*keys, "position", "feature_name"]
    n_values, mean, std = map(col, ("n_values", "mean_value", "std_value"))
    # Center the means on that of the largest subset to avoid catastrophic cancellation with large values.
    with_origin = partial_profiles.withColumn(
        "origin", max_by(mean, n_values).over(Window.partitionBy(*group_cols))
    )
    shift = mean - col("origin")
    total = F.sum(n_values)
    mean_shift = try_divide(F.sum(n_values * shift), total)
    sum_squares = (
        F.sum((n_values - 1) * zeroifnull(std) ** 2 + n_values * shift**2)
        - total * mean_shift**2
    )
    return with_origin.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        total.alias("n_values"),
        (F.max("origin") + mean_shift).alias("mean_value"),
        when(total > 1, sqrt(greatest(sum_squares, lit(0.0)) / (total - 1))).alias(
            "std_value"
        ),
    )


def compute_training_profile(payments: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the training data statistics needed for monitoring, with one row per feature."""
    class_counts = count_by_class(payments)
    profile = compute_feature_profile(
        payments, get_feature_columns(payments.columns)
    ).drop("position", "n_rows")
    return profile.select(
        "*",
        lit(class_counts[NORMAL]).cast("bigint").alias("normal_rows"),
        lit(class_counts[FRAUD_LABEL]).cast("bigint").alias("fraud_rows"),
        lit(baseline.run_id).cast("bigint").alias("baseline_run_id"),
        lit(baseline.fraud_rate).cast("double").alias("baseline_fraud_rate"),
    )


def compare_profiles(
    reference: DataFrame, current: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a drift score for each row of the `current` profile, joined to `reference` on feature and `join_keys`.

    The score is the larger of the absolute changes in mean and standard deviation, divided by the reference
    standard deviation. It is null unless both sides have at least two values.
    """
    aliases = {
        "n_rows": "n_reference",
        "mean_value": "reference_mean",
        "std_value": "reference_std",
    }
    stat_cols = (
        col(name).alias(aliases[name]) for name in reference.columns if name in aliases
    )
    reference_stats = reference.select(*join_keys, "feature_name", *stat_cols)
    if not join_keys:
        reference_stats = broadcast(reference_stats)  # Only one row per feature
    mean_shift = F.abs(col("current_mean") - col("reference_mean"))
    std_shift = F.abs(col("current_std") - col("reference_std"))
    score = greatest(mean_shift, std_shift) / (col("reference_std") + EPSILON)
    return (
        current.withColumnsRenamed(
            {"mean_value": "current_mean", "std_value": "current_std"}
        )
        .join(reference_stats, [*join_keys, "feature_name"])
        .withColumn("drift_score", when(std_shift.isNotNull(), score))
        .withColumn("drifted", null_as_false(col("drift_score") > DRIFT_THRESHOLD))
    )


def summarize_drift(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize `compare_profiles` output per group: drifted features, the worst feature and an alert level."""
    score = col("drift_score")
    name = col("feature_name")
    n_drifted = count_if("drifted")
    severity_key = when(score.isNotNull(), struct(score, -col("position")))
    return comparison.groupBy(*keys).agg(
        count(score).cast("int").alias("compared_features"),
        n_drifted.cast("int").alias("drifted_features"),
        F.max(score).alias("max_score"),
        max_by(name, severity_key).alias("worst_feature"),
        when(n_drifted > DRIFTED_FEATURE_LIMIT, HIGH)
        .when(n_drifted > 0, MEDIUM)
        .otherwise(LOW)
        .alias("alert_level"),
        sort_array(collect_list(when(col("drifted"), struct(name, score)))).alias(
            "drift_scores"
        ),
    )


def summarize_drift_by_key(
    reference: DataFrame, current: DataFrame, key: str
) -> DataFrame:
    """Summarize drift for each value of `key`, such as a merchant, against the reference rows for that value."""
    reference, current = (
        df.filter(col(key).isNotNull()) for df in (reference, current)
    )
    profiles = (compute_feature_profile(df, keys=[key]) for df in (reference, current))
    comparison = compare_profiles(*profiles, [key]).withColumnRenamed(
        "n_rows", "n_current"
    )
    return summarize_drift(comparison, [key, "n_reference", "n_current"])


def rate_drift(fraud_rate: Column, baseline: Baseline) -> Column:
    """Return the absolute change in fraud rate as a fraction of the baseline rate."""
    return F.abs(relative_drop(lit(baseline.fraud_rate), fraud_rate))


def detect_drift(
    reference: DataFrame,
    current: DataFrame,
    baseline: Baseline,
    key: str,
    expected_features: Sequence[str] = FEATURE_COLS,
    ignored_features: Sequence[str] = (),
) -> DataFrame:
    """Return a `drift_type`, an `alert_level` and details for each value of `key` in the `current` payments.

    `reference` is the profile of `expected_features`. If the payments have missing or new features, the alert
    is critical and no drift statistics are computed. `ignored_features` never count as drifted.
    """
    actual_features = [
        name for name in get_feature_columns(current.columns) if name != key
    ]
    missing = sorted(set(expected_features) - set(actual_features))
    new = sorted(set(actual_features) - set(expected_features))
    monitored_features = (
        []
        if missing or new
        else [name for name in expected_features if name not in ignored_features]
    )
    # Profile the label together with the features so the payments are scanned only once.
    profile = materialize(
        compute_feature_profile(current, [*monitored_features, LABEL_COL], [key])
    )
    label_profile = profile.filter(col("feature_name") == LABEL_COL)
    label_stats = label_profile.select(
        key, "n_rows", col("mean_value").alias("fraud_rate")
    )
    if missing or new:
        alerts = add_schema_drift_alerts(label_stats)
    else:
        summaries = summarize_drift(compare_profiles(reference, profile), [key])
        alerts = _add_statistical_drift_alerts(
            label_stats.join(summaries, key), baseline
        )
    return alerts.select(
        key,
        "n_rows",
        "drifted_features",
        "fraud_rate",
        "rate_drift",
        "drift_type",
        "alert_level",
        "drift_scores",
        lit(missing).cast("array<string>").alias("missing_features"),
        lit(new).cast("array<string>").alias("new_features"),
    )


def add_schema_drift_alerts(df: DataFrame) -> DataFrame:
    """Mark every row as critical schema drift, with null drift statistics."""
    return df.withColumns(
        {
            "drifted_features": lit(None).cast("int"),
            "rate_drift": lit(None).cast("double"),
            "drift_scores": lit(None).cast(
                "array<struct<feature_name: string, drift_score: double>>"
            ),
            "drift_type": lit("schema_drift"),
            "alert_level": lit(CRITICAL),
        }
    )


def _add_statistical_drift_alerts(
    summaries: DataFrame, baseline: Baseline
) -> DataFrame:
    rate_change = rate_drift(col("fraud_rate"), baseline)
    rate_drifted = rate_change > DRIFT_THRESHOLD
    features_drifted = col("drifted_features") > 0
    drift_type = when(features_drifted, "distribution_drift").when(
        rate_drifted, "class_imbalance_drift"
    )
    alert_level = when(rate_drifted, HIGH).otherwise(col("alert_level"))
    return summaries.withColumns(
        {
            "rate_drift": rate_change,
            "drift_type": drift_type,
            "alert_level": alert_level,
        }
    )
