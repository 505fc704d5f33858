"""Data quality checks for a payment table: schema, missing values, duplicates and suitability for training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    size,
    try_divide,
    when,
)

from tillwatch.errors import InputError
from tillwatch.functions.numeric import null_as_false, count_missing, nan_to_null
from tillwatch.operators.baselines import Baseline
from tillwatch.schema import (
    AMOUNT_COL,
    FEATURE_AND_LABEL_COLS,
    FRAUD_LABEL,
    ID_COL,
    LABEL_COL,
    TIME_COL,
    get_feature_columns,
)

REQUIRED_COLUMNS = (LABEL_COL, TIME_COL, AMOUNT_COL)

# Fraud rates outside this range trigger a warning.
EXPECTED_FRAUD_RATE_RANGE = (0.001, 0.1)

# A relative change in the fraud rate since the last run above this threshold counts as drift.
RATE_CHANGE_THRESHOLD = 0.1


def require_payments(
    payments: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the table unchanged; raise `InputError` if it is missing any of `columns` or is empty."""
    missing_columns = [name for name in columns if name not in payments.columns]
    if missing_columns:
        raise InputError(
            f"the payment table lacks required columns: {', '.join(missing_columns)}"
        )
    if payments.isEmpty():
        raise InputError("the payment table is empty")
    return payments


def compute_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its data type and counts of null, NaN, present and negative values."""
    types = dict(df.dtypes)
    count_exprs = [
        expr(
            f"""struct('{name}' AS column_name, '{types[name]}' AS data_type, count(*) AS n_rows,
                       count_if(`{name}` IS NULL) AS n_null, count_if(isnan(`{name}`)) AS n_nan,
                       count_if(`{name}` < 0) AS n_negative)"""
        )
        for name in columns
    ]
    n_missing = col("n_null") + col("n_nan")
    column_stats = df.agg(array(*count_exprs).alias("columns")).select(
        inline("columns")
    )
    return column_stats.withColumns(
        {"n_missing": n_missing, "n_present": col("n_rows") - n_missing}
    ).select(
        "column_name",
        "data_type",
        "n_rows",
        "n_null",
        "n_nan",
        "n_missing",
        "n_present",
        "n_negative",
    )


def count_duplicates(
    payments: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `n_copies`.

    Null and NaN are treated as equal. Partial aggregation collapses duplicates before the shuffle, so a
    heavily duplicated payment causes no skew. `extra_aggs` are additional aggregates computed per group.
    """
    return payments.groupBy(*map(nan_to_null, columns)).agg(
        count("*").alias("n_copies"), *extra_aggs
    )


def deduplicate_payments(
    payments: DataFrame, columns: Sequence[str] = FEATURE_AND_LABEL_COLS
) -> DataFrame:
    """Deduplicate on `columns`, keeping the row with the lowest id and adding the group size as `n_copies`."""
    passthrough_aggs = [
        min_by(name, ID_COL).alias(name)
        for name in payments.columns
        if name not in (ID_COL, *columns)
    ]
    return count_duplicates(
        payments, columns, F.min(ID_COL).alias(ID_COL), *passthrough_aggs
    ).select(*payments.columns, "n_copies")


def validate_labels(payments: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Return one row reporting whether the table has the expected row count, exactly two classes and any fraud."""
    label_counts = require_payments(payments).groupBy(LABEL_COL).count()
    totals = label_counts.agg(
        F.sum("count").alias("n_rows"),
        lit(len(get_feature_columns(payments.columns))).alias("num_features"),
        count(LABEL_COL).alias("n_labels"),
        F.sum(when(col(LABEL_COL) == FRAUD_LABEL, col("count")).otherwise(0)).alias(
            "fraud_rows"
        ),
        _weighted_mean(col(LABEL_COL), col("count")).alias("fraud_rate"),
    )
    has_expected_rows = (
        lit(True) if expected_rows is None else col("n_rows") == expected_rows
    )
    return totals.withColumn(
        "passed", has_expected_rows & (col("n_labels") == 2) & (col("fraud_rows") > 0)
    )


def build_validation_report(
    payments: DataFrame, baseline: Baseline | None
) -> DataFrame:
    """Build a one-row report of quality metrics, drift since the last run, and `errors` and `warnings` arrays.

    Missing values and a changed feature count are errors and make the table invalid. Duplicates and
    negative values are only counted. The table is scanned once.
    """
    features = get_feature_columns(require_payments(payments).columns)
    columns = [*features, LABEL_COL]
    n_copies = col("n_copies")
    metrics_df = count_duplicates(payments, columns).agg(
        F.sum(n_copies).alias("n_rows"),
        lit(len(features)).alias("num_features"),
        _weighted_mean(col(LABEL_COL), n_copies).alias("fraud_rate"),
        F.sum(n_copies * count_missing(columns)).alias("missing_values"),
        F.sum(n_copies - 1).alias("duplicate_rows"),
        F.sum(when(col(AMOUNT_COL) < 0, n_copies).otherwise(0)).alias(
            "negative_amounts"
        ),
        F.sum(when(col(TIME_COL) < 0, n_copies).otherwise(0)).alias("negative_times"),
    )

    rate = col("fraud_rate")
    baseline_rate = lit(baseline and baseline.fraud_rate).cast("double")
    drift_df = metrics_df.select(
        "*",
        null_as_false(~rate.between(*EXPECTED_FRAUD_RATE_RANGE)).alias("unusual_rate"),
        try_divide(F.abs(rate - baseline_rate), baseline_rate).alias("rate_drift"),
        lit(baseline is not None and baseline.num_features != len(features)).alias(
            "features_changed"
        ),
    )

    rate_drifted = null_as_false(col("rate_drift") > RATE_CHANGE_THRESHOLD)
    errors = {
        "some values are missing": col("missing_values") > 0,
        "the feature count differs from the last run": col("features_changed"),
    }
    warnings = {
        "the fraud rate is unusual": col("unusual_rate"),
        "the fraud rate has drifted since the last run": rate_drifted,
    }
    return drift_df.select(
        "*",
        (rate_drifted | col("features_changed")).alias("drift_detected"),
        (size(_build_message_array(errors)) == 0).alias("is_valid"),
        _build_message_array(errors).alias("errors"),
        _build_message_array(warnings).alias("warnings"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def _build_message_array(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, message) for message, condition in conditions.items()))
    )
