"""Exploratory profiling and pre-training validation of a payment table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when, zeroifnull

from tillwatch.functions.numeric import finite_or_null, count_missing
from tillwatch.functions.timestamps import timestamp_ntz_literal
from tillwatch.operators.baselines import find_latest_baseline
from tillwatch.operators.correlation import (
    compute_label_correlations,
    rank_correlations,
)
from tillwatch.operators.profile import duration_hours
from tillwatch.operators.quality import count_duplicates, build_validation_report
from tillwatch.runtime import materialize
from tillwatch.schema import (
    AMOUNT_COL,
    FEATURE_AND_LABEL_COLS,
    FRAUD_LABEL,
    LABEL_COL,
    NORMAL,
    TIME_COL,
)
from tillwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)


def explore(payments: DataFrame) -> DataFrame:
    """Summarize size, class imbalance, data quality, top correlated features, amounts and duration in one row.

    Class counts, missing values and correlations cover all rows. Amount and time statistics are computed
    after deduplication.
    """
    top_features_df = rank_correlations(
        compute_label_correlations(payments), top=1
    ).select("list_name", "feature_name")
    top_feature_by_list = dict(top_features_df.collect())

    n_copies = col("n_copies")
    amount = finite_or_null(AMOUNT_COL)
    seconds = finite_or_null(TIME_COL)
    is_normal = col(LABEL_COL) == NORMAL
    is_fraud = col(LABEL_COL) == FRAUD_LABEL
    n_normal, n_fraud = (
        zeroifnull(F.sum(when(condition, n_copies)))
        for condition in (is_normal, is_fraud)
    )
    return count_duplicates(payments, FEATURE_AND_LABEL_COLS).agg(
        n_normal.alias("normal_rows"),
        n_fraud.alias("fraud_rows"),
        try_divide(100.0 * n_fraud, n_normal + n_fraud).alias("fraud_pct"),
        try_divide(n_normal, n_fraud).alias("imbalance_ratio"),
        zeroifnull(F.sum(n_copies * count_missing(FEATURE_AND_LABEL_COLS))).alias(
            "missing_values"
        ),
        lit(top_feature_by_list.get("strongest"))
        .cast("string")
        .alias("strongest_feature"),
        lit(top_feature_by_list.get("lowest"))
        .cast("string")
        .alias("most_negative_feature"),
        zeroifnull(F.sum(n_copies - 1)).alias("duplicate_rows"),
        count("*").alias("n_rows"),
        avg(when(is_normal, amount)).alias("mean_amount_normal"),
        avg(when(is_fraud, amount)).alias("mean_amount_fraud"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.min(seconds).alias("min_time"),
        F.max(seconds).alias("max_time"),
        duration_hours(seconds).alias("duration_hours"),
    )


def validate(workspace: Workspace, payments: DataFrame) -> DataFrame:
    """Validate `payments` against the latest baseline and upsert the result as this run's JSON report."""
    validation_df = materialize(
        build_validation_report(
            payments, find_latest_baseline(workspace.state("training_runs"))
        )
    )
    report_df = validation_df.select(
        timestamp_ntz_literal(workspace.run_time).alias("run_ts"), "*"
    )
    workspace.table("validation_reports", "run_ts", file_format="json").upsert(
        report_df
    )
    result = validation_df.first()
    log.info(
        "valid: %s; errors: %s; warnings: %s",
        result.is_valid,
        result.errors,
        result.warnings,
    )
    return validation_df
