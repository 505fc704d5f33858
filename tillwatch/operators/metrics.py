"""Confusion matrix counts and the classification metrics derived from them.

These operators take a scored table, with `class_label` and `score`, and arbitrary grouping keys, so the same
definitions apply to model versions, days, merchants, folds and tuning trials.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions.numeric import finite_or_null, null_as_false, ratio_or_zero
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.quantiles import compute_exact_quantiles
from tillwatch.runtime import materialize
from tillwatch.schema import AMOUNT_COL, FRAUD_LABEL, LABEL_COL, NORMAL, SCORE_COL

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
FRAUD_METRICS = ("precision_fraud", "recall_fraud", "f1_fraud")

# Payments with an amount above this quantile are considered high-value.
HIGH_VALUE_QUANTILE = 0.9


def is_predicted_fraud(score_col: str = SCORE_COL) -> Column:
    """Return whether the score is strictly above the default threshold, making fraud the more likely class.

    Explicit thresholds, by contrast, are inclusive.
    """
    return col(score_col) > DEFAULT_THRESHOLD


def confusion_count_aggs(flagged: Column) -> list[Column]:
    """Return aggregate expressions for tn, fp, fn and tp. Rows with a null label or flag are excluded."""
    is_normal = col(LABEL_COL) == NORMAL
    is_fraud = col(LABEL_COL) == FRAUD_LABEL
    conditions = (
        is_normal & ~flagged,
        is_normal & flagged,
        is_fraud & ~flagged,
        is_fraud & flagged,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions, strict=True)
    ]


def precision_recall_f1(
    tp: Column, fp: Column, fn: Column
) -> tuple[Column, Column, Column]:
    """Return the precision, recall and F1 score for one class. Undefined metrics are 0."""
    return (
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    )


def with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add the classification metrics derived from tn, fp, fn and tp. Undefined metrics are 0."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    total = tn + fp + fn + tp
    return confusion_counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, total),
            **dict(zip(FRAUD_METRICS, precision_recall_f1(tp, fp, fn), strict=True)),
            "specificity": ratio_or_zero(tn, tn + fp),
            "false_positive_rate": ratio_or_zero(fp, tn + fp),
            "false_negative_rate": ratio_or_zero(fn, tp + fn),
            "prediction_bias": ratio_or_zero(fp - fn, total),
        }
    )


def compute_decision_metrics(
    scored: DataFrame, keys: Sequence[str] = (), flagged: Column | None = None
) -> DataFrame:
    """Compute confusion counts and classification metrics per group. `flagged` defaults to `is_predicted_fraud`."""
    count_aggs = confusion_count_aggs(
        is_predicted_fraud() if flagged is None else flagged
    )
    return with_classification_metrics(scored.groupBy(*keys).agg(*count_aggs))


def build_classification_report(
    scored: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return four rows of metrics per group: one per class, the macro average and the support-weighted average."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    normals, frauds = tn + fp, fn + tp
    total = normals + frauds
    normal_metrics = precision_recall_f1(tn, fn, fp)
    fraud_metrics = precision_recall_f1(tp, fp, fn)
    metric_pairs = list(zip(normal_metrics, fraud_metrics, strict=True))
    report_rows = {
        "normal": (normal_metrics, normals),
        "fraud": (fraud_metrics, frauds),
        "macro_avg": ([(normal + fraud) / 2 for normal, fraud in metric_pairs], total),
        "weighted_avg": (
            [
                ratio_or_zero(normal * normals + fraud * frauds, total)
                for normal, fraud in metric_pairs
            ],
            total,
        ),
    }
    row_structs = [
        struct(
            lit(name).alias("line_name"),
            precision.alias("precision_value"),
            recall.alias("recall_value"),
            f1.alias("f1_value"),
            support.alias("support"),
        )
        for name, ((precision, recall, f1), support) in report_rows.items()
    ]
    return compute_decision_metrics(scored, keys).select(
        *keys, inline(array(*row_structs)), "accuracy"
    )


def compute_bias_by_amount(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's predicted and actual fraud rates, and actual rates for high- and low-value payments."""
    payments = materialize(
        scored.select(
            *keys, LABEL_COL, SCORE_COL, finite_or_null(AMOUNT_COL).alias("value")
        )
    )
    amount_thresholds = compute_exact_quantiles(
        payments, keys, {"amount_cut": HIGH_VALUE_QUANTILE}
    )
    is_high_value = null_as_false(col("value") > col("amount_cut"))
    predicted_rate = avg(is_predicted_fraud().cast("int"))
    actual_rate = avg(LABEL_COL)
    low_value_rate = avg(when(~is_high_value, col(LABEL_COL)))
    with_thresholds = join_lookup(payments, amount_thresholds, keys, "left")
    return with_thresholds.groupBy(*keys).agg(
        predicted_rate.alias("predicted_rate"),
        actual_rate.alias("actual_rate"),
        (predicted_rate - actual_rate).alias("prediction_bias"),
        F.max("amount_cut").alias("amount_cut"),
        count_if(is_high_value).alias("high_value_rows"),
        avg(when(is_high_value, col(LABEL_COL))).alias("high_value_fraud_rate"),
        when(bool_or(is_high_value), low_value_rate).alias("low_value_fraud_rate"),
    )
