"""ROC and precision-recall curves for a scored table, and the areas under them (AUC).

Scores are neither rounded nor binned. Tied scores are aggregated before the first shuffle, and cumulative
counts are computed per range partition, so neither a large group nor a heavily tied score causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwatch.functions.numeric import array_literal, null_as_false, ratio_or_zero
from tillwatch.operators.histograms import compute_histogram
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.metrics import is_predicted_fraud, with_classification_metrics
from tillwatch.operators.ordering import with_row_number, with_running_totals
from tillwatch.runtime import materialize
from tillwatch.schema import FRAUD_LABEL, LABEL_COL, NORMAL, SCORE_COL

DENSITY_BINS = 50
BLOCK_POINTS = 1024

# The approximate AUC metrics bin each group at 2**9 - 1 quantiles of its fraud rows' scores.
SEARCH_STEPS = 9
N_CUT_POINTS = 2**SEARCH_STEPS - 1


def _class_count_aggs() -> list[Column]:
    return [
        count_if(col(LABEL_COL) == FRAUD_LABEL).alias("frauds"),
        count_if(col(LABEL_COL) == NORMAL).alias("normals"),
    ]


def compute_operating_points(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score, the input for all exact curves, AUCs and thresholds.

    `frauds` and `normals` count the rows with that score; `tp` and `fp` count those at or above it.
    `point_no` starts at 1 for the highest score. Group totals of the last three are added as `<name>_total`.
    """
    counts = scored.groupBy(*keys, SCORE_COL).agg(*_class_count_aggs())
    increments = {"point_no": lit(1), "tp": col("frauds"), "fp": col("normals")}
    return with_running_totals(counts, keys, [desc(SCORE_COL)], increments)


def summarize_operating_points(
    points: DataFrame, keys: Sequence[str] = (), flagged: Column | None = None
) -> DataFrame:
    """Aggregate the output of `compute_operating_points` to one row per group.

    Returns row counts, AUCs, and the confusion counts and classification metrics for `flagged`.
    `auc_pr` is the average precision (a step-wise sum); `auc_pr_trapezoid` uses the trapezoidal rule.
    AUCs are null unless both classes are present.
    """
    flagged = is_predicted_fraud() if flagged is None else flagged
    frauds, normals, tp, fp = map(col, ("frauds", "normals", "tp", "fp"))
    total_frauds = F.sum(frauds)
    total_normals = F.sum(normals)
    precision = try_divide(tp, tp + fp)
    prev_precision = coalesce(
        try_divide(tp - frauds, tp - frauds + fp - normals), lit(1.0)
    )

    def average_per_fraud(term: Column) -> Column:
        return when(
            (total_frauds > 0) & (total_normals > 0), F.sum(term) / total_frauds
        )

    flagged_frauds = zeroifnull(F.sum(when(flagged, frauds)))
    flagged_normals = zeroifnull(F.sum(when(flagged, normals)))
    summary = points.groupBy(*keys).agg(
        zeroifnull(total_frauds + total_normals).alias("n_rows"),
        zeroifnull(total_frauds).alias("fraud_rows"),
        try_divide(average_per_fraud(normals * (tp - frauds / 2)), total_normals).alias(
            "auc_roc"
        ),
        average_per_fraud(frauds * precision).alias("auc_pr"),
        average_per_fraud(frauds * (precision + prev_precision) / 2).alias(
            "auc_pr_trapezoid"
        ),
        (zeroifnull(total_normals) - flagged_normals).alias("tn"),
        flagged_normals.alias("fp"),
        (zeroifnull(total_frauds) - flagged_frauds).alias("fn"),
        flagged_frauds.alias("tp"),
    )
    return with_classification_metrics(summary)


def compute_score_metrics(
    scored: DataFrame, keys: Sequence[str] = (), flagged: Column | None = None
) -> DataFrame:
    """Compute and summarize the operating points of a scored table. `flagged` may reference the score and keys."""
    return summarize_operating_points(
        compute_operating_points(scored, keys), keys, flagged
    )


def roc_curve(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve from the origin, dropping points that lie midway between their two neighbours."""
    # The window is partitioned by block. Each block's first point is duplicated into the previous block
    # so that `lead` works across block boundaries.
    block = floor(col("point_no") / BLOCK_POINTS)
    step = struct("frauds", "normals")
    blocks = when(
        col("point_no") % BLOCK_POINTS == 0, array(block, block - 1)
    ).otherwise(array(block))
    next_step = lead(step).over(Window.partitionBy(*keys, "block").orderBy("point_no"))
    with_next_step = points.withColumn("block", explode(blocks)).withColumn(
        "next_step", next_step
    )
    is_corner = (col("point_no") == 1) | ~null_as_false(step == col("next_step"))
    corners = with_next_step.filter((col("block") == block) & is_corner)
    counts = corners.select(*keys, SCORE_COL, "tp", "fp", "tp_total", "fp_total")
    return _prepend_origin(
        with_row_number(counts, keys, [desc(SCORE_COL)], "point_no"), keys
    ).select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
    )


def precision_recall_curve(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at each distinct score, preceded by a point with precision 1 and recall 0."""
    precision = coalesce(try_divide("tp", col("tp") + col("fp")), lit(1.0))
    return _prepend_origin(points, keys).select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        precision.alias("precision_fraud"),
        ratio_or_zero("tp", "tp_total").alias("recall_fraud"),
    )


def _prepend_origin(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an origin point (`point_no` 0, no predicted positives) before each group's first point."""
    point = struct("point_no", col(SCORE_COL).alias("threshold"), "tp", "fp")
    origin = expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    )
    output_points = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points.select(*keys, "tp_total", "fp_total", inline(output_points))


def score_density(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute a histogram of the scores for each group and class."""
    values = materialize(scored.select(*keys, LABEL_COL, col(SCORE_COL).alias("value")))
    return compute_histogram(values, [*keys, LABEL_COL], lit(DENSITY_BINS))


def estimate_auc_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC within 0.005 and average precision within 0.02, without ranking or shuffling the scores.

    Each group is binned at quantiles of its fraud rows' scores. A score equal to a cut point gets its own bin,
    so heavy ties are counted exactly. Only the order within the bins between cut points is unknown, and none
    of those holds more than about 0.2% of the fraud rows, which bounds the error for any distribution.
    """
    scores = materialize(scored.select(*keys, LABEL_COL, SCORE_COL))
    quantiles = array_literal([i / (N_CUT_POINTS - 1) for i in range(N_CUT_POINTS)])
    fraud_rows = scores.filter(col(LABEL_COL) == FRAUD_LABEL)
    cuts = fraud_rows.groupBy(*keys).agg(
        array_distinct(percentile_approx(SCORE_COL, quantiles)).alias("cuts")
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("cuts", index + stride - 1) < col(SCORE_COL), index + stride
        ).otherwise(index)

    strides = lit([2**step for step in reversed(range(SEARCH_STEPS))])
    bins = (
        join_lookup(scores, cuts, keys, "left", row_bytes=10 * N_CUT_POINTS)
        .withColumn("cuts_below", aggregate(strides, lit(0), binary_search_step))
        .withColumn(
            "on_cut", null_as_false(get("cuts", "cuts_below") == col(SCORE_COL))
        )
        .groupBy(*keys, "cuts_below", "on_cut")
        .agg(*_class_count_aggs())
    )

    bin_window = Window.partitionBy(*keys).orderBy(desc("cuts_below"), desc("on_cut"))
    higher_bins = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    frauds, normals, tp, fp = map(col, ("frauds", "normals", "tp", "fp"))
    # A fraud row on a cut point ties with its whole bin; one between cut points is assumed to rank mid-bin.
    bin_weight = when(col("on_cut"), 1.0).otherwise(0.5)
    precision = try_divide(
        tp + bin_weight * frauds, tp + fp + bin_weight * (frauds + normals)
    )
    has_both_classes = (F.sum(frauds) > 0) & (F.sum(normals) > 0)
    auc_roc = F.sum(normals * (tp + frauds / 2)) / F.sum(frauds) / F.sum(normals)
    cumulative_counts = bins.withColumns(
        {
            "tp": zeroifnull(F.sum(frauds).over(higher_bins)),
            "fp": zeroifnull(F.sum(normals).over(higher_bins)),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(frauds + normals).alias("n_rows"),
        F.sum(frauds).alias("fraud_rows"),
        when(has_both_classes, auc_roc).alias("auc_roc"),
        when(has_both_classes, F.sum(frauds * precision) / F.sum(frauds)).alias(
            "auc_pr"
        ),
    )
