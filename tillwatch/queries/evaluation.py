"""Queries that evaluate model versions, mostly using logged predictions with ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tillwatch.models.registry import ModelRegistry
from tillwatch.operators import curves, metrics, thresholds
from tillwatch.operators.selection import filter_labelled
from tillwatch.plans.evaluation import compare_versions, evaluate
from tillwatch.schema import MERCHANT_COL, VERSION_COL
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.workspace import Workspace


def evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving version on labelled production payments: metrics, best threshold and cross-validation."""
    workspace = Workspace.scratch(spark, data_dir)
    return evaluate(
        workspace, ModelRegistry(workspace).serving(), workspace.live(), "production"
    )


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all stored versions on the same production payments, flagging the best and those that pass the gate."""
    workspace = Workspace.scratch(spark, data_dir)
    return compare_versions(workspace, workspace.live())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix counts and derived rates."""
    return metrics.compute_decision_metrics(
        InputTables(spark, data_dir).outcomes(), [VERSION_COL]
    ).drop("prediction_bias")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.build_classification_report(
        InputTables(spark, data_dir).outcomes(), [VERSION_COL]
    )


def bias_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each version over- or under-predicts fraud, and how high-value payments differ."""
    return metrics.compute_bias_by_amount(
        InputTables(spark, data_dir).outcomes(), [VERSION_COL]
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's exact ROC curve, dropping redundant points."""
    return curves.roc_curve(_points(spark, data_dir), [VERSION_COL])


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's exact precision-recall curve."""
    return curves.precision_recall_curve(_points(spark, data_dir), [VERSION_COL])


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's exact ROC AUC, average precision and trapezoidal PR AUC."""
    summary_df = curves.summarize_operating_points(
        _points(spark, data_dir), [VERSION_COL]
    )
    return summary_df.select(
        VERSION_COL, "n_rows", "fraud_rows", "auc_roc", "auc_pr", "auc_pr_trapezoid"
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's daily ROC AUC and average precision without sorting the prediction log."""
    outcomes_df = (
        InputTables(spark, data_dir)
        .outcomes()
        .withColumn("scored_day", to_date("scored_ts"))
    )
    return curves.estimate_auc_metrics(outcomes_df, [VERSION_COL, "scored_day"])


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's score distribution for normal and fraudulent payments."""
    return curves.score_density(InputTables(spark, data_dir).outcomes(), [VERSION_COL])


def threshold_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's F1 at 16 thresholds and select the best threshold."""
    return thresholds.search_grid(
        InputTables(spark, data_dir).outcomes(), [VERSION_COL]
    )


def serving_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving version's F1 at 16 thresholds on labelled production payments and select the best."""
    workspace = Workspace.scratch(spark, data_dir)
    model = ModelRegistry(workspace).serving().model
    return thresholds.search_grid(
        model.with_score(filter_labelled(workspace.live())), fallback=model.threshold
    )


def best_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's metrics at the default threshold and at the threshold that maximizes F1."""
    return thresholds.compare_with_best(_points(spark, data_dir), [VERSION_COL])


def merchant_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, fraud-class metrics and prediction bias per merchant and version."""
    outcomes_df = (
        InputTables(spark, data_dir).outcomes().filter(col(MERCHANT_COL).isNotNull())
    )
    return curves.compute_score_metrics(
        outcomes_df, [MERCHANT_COL, VERSION_COL]
    ).select(
        MERCHANT_COL,
        VERSION_COL,
        "n_rows",
        "fraud_rows",
        (col("tp") + col("fp")).alias("flagged_rows"),
        "auc_roc",
        *metrics.FRAUD_METRICS,
        "prediction_bias",
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_operating_points(
        InputTables(spark, data_dir).outcomes(), [VERSION_COL]
    )
