"""Evaluation of registered models on labelled payments."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tillwatch.errors import ClassSizeError
from tillwatch.functions.numeric import null_as_false, non_finite_to_zero
from tillwatch.models.fraud_model import FraudModel, impute_features
from tillwatch.models.learners import ForestLearner
from tillwatch.models.registry import ModelVersion, ModelRegistry
from tillwatch.models.table_forest import split_into_broadcast_groups
from tillwatch.models.validation import (
    MODEL_NO,
    auc_spread,
    score_out_of_fold,
    score_with_each,
)
from tillwatch.operators.curves import (
    compute_operating_points,
    precision_recall_curve,
    roc_curve,
    score_density,
    compute_score_metrics,
    summarize_operating_points,
)
from tillwatch.operators.metrics import FRAUD_METRICS, compute_bias_by_amount
from tillwatch.operators.selection import filter_labelled
from tillwatch.operators.studies import MIN_AUC, MIN_RECALL
from tillwatch.operators.thresholds import search_grid
from tillwatch.plans.records import StudyLog
from tillwatch.runtime import (
    map_concurrently,
    materialize,
    run_concurrently,
    records_to_df,
)
from tillwatch.schema import AMOUNT_COL, ID_COL, LABEL_COL, SCORE_COL, VERSION_COL
from tillwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

TOP_FEATURES = 10

_SUMMARY_SCHEMA = (
    "model_version bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
    "precision_fraud double, recall_fraud double, f1_fraud double, specificity double, auc_roc double, "
    "auc_pr double, prediction_bias double, best_threshold double, cv_mean_auc double, cv_std_auc double"
)
_COMPARISON_SCHEMA = (
    "model_version bigint, current_stage string, n_rows bigint, auc_roc double, precision_fraud double, "
    "recall_fraud double, f1_fraud double"
)


def evaluate(
    workspace: Workspace, version: ModelVersion, payments: DataFrame, dataset_name: str
) -> DataFrame:
    """Evaluate a model version on the labelled `payments` and return a single summary row.

    Curves, score densities and JSON reports on feature importance and bias are written to
    `evaluations/<dataset_name>/<version>`. All metrics are written to the run log prefixed with `dataset_name`,
    which keeps them separate from the test metrics that the release gates read.
    """
    labelled_df = filter_labelled(payments)
    model = version.model
    metrics, (cv_mean_auc, cv_std_auc) = run_concurrently(
        workspace.spark,
        lambda: _score_and_report(
            workspace,
            f"evaluations/{dataset_name}/{version.number}",
            version,
            labelled_df,
        ),
        lambda: _cross_validate(labelled_df, model),
    )
    metrics |= {"cv_mean_auc": cv_mean_auc, "cv_std_auc": cv_std_auc}

    run_params = {
        VERSION_COL: version.number,
        "n_rows": metrics["n_rows"],
        "n_features": len(model.features),
    }
    study_log = StudyLog(workspace)
    study_log.add(
        params={f"{dataset_name}.{name}": value for name, value in run_params.items()},
        metrics={f"{dataset_name}.{name}": value for name, value in metrics.items()},
    )
    study_log.write()
    return records_to_df(workspace.spark, [metrics | run_params], _SUMMARY_SCHEMA)


def compare_versions(workspace: Workspace, payments: DataFrame) -> DataFrame:
    """Evaluate every loadable model version and return one row of metrics per version.

    Each pass over the labelled `payments` scores with as many models as fit in a single broadcast.
    """
    versions = ModelRegistry(workspace).loadable()
    labelled_df = filter_labelled(payments).select(
        LABEL_COL, *impute_features(payments)
    )
    records = [
        {VERSION_COL: version.number, "current_stage": version.stage}
        for version in versions
    ]
    for group in split_into_broadcast_groups(
        [version.entry["n_nodes"] for version in versions]
    ):
        forests = map_concurrently(
            workspace.spark, lambda version: version.load().classifier, versions[group]
        )
        for metrics in compute_score_metrics(
            score_with_each(labelled_df, forests), [MODEL_NO]
        ).collect():
            records[group.start + metrics[MODEL_NO]] |= metrics.asDict()
        for forest in forests:
            forest.release()

    auc = col("auc_roc")
    is_top_ranked = row_number().over(Window.orderBy(auc.desc(), VERSION_COL)) == 1
    metrics_df = records_to_df(workspace.spark, records, _COMPARISON_SCHEMA).fillna(
        0, ["n_rows", *FRAUD_METRICS]
    )
    return metrics_df.select(
        "*",
        null_as_false((auc >= MIN_AUC) & (col("recall_fraud") >= MIN_RECALL)).alias(
            "meets_criteria"
        ),
        (is_top_ranked & auc.isNotNull()).alias("is_best"),
    )


def _score_and_report(
    workspace: Workspace, output_dir: str, version: ModelVersion, labelled_df: DataFrame
) -> dict:
    """Score the payments once, write the evaluation tables and reports, and return the metrics."""
    versioned_df = version.model.with_score(labelled_df).withColumn(
        VERSION_COL, lit(version.number)
    )
    scored_df = materialize(
        versioned_df.select(VERSION_COL, LABEL_COL, SCORE_COL, AMOUNT_COL)
    )
    points_df = materialize(compute_operating_points(scored_df))
    tables = {
        "roc_points": lambda: roc_curve(points_df),
        "precision_recall_points": lambda: precision_recall_curve(points_df),
        "score_density": lambda: score_density(scored_df),
    }
    importance_df = version.model.importance(workspace.spark).filter(
        col("rank_no") <= TOP_FEATURES
    )
    reports = {
        "feature_importance": lambda: importance_df.coalesce(1),
        "bias": lambda: compute_bias_by_amount(scored_df, [VERSION_COL]),
    }
    summary, grid_result, *_ = run_concurrently(
        workspace.spark,
        lambda: summarize_operating_points(points_df).first(),
        lambda: search_grid(scored_df).first(),
        lambda: workspace.replace_tables(output_dir, tables),
        lambda: workspace.replace_tables(output_dir, reports, file_format="json"),
    )
    return summary.asDict() | {"best_threshold": grid_result.best_threshold}


def _cross_validate(
    labelled_df: DataFrame, model: FraudModel
) -> tuple[float | None, float | None]:
    """Cross-validate a forest of the model's size and return the mean and standard deviation of its ROC AUC."""
    forest = ForestLearner(model.classifier.n_trees, model.classifier.max_depth)
    # MLlib rejects infinite values, so impute them with 0 along with the missing values.
    imputed_df = labelled_df.select(
        ID_COL, LABEL_COL, *impute_features(labelled_df, fill=non_finite_to_zero)
    )
    try:
        return auc_spread(
            score_out_of_fold(
                imputed_df, lambda train_df: FraudModel.fit(train_df, forest)
            )
        )
    except ClassSizeError as error:
        log.warning("skipping cross-validation: %s", error)
        return None, None
