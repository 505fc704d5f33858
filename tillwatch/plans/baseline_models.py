"""Baseline models evaluated on a random 20% holdout set, as a benchmark for other models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.numeric import name_at
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import ForestLearner, Learner, LogisticLearner, fit_all
from tillwatch.models.validation import (
    MODEL_NO,
    auc_spread,
    first_best,
    score_out_of_fold,
    score_with_each,
)
from tillwatch.operators.baselines import BASELINE_METRICS
from tillwatch.operators.curves import (
    compute_operating_points,
    precision_recall_curve,
    roc_curve,
    compute_score_metrics,
    summarize_operating_points,
)
from tillwatch.operators.metrics import CONFUSION_COLUMNS, is_predicted_fraud
from tillwatch.operators.quality import require_payments
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.selection import select_training_rows
from tillwatch.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    select_splits,
    split_by_class,
)
from tillwatch.runtime import materialize, run_concurrently, records_to_df
from tillwatch.schema import (
    FEATURE_COLS,
    FEATURE_AND_LABEL_COLS,
    ID_COL,
    LABEL_COL,
    SCORE_COL,
)
from tillwatch.sources.workspace import Workspace

MODEL_NAME = "model_name"
BASELINE_LEARNERS = {
    "logistic": LogisticLearner(balanced=True),
    "forest": ForestLearner(balanced=True),
}
TOP_FEATURES = 15
DECIMALS = 4

_TEST_SIZE_ALIASES = {"n_rows": "n_test", "fraud_rows": "test_frauds"}
_COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, test_frauds bigint, auc_roc double, "
    "precision_fraud double, recall_fraud double, f1_fraud double, cv_mean_auc double, cv_std_auc double, "
    "is_best boolean"
)


def score_with_holdout(payments: DataFrame, learner: Learner) -> DataFrame:
    """Fit on 80% of the usable payments and score all of them, so the train and test splits can be compared."""
    split_df = split_by_class(select_training_rows(payments))
    scored_df = FraudModel.fit(select_splits(split_df, TRAIN), learner).with_score(
        split_df
    )
    return scored_df.select(
        ID_COL,
        LABEL_COL,
        SPLIT,
        SCORE_COL,
        is_predicted_fraud().cast("int").alias("prediction"),
    )


def compare_on_holdout(
    payments: DataFrame, learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit each named learner on the same 80% of the usable payments and return its test metrics."""
    split_df = split_by_class(select_training_rows(payments))
    train_df = select_splits(split_df, TRAIN)
    scored_df = score_with_each(
        select_splits(split_df, TEST), fit_all(train_df, list(learners.values()))
    )
    metadata_cols = {
        MODEL_NAME: name_at(learners, MODEL_NO),
        "n_train": lit(train_df.count()).cast("bigint"),
    }
    return (
        compute_score_metrics(scored_df, [MODEL_NO])
        .withColumns(metadata_cols)
        .withColumnsRenamed(_TEST_SIZE_ALIASES)
    )


def compare_baselines(
    workspace: Workspace,
    payments: DataFrame,
    learners: Mapping[str, Learner] = BASELINE_LEARNERS,
) -> DataFrame:
    """Test and cross-validate each learner on standardized features and return one row of rounded metrics per learner.

    Confusion counts, curves and each model's top features are written to `baseline_models`.
    """
    split_df = split_by_class(
        select_training_rows(require_payments(payments, FEATURE_AND_LABEL_COLS))
    )
    scaled_df = materialize(
        Scaler.fit(select_splits(split_df, TRAIN), FEATURE_COLS).apply(split_df)
    )
    train_df = select_splits(scaled_df, TRAIN)

    def cross_validate(learner: Learner) -> tuple[float, float]:
        return auc_spread(
            score_out_of_fold(
                train_df, lambda fold_train_df: FraudModel.fit(fold_train_df, learner)
            )
        )

    test_metrics, *cv_stats = run_concurrently(
        workspace.spark,
        lambda: _evaluate_and_report(
            workspace, learners, train_df, select_splits(scaled_df, TEST)
        ),
        *(partial(cross_validate, learner) for learner in learners.values()),
    )
    n_train = train_df.count()
    best_index = first_best([test_metrics[name]["auc_roc"] for name in learners])
    records = (
        test_metrics[name]
        | {
            "n_train": n_train,
            "cv_mean_auc": mean,
            "cv_std_auc": std,
            "is_best": i == best_index,
        }
        for i, (name, (mean, std)) in enumerate(zip(learners, cv_stats, strict=True))
    )
    metric_cols = (*BASELINE_METRICS, "cv_mean_auc", "cv_std_auc")
    comparison_df = records_to_df(workspace.spark, records, _COMPARISON_SCHEMA)
    return comparison_df.withColumns(
        {name: F.round(name, DECIMALS) for name in metric_cols}
    )


def _evaluate_and_report(
    workspace: Workspace,
    learners: Mapping[str, Learner],
    train_df: DataFrame,
    test_df: DataFrame,
) -> dict[str, dict]:
    """Fit and test every learner, write the report tables, and return the metrics keyed by model name."""
    classifiers = fit_all(train_df, list(learners.values()))
    scored_df = score_with_each(test_df, classifiers).withColumn(
        MODEL_NAME, name_at(learners, MODEL_NO)
    )
    points_df = materialize(compute_operating_points(scored_df, [MODEL_NAME]))
    metrics_df = materialize(summarize_operating_points(points_df, [MODEL_NAME]))

    outputs = {
        "confusion": lambda: metrics_df.select(MODEL_NAME, *CONFUSION_COLUMNS),
        "roc_points": lambda: roc_curve(points_df, [MODEL_NAME]),
        "precision_recall_points": lambda: precision_recall_curve(
            points_df, [MODEL_NAME]
        ),
    }
    for name, classifier in zip(learners, classifiers, strict=True):
        importance_df = FraudModel(classifier).importance(workspace.spark).coalesce(1)
        outputs[f"{name}_importance"] = partial(
            importance_df.where, col("rank_no") <= TOP_FEATURES
        )
    workspace.replace_tables("baseline_models", outputs)
    return {
        row[MODEL_NAME]: row.asDict()
        for row in metrics_df.withColumnsRenamed(_TEST_SIZE_ALIASES).collect()
    }
