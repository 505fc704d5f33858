"""Queries that fit, cross-validate, compare and tune models on the complete, labelled rows of the payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, log1p, pmod

from tillwatch.functions.numeric import finite_or_null, null_as_false
from tillwatch.functions.timestamps import SECONDS_PER_HOUR
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import (
    BOOSTING_PRESETS,
    BoostingLearner,
    ForestLearner,
    LogisticLearner,
)
from tillwatch.models.validation import auc_band, score_out_of_fold, summarize_folds
from tillwatch.operators.metrics import DEFAULT_THRESHOLD, FRAUD_METRICS
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.selection import select_training_rows
from tillwatch.operators.splitting import FOLD
from tillwatch.plans import experiments
from tillwatch.plans.baseline_models import (
    MODEL_NAME,
    compare_baselines,
    compare_on_holdout,
    score_with_holdout,
)
from tillwatch.plans.custom_features import train_score_and_monitor
from tillwatch.plans.training import train
from tillwatch.plans.tuning import tune_for_recall
from tillwatch.runtime import records_to_df
from tillwatch.schema import (
    AMOUNT_COL,
    COMPONENT_COLS,
    FEATURE_COLS,
    ID_COL,
    LABEL_COL,
    SCORE_COL,
    TIME_COL,
)
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.workspace import Workspace

# Use a tight convergence tolerance so that even the smallest coefficient is reliable.
PRECISE_LOGISTIC = LogisticLearner(balanced=True, tolerance=1e-10)
WEIGHTED_FOREST = ForestLearner(balanced=True)
TOP_TERMS = 10


def get_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression on standardized features and rank its coefficients by magnitude."""
    model = FraudModel.fit(
        _load_training_data(spark, data_dir), PRECISE_LOGISTIC, scaled=FEATURE_COLS
    )
    intercept_records = [
        {"term": "intercept", "coefficient": model.classifier.intercept}
    ]
    intercept_df = records_to_df(
        spark, intercept_records, "term string, coefficient double, rank_no int"
    )
    return intercept_df.union(model.importance(spark)).withColumn(
        "in_top_ten", null_as_false(col("rank_no") <= TOP_TERMS)
    )


def cross_validate_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ROC AUC stability of a class-weighted logistic regression over five folds assigned in id order."""
    df = _load_training_data(spark, data_dir)
    scaled_df = Scaler.fit(df, FEATURE_COLS).apply(df)
    scored_df = score_out_of_fold(
        scaled_df,
        lambda train_df: FraudModel.fit(train_df, PRECISE_LOGISTIC),
        shuffle=False,
    )
    return auc_band(scored_df)


def summarize_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and spread of an unweighted logistic regression's metrics over five shuffled folds."""
    df = _load_training_data(spark, data_dir)
    return summarize_folds(
        score_out_of_fold(
            df,
            lambda train_df: FraudModel.fit(train_df, LogisticLearner(), FEATURE_COLS),
        )
    )


def score_random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training set and a 20% holdout set with a class-weighted random forest."""
    return score_with_holdout(InputTables(spark, data_dir).history(), WEIGHTED_FOREST)


def rank_random_forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a class-weighted random forest."""
    df = _load_training_data(spark, data_dir)
    importance_df = FraudModel.fit(df, WEIGHTED_FOREST).importance(spark)
    n_rows = lit(df.count()).cast("bigint").alias("n_rows")
    return importance_df.select("feature_name", n_rows, "importance", "rank_no")


def compute_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's out-of-fold score with a class-weighted random forest."""
    df = _load_training_data(spark, data_dir)
    scored_df = score_out_of_fold(
        df, lambda train_df: FraudModel.fit(train_df, WEIGHTED_FOREST)
    )
    prediction = (col(SCORE_COL) >= DEFAULT_THRESHOLD).cast("int").alias("prediction")
    return scored_df.select(ID_COL, LABEL_COL, FOLD, SCORE_COL, prediction)


def score_gbt_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training set and a 20% holdout set with gradient-boosted trees."""
    return score_with_holdout(InputTables(spark, data_dir).history(), BoostingLearner())


def compare_gbt_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two deeper gradient boosting presets, one with subsampling, on the same holdout set."""
    comparison_df = compare_on_holdout(
        InputTables(spark, data_dir).history(), BOOSTING_PRESETS
    )
    preset = col(MODEL_NAME).alias("preset_name")
    return comparison_df.select(
        preset,
        "n_train",
        "n_test",
        "test_frauds",
        "auc_roc",
        "tp",
        "fp",
        *FRAUD_METRICS
    )


def baseline_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a class-weighted logistic regression with a class-weighted random forest."""
    workspace = Workspace.scratch(spark, data_dir)
    return compare_baselines(workspace, workspace.history())


def compare_samplers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six resampling strategies by logistic regression performance."""
    return experiments.rank_samplers(InputTables(spark, data_dir).history()).drop(
        "failure"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, a random forest and gradient-boosted trees on the same SMOTE-balanced data."""
    return experiments.rank_families(InputTables(spark, data_dir).history())


def tune_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try 50 logistic regression regularization settings and report the best ROC AUC gain over the default."""
    return experiments.tune_penalty(InputTables(spark, data_dir).history())


def tree_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a forest and boosted trees with 50 trials each; report each best trial's test metrics and ROC AUC gain."""
    return experiments.tune_trees(InputTables(spark, data_dir).history())


def feature_engineering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and monitor with hour of day and log amount replacing the time; return one row per feature."""
    workspace = Workspace.scratch(spark, data_dir)
    hour_of_day = pmod(floor(finite_or_null(TIME_COL) / SECONDS_PER_HOUR), lit(24))
    derived_cols = {"log_amount": log1p(AMOUNT_COL), "hour_of_day": hour_of_day}
    history, live = (
        payments.withColumns(derived_cols)
        for payments in (workspace.history(), workspace.live())
    )
    return train_score_and_monitor(
        workspace, history, live, [*COMPONENT_COLS, AMOUNT_COL, *derived_cols]
    )


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a resampling strategy, model family, hyperparameters and threshold; return one row per candidate."""
    workspace = Workspace.scratch(spark, data_dir)
    return experiments.run_experiments(workspace, workspace.history()).drop("failure")


def recall_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune forest hyperparameters and thresholds for fraud recall, then refit and test; return one row per trial."""
    workspace = Workspace.scratch(spark, data_dir)
    return tune_for_recall(workspace, workspace.history())


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous training pipeline once, from raw payments to a gated model and a new baseline."""
    workspace = Workspace.scratch(spark, data_dir)
    return train(workspace, workspace.history())


def _load_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_rows(InputTables(spark, data_dir).history())
