"""Queries that maintain the run log, model registry, baseline and training table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.studies import apply_gates, final_metrics, winning_trials
from tillwatch.plans.records import register_passing_studies, save_snapshot
from tillwatch.schema import VERSION_COL
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.upserts import merge_live_payments, merge_run_records


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the append-only run log into a table holding the latest value of each entry."""
    return merge_run_records(Workspace.scratch(spark, data_dir)).drop("logged_ts")


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial with the highest validation recall in each study, with its hyperparameters."""
    return winning_trials(InputTables(spark, data_dir).read("run_records"))


def model_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each study's model is ready for production, with its recall and overfitting checks."""
    return apply_gates(
        final_metrics(InputTables(spark, data_dir).read("run_records"))
    ).drop("last_logged_ts")


def model_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a staging version for each study that passes the release gates and return all registered versions."""
    workspace = Workspace.scratch(spark, data_dir)
    registry_df = register_passing_studies(workspace, workspace.read("run_records"))
    return registry_df.select(VERSION_COL, "study_id", "current_stage", "is_new")


def model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each loadable version's model signature with an example and return one row per version and field."""
    workspace = Workspace.scratch(spark, data_dir)
    return ModelRegistry(workspace).sign_with_example(workspace.history())


def baseline_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the payment history's statistics as the new baseline and return it with the five previous runs."""
    workspace = Workspace.scratch(spark, data_dir)
    return save_snapshot(workspace, workspace.history()).select(
        "age",
        "run_id",
        "num_samples",
        "num_features",
        "fraud_rate",
        "mean_amount",
        "mean_amount_normal",
        "mean_amount_fraud",
    )


def stream_training_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of labelled production payments into the training table and return the table."""
    return merge_live_payments(Workspace.scratch(spark, data_dir))
