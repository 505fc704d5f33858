"""Queries that score payments, JSON requests and form entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.registry import ModelRegistry
from tillwatch.models.serving import PROBABILITY, predict_payments, build_input_example
from tillwatch.plans.promotion import promote_and_score
from tillwatch.plans.scoring import load_or_retrain, score_payments, score_requests
from tillwatch.schema import ID_COL, LABEL_COL, VERSION_COL
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.scoring import serve_forms, serve_requests


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all production payments with the serving model version at the default and service thresholds."""
    workspace = Workspace.scratch(spark, data_dir)
    return score_payments(workspace, workspace.live()).drop("tuned_prediction")


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest staged model version and score all production payments at the tuned and service thresholds."""
    workspace = Workspace.scratch(spark, data_dir)
    return promote_and_score(workspace, workspace.live())


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog of JSON requests and return one row per request, whether scored or rejected."""
    workspace = Workspace.scratch(spark, data_dir)
    return score_requests(workspace, workspace.read("score_requests")).select(
        "request_id",
        "status",
        VERSION_COL,
        PROBABILITY,
        "normal_probability",
        "prediction",
        "is_fraud",
    )


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of JSON requests, predicting fraud at the service's low decision threshold."""
    prediction = col("flagged").cast("int").alias("prediction")
    responses_df = serve_requests(Workspace.scratch(spark, data_dir))
    return responses_df.select("request_id", "status", PROBABILITY, prediction)


def form_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score a stream of form entries. Very large amounts are always classified as fraud."""
    return serve_forms(Workspace.scratch(spark, data_dir)).select(
        "entry_id",
        "accepted",
        "user_time",
        "user_amount",
        "overridden",
        PROBABILITY,
        "normal_probability",
        "confidence_pct",
        "prediction",
        "verdict",
    )


def load_or_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score production payments with the saved model, retraining first if it cannot be loaded."""
    workspace = Workspace.scratch(spark, data_dir)
    predictions_df = predict_payments(workspace.live(), load_or_retrain(workspace))
    return predictions_df.select(ID_COL, LABEL_COL, PROBABILITY, "prediction")


def build_model_input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments with no missing values, along with the serving model's predictions."""
    workspace = Workspace.scratch(spark, data_dir)
    return build_input_example(
        workspace.history(), ModelRegistry(workspace).serving().model
    )
