"""Batch scoring of payments and requests, and model loading with a retraining fallback."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import ForestLearner
from tillwatch.models.registry import ModelVersion, ModelRegistry
from tillwatch.models.serving import (
    PROBABILITY,
    SCORED,
    predict_payments,
    predict_requests,
)
from tillwatch.operators.curves import compute_score_metrics
from tillwatch.operators.selection import select_training_rows, deduplicate_by_key
from tillwatch.operators.splitting import TEST, TRAIN, select_splits, split_by_class
from tillwatch.plans.preprocessing import Prepared
from tillwatch.plans.records import StudyLog
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import ID_COL, VERSION_COL
from tillwatch.sources.stores import partition_by_day
from tillwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

CURRENT_MODEL = "current_model"
FALLBACK_FOREST = ForestLearner()


def score_payments(workspace: Workspace, payments: DataFrame) -> DataFrame:
    """Score payments with the serving version and return the `scores` table, which has one row per payment."""
    version = ModelRegistry(workspace).serving()
    predictions_df = _with_model_version(
        predict_payments(payments, version.model), version
    )
    scores_table = workspace.table("scores", ID_COL)
    decision_cols = ("prediction", "flagged", "tuned_prediction")
    scores_table.upsert(
        predictions_df.select(
            ID_COL,
            VERSION_COL,
            "n_filled",
            PROBABILITY,
            "normal_probability",
            *decision_cols,
        )
    )
    return scores_table.read()


class RequestHandler:
    """Scores JSON requests with the serving version, storing at most one result per request.

    Raises `ModelError` on construction if there is no serving version.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._version = ModelRegistry(workspace).serving()
        self._model = self._version.model
        self._responses = workspace.table(
            "responses", "request_id", slice_by=partition_by_day("request_ts")
        )
        self._rejects = workspace.table(
            "rejected_requests", "request_id", slice_by=partition_by_day("request_ts")
        )

    def answer(self, requests: DataFrame) -> None:
        """Insert a response or a rejection for each request that has not been processed yet."""
        predictions_df = predict_requests(
            deduplicate_by_key(requests, "request_id"), self._model
        )
        is_scored = col("status") == SCORED
        results_df = materialize(
            predictions_df.withColumn("payload", when(~is_scored, col("payload")))
        )
        responses_df = _with_model_version(
            results_df.filter(is_scored).drop("payload"), self._version
        )
        run_concurrently(
            requests.sparkSession,
            lambda: self._responses.insert_missing(responses_df),
            lambda: self._rejects.insert_missing(
                results_df.filter(~is_scored).select(*requests.columns, "status")
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return all stored responses and rejections."""
        return self._responses.read().unionByName(
            self._rejects.read(), allowMissingColumns=True
        )


def score_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Score a batch of requests and return all stored responses and rejections."""
    handler = RequestHandler(workspace)
    handler.answer(requests)
    return handler.outcomes()


def load_or_retrain(
    workspace: Workspace,
    locations: Sequence[str] = (),
    forest: ForestLearner = FALLBACK_FOREST,
) -> FraudModel:
    """Load the first readable model from `locations`, then from the workspace, or train a new one if none loads.

    A new model is saved as the workspace's current model, and its holdout ROC AUC is written to the run log.
    """
    default_location = workspace.location(CURRENT_MODEL)
    if (
        model := FraudModel.load_first(workspace.spark, [*locations, default_location])
    ) is not None:
        return model

    split_df = split_by_class(select_training_rows(workspace.history()))
    model = Prepared.of(select_splits(split_df, TRAIN)).fit(forest)
    holdout_metrics, _ = run_concurrently(
        workspace.spark,
        lambda: compute_score_metrics(
            model.with_score(select_splits(split_df, TEST))
        ).first(),
        lambda: model.save(workspace.spark, default_location),
    )
    log.info("retrained the model; its held-out ROC AUC is %s", holdout_metrics.auc_roc)
    study_log = StudyLog(workspace)
    study_log.add(
        metrics={"held_out_auc": holdout_metrics.auc_roc},
        tags={"model_location": default_location},
    )
    study_log.write()
    return model


def _with_model_version(df: DataFrame, version: ModelVersion) -> DataFrame:
    return df.withColumn(VERSION_COL, lit(version.number).cast("bigint"))
