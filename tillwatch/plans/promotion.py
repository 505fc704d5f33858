"""Promotion of a staged model to production, with its tuned threshold and model signature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.functions.text import decimal_value
from tillwatch.models.registry import PRODUCTION, STAGING, ModelVersion, ModelRegistry
from tillwatch.models.serving import PROBABILITY, predict_payments
from tillwatch.operators.metrics import DEFAULT_THRESHOLD
from tillwatch.operators.studies import winning_trials
from tillwatch.schema import ID_COL, VERSION_COL
from tillwatch.sources.workspace import Workspace


def promote(workspace: Workspace) -> int | None:
    """Promote the latest staged version unless a newer one is in production, and return the previous version number.

    The resulting serving version gets a model signature and the threshold of its study's best trial (0.5 by default).
    Restarting a run does not promote again. Raises `ModelError` if no version can be served.
    """
    registry = ModelRegistry(workspace)
    serving = registry.highest(PRODUCTION)
    staged = registry.highest(STAGING)
    if serving and serving.entry.get("promoted_in_run") == workspace.run_key:
        return serving.entry["previous_version"]

    previous = serving and serving.number
    target = (
        staged
        if staged and (previous is None or staged.number > previous)
        else serving or registry.serving()
    )
    registry.sign([target.number])
    registry.update(
        target.number,
        current_stage=lit(PRODUCTION),
        threshold=lit(_get_tuned_threshold(workspace, target)),
        previous_version=lit(previous).cast("bigint"),
        promoted_in_run=lit(workspace.run_key),
    )
    return previous


def promote_and_score(workspace: Workspace, payments: DataFrame) -> DataFrame:
    """Run `promote`, score `payments` with the resulting serving version, and return the `promotion_scores` table."""
    previous = promote(workspace)
    version = ModelRegistry(workspace).serving()
    scores_table = workspace.table("promotion_scores", ID_COL)
    scores_table.upsert(
        predict_payments(payments, version.model).select(
            ID_COL,
            lit(previous).cast("bigint").alias("previous_version"),
            lit(version.number).cast("bigint").alias(VERSION_COL),
            lit(version.model.threshold).alias("threshold"),
            PROBABILITY,
            "tuned_prediction",
            "flagged",
        )
    )
    return scores_table.read()


def _get_tuned_threshold(workspace: Workspace, version: ModelVersion) -> float:
    study_records_df = workspace.all_run_records().filter(
        col("study_id") == lit(version.entry["study_id"])
    )
    logged_threshold = F.max(decimal_value(col("threshold")))
    return (
        winning_trials(study_records_df)
        .agg(coalesce(logged_threshold, lit(DEFAULT_THRESHOLD)))
        .first()[0]
    )
