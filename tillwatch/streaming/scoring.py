"""Streaming jobs that score requests and form entries.

These queries are stateless. They deduplicate against the result tables, so a retry is detected no matter
how late it arrives. The tables are partitioned by day, and each micro-batch reads only the partitions it touches.
"""

from pyspark.sql import DataFrame

from tillwatch.models.registry import ModelRegistry
from tillwatch.models.serving import predict_form_entries
from tillwatch.operators.forms import FORM_FIELDS
from tillwatch.operators.selection import deduplicate_by_key
from tillwatch.plans.scoring import RequestHandler
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.sources.stores import partition_by_day
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def serve_requests(
    workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Score the stream of JSON requests and return all stored responses and rejections."""
    handler = RequestHandler(workspace)
    run_stream(
        workspace,
        "requests",
        workspace.stream("score_requests", pace.max_files),
        handler.answer,
        pace,
    )
    return handler.outcomes()


def serve_forms(workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW) -> DataFrame:
    """Score the stream of form entries and return all stored results and rejections."""
    model = ModelRegistry(workspace).serving().model
    results_table = workspace.table(
        "form_results", "entry_id", slice_by=partition_by_day("entry_ts")
    )
    rejections_table = workspace.table(
        "form_refusals", "entry_id", slice_by=partition_by_day("entry_ts")
    )

    def process_batch(batch_df: DataFrame) -> None:
        predictions_df = materialize(
            predict_form_entries(deduplicate_by_key(batch_df, "entry_id"), model)
        )
        accepted_df = predictions_df.filter("accepted").drop(
            "reason", *(field.column for field in FORM_FIELDS)
        )
        rejected_df = predictions_df.filter("NOT accepted").select(
            *batch_df.columns, "accepted", "reason"
        )
        run_concurrently(
            workspace.spark,
            lambda: results_table.insert_missing(accepted_df),
            lambda: rejections_table.insert_missing(rejected_df),
        )

    run_stream(
        workspace,
        "forms",
        workspace.stream("form_entries", pace.max_files),
        process_batch,
        pace,
    )
    return results_table.read().unionByName(
        rejections_table.read(), allowMissingColumns=True
    )
