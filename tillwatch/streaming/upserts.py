"""Streaming upserts into the training table and the table of latest run-log values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.operators.selection import (
    filter_untrainable,
    filter_trainable,
    deduplicate_by_key,
)
from tillwatch.operators.studies import ENTRY_KEY, RECENCY, current_entries
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import FEATURE_AND_LABEL_COLS, ID_COL, MERCHANT_COL
from tillwatch.sources.stores import partition_by_day, partition_by_range
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

PAYMENTS_PER_PARTITION = 2**24
STUDIES_PER_PARTITION = 2**10


def merge_live_payments(
    workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert valid live payments into the training table and return its contents.

    The table is initialized from valid historical payments. A live payment overwrites the stored row with
    the same ID. Invalid live payments are quarantined once per ID.
    """
    payments_table = workspace.table(
        "training_payments",
        ID_COL,
        slice_by=partition_by_range(ID_COL, PAYMENTS_PER_PARTITION),
    )
    quarantine_table = workspace.table(
        "live_quarantine", ID_COL, slice_by=partition_by_day("event_ts")
    )
    if not payments_table.exists():
        payments_table.replace(
            _select_valid_with_origin("history", workspace.history())
        )

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(deduplicate_by_key(batch_df, ID_COL))
        run_concurrently(
            workspace.spark,
            lambda: payments_table.upsert(
                _select_valid_with_origin("live", deduplicated_df)
            ),
            lambda: quarantine_table.insert_missing(
                filter_untrainable(deduplicated_df)
            ),
        )

    run_stream(
        workspace,
        "training_payments",
        workspace.stream("live_txns", pace.max_files),
        process_batch,
        pace,
    )
    return payments_table.read()


def merge_run_records(
    workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest value of each run-log entry into the entries table and return its contents."""
    entries_table = workspace.table(
        "run_entries",
        *ENTRY_KEY,
        slice_by=partition_by_range("study_id", STUDIES_PER_PARTITION)
    )

    def process_batch(batch_df: DataFrame) -> None:
        entries_table.upsert_newer(current_entries(batch_df), RECENCY)

    run_stream(
        workspace,
        "run_entries",
        workspace.stream("run_records", pace.max_files),
        process_batch,
        pace,
    )
    return entries_table.read()


def _select_valid_with_origin(origin: str, payments_df: DataFrame) -> DataFrame:
    return filter_trainable(payments_df).select(
        ID_COL, lit(origin).alias("origin"), MERCHANT_COL, *FEATURE_AND_LABEL_COLS
    )
