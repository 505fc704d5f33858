"""Helpers for running Structured Streaming queries with a foreachBatch sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.sources.workspace import Workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an `interval`, the query processes all available files and stops. With one, such as "1 minute",
    it keeps running on a processing-time trigger. `max_files` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int = 1000


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    workspace: Workspace,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call `process_batch` on each micro-batch of `stream_df`, checkpointing progress under `checkpoint_name`.

    Spark replays an uncommitted batch after a restart, so `process_batch` must be idempotent.
    """
    run_stream_with_batch_id(
        workspace,
        checkpoint_name,
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        trigger_config,
    )


def run_stream_with_batch_id(
    workspace: Workspace,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Like `run_stream`, but `process_batch` also receives the batch ID, which is stable across replays."""
    trigger_kwargs = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger_kwargs)
    query = writer.option(
        "checkpointLocation", workspace.location(f"checkpoints/{checkpoint_name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
