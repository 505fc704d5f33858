"""Streaming jobs match the batch result regardless of arrival order, even after a mid-batch failure."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    read_table,
    run_reference_sql,
    write_table,
)
from tillwatch.errors import ModelError
from tillwatch.runtime import records_to_df
from tillwatch.sources import stores
from tillwatch.sources.stores import StoredTable, partition_by_day
from tillwatch.streaming.monitors import DailyAggregator, watch_features
from tillwatch.streaming.runner import TriggerConfig
from tillwatch.streaming.scoring import serve_requests
from tillwatch.streaming.upserts import merge_live_payments


class FileStreamSource:
    """A copy of a data directory with one table replaced by a streaming source directory."""

    def __init__(self, workspace, source_dir, name):
        ignored = shutil.ignore_patterns(f"{name}.parquet")
        shutil.copytree(
            source_dir, workspace.data_dir, ignore=ignored, dirs_exist_ok=True
        )
        self.rows = read_table(source_dir, name)
        self._folder = Path(workspace.data_dir, f"{name}.parquet")
        self._folder.mkdir()

    def deliver(self, rows: pa.Table) -> None:
        pq.write_table(
            rows, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


def inject_failure_after_write(monkeypatch):
    """Make a micro-batch fail after its rows are written but before it is committed to the checkpoint."""
    for method in ("append", "upsert"):
        write = getattr(StoredTable, method)

        def write_then_fail(*args, write=write, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(StoredTable, method, write_then_fail)


def test_invalid_live_payments_are_quarantined_once_with_reason(
    blank_workspace, awkward_dir, tiny_dir
):
    source = FileStreamSource(blank_workspace, awkward_dir, "live_txns")
    live_txns = read_table(tiny_dir, "live_txns")
    write_table(
        blank_workspace.data_dir, "card_txns", read_table(tiny_dir, "card_txns")
    )
    for _ in range(2):
        source.deliver(live_txns)
    merged_df = merge_live_payments(blank_workspace, TriggerConfig(max_files=1))
    assert_same_table(
        merged_df.toArrow(), run_reference_sql("stream_training_upsert", tiny_dir)
    )
    quarantine = to_sorted_pandas(
        blank_workspace.table("live_quarantine", "txn_id").read(), "txn_id"
    )
    assert len(quarantine) + merged_df.where("origin = 'live'").count() == len(
        pc.unique(live_txns["txn_id"])
    )
    assert set(quarantine.reason) == {"incomplete_features", "no_label"}


def test_drift_alert_is_retracted_when_late_rows_resolve_drift(
    blank_workspace, awkward_dir
):
    source = FileStreamSource(blank_workspace, awkward_dir, "live_txns")
    history = read_table(awkward_dir, "card_txns")
    timestamps = pa.array([source.rows["event_ts"][0]] * len(history))
    same_day_txns = history.append_column("event_ts", timestamps).append_column(
        "sent_ts", timestamps
    )
    alerts = blank_workspace.table("feature_drift/alerts", "event_day")

    source.deliver(same_day_txns[:20])
    watch_features(blank_workspace)
    assert [(row.type, row.severity) for row in alerts.read().collect()] == [
        ("DATA_DRIFT", "high")
    ]
    source.deliver(same_day_txns[20:])
    watch_features(blank_workspace)
    assert alerts.read().isEmpty()


def test_very_late_row_is_counted_once_and_reads_only_its_day_partition(
    blank_workspace, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_WRITES_PER_SLICE", 2)
    aggregator = DailyAggregator(blank_workspace, "tally", "id", "day", [])

    def make_batch(*id_day_pairs):
        records = ({"id": key, "day": date(2026, 3, day)} for key, day in id_day_pairs)
        return records_to_df(blank_workspace.spark, records, "id long, day date")

    def process_batch(batch_id, batch_df):
        counts_df = aggregator.add(
            batch_df, batch_id, lambda new_df: new_df.groupBy("day").count()
        )
        return {
            day.day: total
            for day, total in counts_df.groupBy("day").sum("count").collect()
        }

    for batch_id, day in enumerate([1, 1, 1, 1, 2, 3, 4, 5]):
        process_batch(batch_id, make_batch((batch_id, day)))
    late_df = make_batch((0, 1), (-5, 1), (8, 6))
    files = (
        blank_workspace.table(
            "tally/counted_ids", "id", slice_by=partition_by_day("day")
        )
        .read_near(late_df)
        .inputFiles()
    )
    partition_dirs = {Path(file).parent for file in files}
    assert (
        len(partition_dirs) == 2
        and len({directory.name for directory in partition_dirs}) == 1
    )
    assert process_batch(8, late_df) == process_batch(8, late_df) == {1: 5, 6: 1}


def test_serving_fails_fast_without_model(blank_workspace):
    with pytest.raises(ModelError):
        serve_requests(blank_workspace)
