"""Job context: input tables, output directory and run identifier."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.timestamps import to_naive_utc
from tillwatch.runtime import map_concurrently, new_scratch_path, records_to_df
from tillwatch.schema import STATE_KEYS, STREAM_SCHEMAS
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.stores import StoredTable


@dataclass(frozen=True)
class Workspace(InputTables):
    """Read-only input tables combined with a writable output directory.

    `run_time` identifies the run. Schedulers should pass the scheduled execution time so that restarting a job
    repeats the same run instead of creating a new one.
    """

    output_dir: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a workspace that writes to a new scratch path under the cluster's shared directory."""
        return cls(spark, data_dir, new_scratch_path(spark, "workspace"))

    @property
    def run_key(self) -> int:
        """The UTC run timestamp as an integer, e.g. 20260302070509123. Used as the run's study ID."""
        return int(to_naive_utc(self.run_time).strftime("%Y%m%d%H%M%S%f")) // 1000

    def location(self, name: str) -> str:
        """Return the path of `name` under the output directory."""
        return f"{self.output_dir}/{name}"

    def table(self, name: str, *keys: str, **table_options: Any) -> StoredTable:
        """Return an output table. `table_options` are forwarded to `StoredTable`."""
        return StoredTable(self.spark, self.location(name), keys, **table_options)

    def replace_tables(
        self,
        subdir: str,
        builders: Mapping[str, Callable[[], DataFrame]],
        **table_options: Any,
    ) -> None:
        """Build and overwrite independent output tables under `subdir` concurrently."""

        def write_table(name: str) -> None:
            self.table(f"{subdir}/{name}", **table_options).replace(builders[name]())

        map_concurrently(self.spark, write_table, builders)

    def run_log(self) -> StoredTable:
        """Return the table of parameters, metrics and tags logged in this workspace, in the `run_records` schema."""
        return self.table("run_records", "record_id")

    def all_run_records(self) -> DataFrame:
        """Return the union of the input run log, if any, and the records logged in this workspace."""
        records = records_to_df(self.spark, [], STREAM_SCHEMAS["run_records"])
        if self.has("run_records"):
            records = self.read("run_records")
        return (
            records.unionByName(self.run_log().read())
            if self.run_log().exists()
            else records
        )

    def state(self, name: str) -> DataFrame:
        """Read a state table (training runs, model versions or model nodes), including this workspace's changes."""
        output_table = self.table(name, STATE_KEYS[name])
        return output_table.read() if output_table.exists() else self.read(name)

    def state_table(self, name: str) -> StoredTable:
        """Return a writable state table, initializing it from the input table on first use."""
        output_table = self.table(name, STATE_KEYS[name])
        if not output_table.exists():
            output_table.replace(self.read(name))
        return output_table
