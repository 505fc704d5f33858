"""Input tables, stored as Parquet files or directories named `<table>.parquet` under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import InputError
from tillwatch.operators.selection import (
    filter_evaluable_predictions,
    deduplicate_by_key,
)
from tillwatch.runtime import records_to_df
from tillwatch.schema import STATE_SCHEMAS, STREAM_SCHEMAS
from tillwatch.sources.folders import HadoopPath

# Deduplication key for each source with at-least-once delivery.
DEDUP_KEYS = {
    "live_txns": "txn_id",
    "score_requests": "request_id",
    "form_entries": "entry_id",
    "prediction_log": "prediction_id",
}


@dataclass(frozen=True)
class InputTables:
    """Read-only access to the tables under `data_dir`."""

    spark: SparkSession
    data_dir: str

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return HadoopPath(self.spark, self._path(table_name)).exists()

    def read(self, table_name: str) -> DataFrame:
        """Read a table as stored. A missing state table reads as empty; any other missing table raises `InputError`."""
        if table_name in STATE_SCHEMAS and not self.has(table_name):
            return records_to_df(self.spark, [], STATE_SCHEMAS[table_name])
        return self.spark.read.parquet(self._existing_path(table_name))

    def deliveries(self, table_name: str) -> DataFrame:
        """Read a table and deduplicate it on its key in `DEDUP_KEYS`."""
        return deduplicate_by_key(self.read(table_name), DEDUP_KEYS[table_name])

    def stream(self, table_name: str, max_files_per_batch: int) -> DataFrame:
        """Read a table as a file stream, without deduplication."""
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[table_name])
        # The file source requires a directory unless given a glob, so turn the last letter into a character class.
        pattern = self._existing_path(table_name).removesuffix("t") + "[t]"
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(pattern)

    def history(self) -> DataFrame:
        """Return the labelled historical payments used for training."""
        return self.read("card_txns")

    def live(self) -> DataFrame:
        """Return the deduplicated production payments."""
        return self.deliveries("live_txns")

    def outcomes(self) -> DataFrame:
        """Return the deduplicated logged predictions that have a ground-truth label."""
        evaluable_df = filter_evaluable_predictions(self.read("prediction_log"))
        return deduplicate_by_key(evaluable_df, DEDUP_KEYS["prediction_log"])

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _existing_path(self, table_name: str) -> str:
        if not self.has(table_name):
            raise InputError(f"there is no table at {self._path(table_name)}")
        return self._path(table_name)
