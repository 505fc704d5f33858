"""Ingestion of raw CSV exports into a typed payment table, with invalid lines quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwatch.errors import InputError
from tillwatch.operators.exports import LOADED, parse_lines
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import FEATURE_AND_LABEL_COLS
from tillwatch.sources.stores import StoredTable
from tillwatch.sources.workspace import Workspace


def ingested_payments(workspace: Workspace) -> StoredTable:
    """Return the table of typed payments, with one row per source file and line."""
    return workspace.table("ingested_payments", "file_id")


def get_quarantine_table(workspace: Workspace) -> StoredTable:
    """Return the table holding the raw text and status of lines that failed to load."""
    return workspace.table("ingest_quarantine", "file_id")


def ingest_exports(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Ingest the files in `lines` and return every stored data line with its status and typed values.

    Ingestion is idempotent: reloading a file replaces all of its rows in both tables, so an interrupted load
    can safely be rerun.
    """
    if lines.isEmpty():
        raise InputError("there are no lines to ingest")
    is_loaded = col("status") == LOADED
    parsed_df = materialize(
        parse_lines(lines).withColumn("raw_line", when(~is_loaded, col("raw_line")))
    )
    valid_df = parsed_df.filter(is_loaded).select(
        "file_id", "line_no", *FEATURE_AND_LABEL_COLS
    )
    rejected_df = parsed_df.filter(~is_loaded).select(
        "file_id", "line_no", "status", "raw_line"
    )

    payments_table = ingested_payments(workspace)
    quarantine_table = get_quarantine_table(workspace)
    run_concurrently(
        workspace.spark,
        lambda: payments_table.upsert(valid_df, covering=lines),
        lambda: quarantine_table.upsert(rejected_df, covering=lines),
    )
    loaded_df = payments_table.read().withColumn("status", lit(LOADED))
    all_lines_df = loaded_df.unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return all_lines_df.select("file_id", "line_no", "status", *FEATURE_AND_LABEL_COLS)
