"""Ingestion and data quality queries for CSV exports, JSON requests, form entries and the payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillwatch.operators import quality
from tillwatch.operators.baselines import require_baseline
from tillwatch.operators.exports import validate_files, compare_headers
from tillwatch.operators.forms import validate_entries, clean_entries
from tillwatch.operators.requests import align_requests
from tillwatch.plans.exploration import validate
from tillwatch.plans.ingest import ingest_exports
from tillwatch.runtime import new_scratch_path
from tillwatch.schema import FEATURE_AND_LABEL_COLS, LABEL_COL, RAW_COLUMN_NAMES
from tillwatch.sources.files import read_payments, write_payments
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.workspace import Workspace


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw exports into a typed table and return one row per data line, loaded or quarantined."""
    workspace = Workspace.scratch(spark, data_dir)
    return ingest_exports(workspace, workspace.read("csv_lines"))


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw export is non-empty and has the required columns, two classes and at least one fraud row."""
    return validate_files(InputTables(spark, data_dir).read("csv_lines"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment history as CSV with its raw column names and read it back."""
    export_dir = new_scratch_path(spark, "export")
    write_payments(InputTables(spark, data_dir).history(), export_dir)
    return read_payments(spark, export_dir)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw export's header with the baseline's training columns."""
    inputs = InputTables(spark, data_dir)
    baseline = require_baseline(inputs.read("training_runs"))
    return compare_headers(
        inputs.read("csv_lines"), [*baseline.feature_names, RAW_COLUMN_NAMES[LABEL_COL]]
    )


def data_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payment history for training and check for drift since the last run."""
    workspace = Workspace.scratch(spark, data_dir)
    return validate(workspace, workspace.history()).drop("errors", "warnings")


def label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment history's shape and fraud rate, and check for exactly two classes and at least one fraud."""
    return quality.validate_labels(InputTables(spark, data_dir).history())


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and counts of present, missing and negative values for each payment history column."""
    return quality.compute_completeness(
        InputTables(spark, data_dir).history(), FEATURE_AND_LABEL_COLS
    )


def drop_duplicate_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment history, keeping the first record of each payment and its occurrence count."""
    return quality.deduplicate_payments(InputTables(spark, data_dir).history())


def request_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON request into a row of features in model order, or report why it was rejected."""
    return align_requests(
        InputTables(spark, data_dir).deliveries("score_requests")
    ).drop("request_ts", "payload")


def form_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failed validation rule for each field of each form entry."""
    validated_df = validate_entries(
        InputTables(spark, data_dir).deliveries("form_entries")
    )
    return validated_df.select("entry_id", inline("checks"), "entry_valid")


def clean_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a numeric value, in cents, from each field of each form entry where possible."""
    return clean_entries(InputTables(spark, data_dir).deliveries("form_entries"))
