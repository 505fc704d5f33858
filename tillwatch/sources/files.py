"""Read payments from CSV or Parquet files outside the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwatch.errors import InputError
from tillwatch.operators.ordering import with_row_number
from tillwatch.schema import ID_COL, LABEL_COL, MERCHANT_COL, RAW_COLUMN_NAMES
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.stores import StoredTable

# CSV column type overrides. All other columns are read as doubles.
_CSV_TYPES = {
    ID_COL: LongType(),
    MERCHANT_COL: LongType(),
    "event_ts": TimestampNTZType(),
    "sent_ts": TimestampNTZType(),
}

# Composite key of a payment loaded by the ingest job.
_LINE_KEY_COLS = ("file_id", "line_no")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from Parquet, a CSV file, a directory of CSV files with the same header, or a job's output table.

    Raw column names such as "Amount" and "Class" are mapped to internal names and may appear in any order. If there
    is no `txn_id` column, rows are numbered in file order. A numeric CSV field that is not a number, empty or "NA"
    fails the job, so run potentially dirty exports through the ingest job first, which quarantines malformed lines.
    """
    hadoop_path = _require_existing_path(spark, path)
    table = StoredTable(spark, path)
    if table.exists():
        return _add_row_ids(table.read())
    if not (".csv" in path.rsplit("/", 1)[-1] or hadoop_path.find("*.csv*")):
        return _normalize_column_names(_add_row_ids(spark.read.parquet(path)))

    column_names = spark.read.csv(path, header=True).columns
    schema = StructType(
        [StructField(name, _CSV_TYPES.get(name, DoubleType())) for name in column_names]
    )
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST", nullValue="NA"
    )
    payments = _normalize_column_names(_add_row_ids(raw_df))
    if LABEL_COL not in payments.columns:
        return payments
    return payments.withColumn(
        LABEL_COL, when(col(LABEL_COL) % 1 == 0, col(LABEL_COL).cast("int"))
    )


def write_payments(payments: DataFrame, path: str) -> None:
    """Export payments to a new directory of CSV files, using the raw column names in the header."""
    payments.withColumnsRenamed(RAW_COLUMN_NAMES).write.csv(path, header=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_id, line_no, raw_line) rows, where `file_id` is a hash of the full file path."""
    _require_existing_path(spark, path)
    lines_df = _add_file_position(spark.read.text(path)).withColumn(
        "file_id", xxhash64("_file")
    )
    numbered_df = with_row_number(
        lines_df.drop("_file"), ["file_id"], ["_place"], "line_no"
    )
    return numbered_df.select("file_id", "line_no", col("value").alias("raw_line"))


def _require_existing_path(spark: SparkSession, path: str) -> HadoopPath:
    hadoop_path = HadoopPath(spark, path)
    if not hadoop_path.exists():
        raise InputError(f"there is nothing at {path}")
    return hadoop_path


def _normalize_column_names(payments: DataFrame) -> DataFrame:
    raw_to_internal = {raw: internal for internal, raw in RAW_COLUMN_NAMES.items()}
    return payments.toDF(
        *(raw_to_internal.get(name, name) for name in payments.columns)
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    if ID_COL in df.columns:
        return df
    if set(_LINE_KEY_COLS) <= set(df.columns):
        return with_row_number(df, [], _LINE_KEY_COLS, ID_COL).drop(*_LINE_KEY_COLS)
    return with_row_number(
        _add_file_position(df), [], ["_file", "_place"], ID_COL
    ).select(ID_COL, *df.columns)


def _add_file_position(df: DataFrame) -> DataFrame:
    """Add `_file` and `_place` sort keys that preserve on-disk row order even when a file is split across tasks."""
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    return df.select(
        "*", col("_metadata.file_path").alias("_file"), position.alias("_place")
    )
