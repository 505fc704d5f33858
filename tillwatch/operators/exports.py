"""Validation and parsing of raw CSV exports, given as rows of (file_id, line_no, raw_line).

Line 1 of each file is its header. Each header is reduced to a fixed-size layout before being joined to its
file's lines, and the join handles the skew caused by one file holding most of the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    trim,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tillwatch.functions.numeric import null_as_false, array_to_columns
from tillwatch.functions.records import csv_fields
from tillwatch.functions.text import decimal_value
from tillwatch.operators.baselines import Baseline
from tillwatch.operators.drift import (
    CRITICAL,
    LOW,
    detect_drift,
    add_schema_drift_alerts,
)
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize
from tillwatch.schema import (
    AMOUNT_COL,
    FEATURE_COLS,
    FEATURE_AND_LABEL_COLS,
    FRAUD_LABEL,
    LABEL_COL,
    NORMAL,
    RAW_COLUMN_NAMES,
    TIME_COL,
)

LOADED = "loaded"

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN", "null")

_HEADER_LINE = 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a `status` and, if that is "loaded", typed payment columns.

    Columns are resolved by header name. The error statuses, in order of precedence, are
    "bad_header", "malformed" and "bad_value".
    """
    raw_values = transform("positions", lambda position: trim(get("fields", position)))
    parsed = (
        join_lookup(
            lines.filter(_is_data_line()), _get_file_layouts(lines), ["file_id"], "left"
        )
        .withColumn("fields", csv_fields(col("raw_line")))
        .withColumns({"well_formed": _is_well_formed(), "texts": raw_values})
        .withColumn("values", transform("texts", decimal_value))
    )

    label = col("values")[FEATURE_AND_LABEL_COLS.index(LABEL_COL)]
    parse_failures = zip_with(
        "texts",
        "values",
        lambda text, value: value.isNull() & ~text.isin(*NULL_MARKERS),
    )
    status = (
        when(
            ~(_has_column(TIME_COL) & _has_column(AMOUNT_COL) & _has_column(LABEL_COL)),
            "bad_header",
        )
        .when(~col("well_formed"), "malformed")
        .when(
            array_contains(parse_failures, True)
            | ((label != NORMAL) & (label != FRAUD_LABEL)),
            "bad_value",
        )
        .otherwise(LOADED)
    )
    return (
        parsed.withColumn("status", status)
        .withColumn("values", when(col("status") == LOADED, col("values")))
        .select(
            "file_id",
            "line_no",
            "raw_line",
            "status",
            *array_to_columns("values", FEATURE_COLS),
            label.cast("int").alias(LABEL_COL)
        )
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's dimensions, label statistics and a `verdict`, which is "ok" if it can be loaded."""
    label = when(
        _is_data_line() & _is_well_formed(),
        decimal_value(get("fields", _column_position(LABEL_COL))),
    )
    header_metadata = {
        "n_columns": zeroifnull("n_columns"),
        "has_label": _has_column(LABEL_COL),
        "has_required": _has_column(TIME_COL) & _has_column(AMOUNT_COL),
    }
    file_stats = (
        join_lookup(lines, _get_file_layouts(lines), ["file_id"], "left")
        .withColumn("fields", csv_fields(col("raw_line")))
        .withColumns({"is_data": _is_data_line(), LABEL_COL: label, **header_metadata})
        .groupBy("file_id", *header_metadata)
        .agg(
            count_if("is_data").alias("n_rows"),
            count_distinct(LABEL_COL).alias("n_labels"),
            count_if(col(LABEL_COL) == FRAUD_LABEL).alias("fraud_rows"),
            count(LABEL_COL).alias("labelled_rows"),
        )
    )
    verdict = (
        when(col("n_rows") == 0, "empty")
        .when(~col("has_label"), "no_label_column")
        .when(~col("has_required"), "missing_columns")
        .when(col("n_labels") != 2, "not_two_classes")
        .when(col("fraud_rows") == 0, "no_fraud")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_id",
        "n_columns",
        "n_rows",
        "n_labels",
        "fraud_rows",
        try_divide("fraud_rows", "labelled_rows").alias("fraud_rate"),
        verdict.alias("verdict"),
    )


def compare_headers(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report the missing and new columns in each file's header, compared with `expected_columns`."""
    changed = col("changed")
    return _detect_header_changes(lines, expected_columns).select(
        "file_id",
        size("missing").alias("n_missing"),
        size("new").alias("n_new"),
        array_join(sort_array("missing"), ",").alias("missing_names"),
        array_join(sort_array("new"), ",").alias("new_names"),
        changed.alias("drift_detected"),
        when(changed, CRITICAL).otherwise(LOW).alias("alert_level"),
    )


def detect_export_drift(
    lines: DataFrame, reference: DataFrame, baseline: Baseline
) -> DataFrame:
    """Detect drift per file against a `reference` profile and a baseline, in the output format of `detect_drift`.

    A file whose columns differ from the baseline's gets a critical alert and no statistics. For other files,
    statistics use all well-formed lines, ignoring fields that are not finite decimals.
    """
    headers = materialize(
        _detect_header_changes(
            lines, [*baseline.feature_names, RAW_COLUMN_NAMES[LABEL_COL]]
        )
    )
    unchanged_files = headers.filter("NOT changed").select("file_id")
    values = transform(
        "positions", lambda position: decimal_value(get("fields", position))
    )
    label = col("values")[FEATURE_AND_LABEL_COLS.index(LABEL_COL)]
    valid_label = when((label == NORMAL) | (label == FRAUD_LABEL), label)
    payments = (
        join_lookup(
            lines.filter(col("line_no") > _HEADER_LINE),
            _get_file_layouts(lines).join(unchanged_files, "file_id"),
            ["file_id"],
        )
        # The explode blocks predicate pushdown, so the line is not split a second time for the filter.
        .withColumn("fields", explode(array(csv_fields(col("raw_line")))))
        .filter(_is_well_formed())
        .withColumn("values", values)
        .select(
            "file_id",
            *array_to_columns("values", FEATURE_COLS),
            valid_label.alias(LABEL_COL)
        )
    )
    file_drift = unchanged_files.join(
        detect_drift(reference, payments, baseline, "file_id"), "file_id", "left"
    )
    schema_changes = headers.filter("changed").select(
        "file_id",
        sort_array("missing").alias("missing_features"),
        sort_array("new").alias("new_features"),
    )
    empty_file_defaults = {"n_rows": 0, "drifted_features": 0, "alert_level": LOW}
    return file_drift.fillna(empty_file_defaults).unionByName(
        add_schema_drift_alerts(schema_changes), allowMissingColumns=True
    )


def _detect_header_changes(
    lines: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return each file's `missing` and `new` column names, and a `changed` flag that is true if there are any."""
    headers = lines.filter(_is_header()).select("file_id", "raw_line")
    files = (
        lines.select("file_id")
        .distinct()
        .join(headers, "file_id", "left")
        .withColumn("names", _parse_header_names())
    )
    expected_names = lit(list(expected_columns))
    missing = array_except(expected_names, "names")
    new = array_except("names", expected_names)
    changed = size(missing) + size(new) > 0
    return files.select(
        "file_id", missing.alias("missing"), new.alias("new"), changed.alias("changed")
    )


def _is_header() -> Column:
    return (col("line_no") == _HEADER_LINE) & (col("raw_line") != "")


def _is_data_line() -> Column:
    return (col("line_no") > _HEADER_LINE) & (col("raw_line") != "")


def _parse_header_names() -> Column:
    """Return the column names in a header line, or an empty array if it is missing or has malformed quoting."""
    return coalesce(csv_fields(col("raw_line")), array())


def _get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count and the zero-based position of each payment column (-1 if absent)."""
    positions = (
        array_position("names", RAW_COLUMN_NAMES[name]) - 1
        for name in FEATURE_AND_LABEL_COLS
    )
    headers = lines.filter(_is_header()).withColumn("names", _parse_header_names())
    return headers.select(
        "file_id",
        size("names").alias("n_columns"),
        array(*positions).cast("array<int>").alias("positions"),
    )


def _column_position(name: str) -> Column:
    return col("positions")[FEATURE_AND_LABEL_COLS.index(name)]


def _has_column(name: str) -> Column:
    return null_as_false(_column_position(name) >= 0)


def _is_well_formed() -> Column:
    return null_as_false(array_size("fields") == col("n_columns"))
