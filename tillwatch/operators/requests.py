"""Parse JSON scoring requests into feature rows that a model can score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    map_entries,
    reverse,
    size,
    transform,
    when,
)

from tillwatch.functions.extreme_json import enforce_parser_limits
from tillwatch.functions.numeric import null_as_false, array_to_columns
from tillwatch.functions.records import (
    JSON_STRING_PREFIX,
    parse_json_envelope,
    extract_json_members,
)
from tillwatch.functions.text import decimal_value
from tillwatch.schema import FEATURE_COLS, RAW_COLUMN_NAMES

ALIGNED = "aligned"
NO_DATA = "no_data"
BAD_VALUE = "bad_value"


def align_requests(
    requests: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Add a `status` column and, for aligned requests, the features parsed from `payload` and its key counts.

    A payload that is not a non-empty JSON object gets status `NO_DATA`. Missing and null features default to 0,
    booleans map to 1 and 0, and numbers may be quoted; any other feature value gives `BAD_VALUE`. Unknown keys
    are counted and ignored, and duplicate keys resolve to the last occurrence.
    """
    known_keys = lit([JSON_STRING_PREFIX + RAW_COLUMN_NAMES[name] for name in features])
    # Reverse the members so that `array_position` finds the last occurrence of a duplicate key.
    members = reverse(map_entries(extract_json_members(col("_envelope"))))
    key_indices = transform(
        known_keys, lambda key: array_position("_keys", key).cast("int") - 1
    )
    status = (
        when(~null_as_false(array_size("_keys") > 0), NO_DATA)
        .when(exists("_values", isnull), BAD_VALUE)
        .otherwise(ALIGNED)
    )
    is_aligned = col("status") == ALIGNED
    # The explode stops Catalyst from inlining the whole parse into every reference to chain it with a model's UDF.
    return (
        requests.withColumn(
            "_text", explode(array(enforce_parser_limits(col("payload"))))
        )
        .withColumn("_envelope", parse_json_envelope(col("_text")))
        .withColumn("_members", members)
        .withColumn("_keys", col("_members.key"))
        .withColumn(
            "_supplied",
            transform(key_indices, lambda index: get("_members", index).value),
        )
        .withColumn("_values", transform("_supplied", _parse_feature_value))
        .withColumn("status", status)
        .withColumn("_values", when(is_aligned, col("_values")))
        .select(
            *requests.columns,
            "status",
            when(is_aligned, size(array_compact("_supplied"))).alias("n_supplied"),
            when(is_aligned, size(array_except("_keys", known_keys))).alias(
                "n_ignored"
            ),
            *array_to_columns("_values", features),
        )
    )


def _parse_feature_value(text: Column) -> Column:
    """Parse a JSON member's text as a numeric feature value, returning null if it is invalid."""
    literal = when(text.isNull() | (text == "false"), 0.0).when(text == "true", 1.0)
    return literal.otherwise(decimal_value(text))
