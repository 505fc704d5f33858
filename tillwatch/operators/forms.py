"""Validation and cleaning of user-entered time and amount form fields."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, forall, inline, lit, struct, when

from tillwatch.functions.text import (
    decimal_value,
    parse_rounded_leading_number,
    strip_to_numeric,
)
from tillwatch.schema import AMOUNT_COL, TIME_COL

OK = "ok"


class FormField(NamedTuple):
    """A form field's name, raw text column, target feature and inclusive bounds."""

    name: str
    column: str
    feature: str
    low: float
    high: float


FORM_FIELDS = (
    FormField("time", "time_text", TIME_COL, 0, 1000),
    FormField("amount", "amount_text", AMOUNT_COL, 0, 1_000_000),
)


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add a `checks` array with each field's first failing rule and parsed value, and an `entry_valid` flag."""
    with_checks = entries.withColumn(
        "checks", array(*map(_validate_field, FORM_FIELDS))
    )
    return with_checks.withColumn(
        "entry_valid", forall("checks", lambda check: check.outcome == OK)
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Return one row per entry and field, with the cleaned text and any number that can be parsed from it."""
    field_structs = (
        struct(
            lit(field.name).alias("field_name"),
            strip_to_numeric(col(field.column)).alias("cleaned_text"),
        )
        for field in FORM_FIELDS
    )
    cleaned = entries.select("entry_id", inline(array(*field_structs)))
    return cleaned.withColumn(
        "cleaned_value", parse_rounded_leading_number(col("cleaned_text"))
    )


def _validate_field(field: FormField) -> Column:
    text = col(field.column)
    value = decimal_value(text)
    outcome = (
        when(text.isNull() | (text == ""), "required")
        .when(value.isNull(), "not_numeric")
        .when(value < field.low, "below_min")
        .when(value > field.high, "above_max")
        .otherwise(OK)
    )
    name = lit(field.name)
    return struct(
        name.alias("field_name"), outcome.alias("outcome"), value.alias("parsed_value")
    )
