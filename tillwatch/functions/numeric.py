"""Numeric column expressions that handle nulls, NaN, infinities and division by zero."""

import math
from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    try_divide,
    when,
    zeroifnull,
)

# Added to a baseline denominator to avoid division by zero.
EPSILON = 1e-6

# Dollar amount at which profiles cut off the long tail.
AMOUNT_CEILING = 25691.16


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def all_finite(names: Iterable[str]) -> Column:
    """Return true if all the named columns are finite, otherwise false or null.

    Keep this as one predicate per column. A single expression over all columns becomes one constraint, from
    which Catalyst's constraint propagation derives exponentially many variants once the columns are aliased.
    """
    return expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in names))


def count_missing(names: Iterable[str]) -> Column:
    """Count how many of the named columns are null or NaN in each row."""
    return expr(
        " + ".join(f"int(`{name}` IS NULL OR isnan(`{name}`))" for name in names)
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return expr(f"if(isnan(`{name}`), NULL, `{name}`) AS `{name}`")


def missing_to_zero(name: str) -> Column:
    """Replace null and NaN with 0, preserving the column name."""
    return expr(f"coalesce(nanvl(`{name}`, 0D), 0D) AS `{name}`")


def non_finite_to_zero(name: str) -> Column:
    """Replace null, NaN and infinities with 0, preserving the column name."""
    return zeroifnull(finite_or_null(name)).alias(name)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def relative_drop(baseline: Column, current: Column) -> Column:
    """Return the decrease from `baseline` to `current` as a fraction of `baseline`. An increase is negative."""
    return try_divide(baseline - current, baseline + EPSILON)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_literal(numbers: ArrayLike) -> Column:
    """Build an array literal of integers or doubles. Unlike `lit`, this needs only one JVM call."""
    values = np.asarray(numbers)
    suffix = "D" if values.dtype.kind == "f" else ""
    return expr(
        f"array({', '.join(f'{value!r}{suffix}' for value in values.tolist())})"
    )


def columns_to_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'`{name}`' for name in names)}) AS array<double>)"
    )


def array_to_columns(array_col: str, names: Iterable[str]) -> list[Column]:
    """Unpack the leading elements of an array column into columns with the given names."""
    return [
        expr(f"get(`{array_col}`, {index}) AS `{name}`")
        for index, name in enumerate(names)
    ]


def name_at(names: Iterable[str], index: Column | str) -> Column:
    """Return the name at a zero-based index."""
    return get(lit(list(names)), index).cast("string")
