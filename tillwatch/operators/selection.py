"""Common row filters and column selections shared across jobs."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import NumericType

from tillwatch.functions.numeric import (
    all_finite,
    columns_to_array,
    finite_or_null,
    null_as_false,
    nan_to_null,
)
from tillwatch.schema import (
    FEATURE_COLS,
    FRAUD_LABEL,
    ID_COL,
    LABEL_COL,
    NORMAL,
    SCORE_COL,
    get_feature_columns,
)


def is_labelled() -> Column:
    """Return a predicate that is true for payments labelled as normal or fraud."""
    return col(LABEL_COL).isin(NORMAL, FRAUD_LABEL)


def filter_labelled(payments: DataFrame) -> DataFrame:
    """Return the payments labelled as normal or fraud."""
    return payments.filter(is_labelled())


def filter_trainable(
    payments: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Return the labelled payments whose features are all finite."""
    return payments.filter(is_labelled() & all_finite(features))


def filter_untrainable(
    payments: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Return the payments rejected by `filter_trainable`, with a `reason` column."""
    reason = when(is_labelled(), "incomplete_features").otherwise("no_label")
    return payments.filter(
        ~null_as_false(is_labelled() & all_finite(features))
    ).withColumn("reason", reason)


def select_training_rows(
    payments: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Return the id, features and label of the trainable payments."""
    return filter_trainable(payments, features).select(ID_COL, *features, LABEL_COL)


def filter_evaluable_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions that have a label and a score in [0, 1]."""
    return predictions.filter(col(SCORE_COL).between(0.0, 1.0) & is_labelled())


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def get_numeric_features(payments: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return get_feature_columns(
        field.name
        for field in payments.schema
        if isinstance(field.dataType, NumericType)
    )


def select_class_features(
    payments: DataFrame, label: int, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Return the id and features of the payments in one class, with NaN replaced by null."""
    return payments.filter(col(LABEL_COL) == label).select(
        ID_COL, *map(nan_to_null, features)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, assuming that rows with the same key are identical.

    For wide rows this is several times faster than `dropDuplicates`, which aggregates every column. Spark
    also applies the row limit before the shuffle, so a heavily duplicated row is shuffled only once.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def take_first_by_id(df: DataFrame, count: int, row_number_col: str) -> DataFrame:
    """Return the `count` rows with the lowest ids, numbered from 1 in `row_number_col`."""
    return (
        df.orderBy(ID_COL)
        .limit(count)
        .withColumn(row_number_col, F.row_number().over(Window.orderBy(ID_COL)))
    )


def count_by_class(df: DataFrame) -> Counter[int]:
    """Count the normal and fraud rows, keyed by label."""
    return Counter(dict(filter_labelled(df).groupBy(LABEL_COL).count().collect()))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: `keys`, the column's `position` and its `value` (null if not finite).

    Whole-stage code generation fuses the unpivot with a downstream aggregation by position, so the exploded
    rows are never materialized or shuffled.
    """
    long_df = df.select(
        *keys, posexplode(columns_to_array(columns)).alias("position", "value")
    )
    return long_df.withColumn("value", finite_or_null("value"))
