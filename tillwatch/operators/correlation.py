"""Pairwise-complete Pearson correlations: each pair of columns uses all rows where both values are finite."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tillwatch.functions.numeric import columns_to_array, clip, name_at
from tillwatch.operators.arrays import to_matrix
from tillwatch.operators.selection import unpivot_columns
from tillwatch.runtime import register_pickle_by_value
from tillwatch.schema import FEATURE_COLS, LABEL_COL

register_pickle_by_value(__name__)

_PAIR_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, comoment double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def compute_label_correlations(
    payments: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Compute each feature's correlation with the label, omitting features where it is undefined."""
    unpivoted = unpivot_columns(
        payments.filter(col(LABEL_COL).isNotNull()), features, [LABEL_COL]
    )
    both_non_constant = (F.min("value") < F.max("value")) & (
        F.min(LABEL_COL) < F.max(LABEL_COL)
    )
    pearson = try_divide(
        covar_pop("value", LABEL_COL), stddev_pop("value") * stddev_pop(LABEL_COL)
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("position")
        .agg(when(both_non_constant, pearson).alias("correlation"))
        .filter(col("correlation").isNotNull())
        .withColumn("feature_name", name_at(features, "position"))
    )


def rank_correlations(correlations: DataFrame, top: int) -> DataFrame:
    """Return the `top` highest, lowest and strongest correlations from `compute_label_correlations`.

    Ties are broken by column position, earliest first.
    """
    correlation = col("correlation")
    sort_keys = {
        "highest": -correlation,
        "lowest": correlation,
        "strongest": -F.abs(correlation),
    }
    sort_key_map = map_from_arrays(lit(list(sort_keys)), array(*sort_keys.values()))
    rank_window = Window.partitionBy("list_name").orderBy("sort_key", "position")
    return (
        correlations.select("*", explode(sort_key_map).alias("list_name", "sort_key"))
        .select(
            "list_name",
            row_number().over(rank_window).alias("rank_no"),
            "feature_name",
            "correlation",
        )
        .filter(col("rank_no") <= top)
    )


def get_most_correlated_features(payments: DataFrame, count: int) -> list[str]:
    """Return the names of the `count` features with the highest absolute label correlation."""
    ranked = compute_label_correlations(payments).orderBy(
        F.abs("correlation").desc(), "position"
    )
    return [row.feature_name for row in ranked.take(count)]


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation for each ordered pair of columns.

    The correlation is null if either column is constant over the rows where both are finite.

    Each partition is reduced to one set of moments per pair using four matrix products, which is far cheaper
    than a thousand SQL aggregates. MLlib's `Correlation` would require dropping every incomplete row.
    """
    vectors = df.select(columns_to_array(columns).alias("vector"))
    moments = vectors.mapInArrow(
        partial(_compute_pairwise_moments, width=len(columns)), _PAIR_MOMENTS_SCHEMA
    )

    n = col("n")
    pair_window = Window.partitionBy("a", "b")

    def center_mean(mean: Column) -> Column:
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def merge_moments(
        moment_col: str, left_offset_col: str, right_offset_col: str
    ) -> Column:
        return F.sum(col(moment_col) + n * col(left_offset_col) * col(right_offset_col))

    denominator = sqrt(
        merge_moments("squares_a", "off_a", "off_a")
        * merge_moments("squares_b", "off_b", "off_b")
    )
    pearson = clip(
        try_divide(merge_moments("comoment", "off_a", "off_b"), denominator), -1.0, 1.0
    )
    both_non_constant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    return (
        moments.withColumns(
            {"off_a": center_mean(col("mean_a")), "off_b": center_mean(col("mean_b"))}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_pairs"),
            when(both_non_constant, pearson).alias("correlation"),
        )
        .withColumns(
            {"column_a": name_at(columns, "a"), "column_b": name_at(columns, "b")}
        )
        .select("column_a", "column_b", "n_pairs", "correlation")
    )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's central moments. Entry [a, b] covers column a over rows where b is also finite."""
    n, sums, squares, products = np.zeros((4, width, width))
    minima = np.full((width, width), np.inf)
    maxima = np.full((width, width), -np.inf)
    # Shift each column by its first finite value to avoid losing precision when values have a large offset.
    offset = np.full(width, np.nan)
    for batch in batches:
        values = to_matrix(batch.column("vector"), width)
        is_finite = np.isfinite(values)
        values = np.where(is_finite, values, np.nan)
        offset = np.where(
            np.isnan(offset), values[is_finite.argmax(axis=0), np.arange(width)], offset
        )
        shifted = np.where(is_finite, values - offset, 0.0)
        weights = is_finite.astype(float)
        n += weights.T @ weights
        sums += shifted.T @ weights
        squares += (shifted * shifted).T @ weights
        products += shifted.T @ shifted
        minima = np.fmin(minima, _compute_pairwise_minima(values, is_finite))
        maxima = np.fmax(maxima, -_compute_pairwise_minima(-values, is_finite))

    shifted_mean = sums / np.maximum(n, 1)
    a, b = np.indices((width, width), dtype=np.int32)
    column_stats = {
        "mean": shifted_mean + np.nan_to_num(offset)[:, None],
        "squares": squares - shifted_mean * sums,
    }
    column_stats |= {"low": minima, "high": maxima}
    moments = {
        "a": a,
        "b": b,
        "n": n.astype(np.int64),
        "comoment": products - shifted_mean * sums.T,
    }
    moments |= {f"{name}_a": matrix for name, matrix in column_stats.items()}
    moments |= {f"{name}_b": matrix.T for name, matrix in column_stats.items()}
    yield pa.record_batch({name: matrix.ravel() for name, matrix in moments.items()})


def _compute_pairwise_minima(values: np.ndarray, is_finite: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry [a, b] is the minimum of column a over rows where column b is finite.

    Complete rows are reduced only once, since they apply to every b.
    """
    is_complete = is_finite.all(axis=1)
    complete_min = values[is_complete].min(axis=0, initial=np.inf)
    incomplete = values[~is_complete]
    incomplete_min = [
        np.fmin.reduce(incomplete[has_b], axis=0, initial=np.inf)
        for has_b in is_finite[~is_complete].T
    ]
    return np.minimum(complete_min, incomplete_min).T
