"""Test data builders and slow but simple reference implementations of the library's computations."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import reference_sql
from tillwatch.schema import FEATURE_COLS, ID_COL, LABEL_COL

FEATURE_LIST = list(FEATURE_COLS)


def make_payments(
    n_normal: int, n_fraud: int, *, separation: float = 2.0, seed: int = 0
) -> pd.DataFrame:
    """Generate clustered synthetic payments, with fraud rows shifted by `separation` in four features."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(np.int32([0, 1]), [n_normal, n_fraud]))
    centroids = rng.normal(scale=2.0, size=(12, len(FEATURE_COLS))) * (
        np.arange(len(FEATURE_COLS)) > 4
    )
    values = rng.normal(size=(len(labels), len(FEATURE_COLS))) + rng.choice(
        centroids, len(labels)
    )
    values[:, 1:5] += separation * labels[:, None]
    payments = pd.DataFrame(values.round(3), columns=FEATURE_LIST)
    payments["time_s"] = rng.integers(0, 172_800, len(labels)).astype(float)
    payments["amount"] = rng.exponential(80, len(labels)).round(2)
    payments.insert(0, ID_COL, 3 * np.arange(len(labels)) + 10)
    return payments.assign(**{LABEL_COL: labels})


def make_collinear_payments(
    spark: SparkSession, v1_values: Sequence[float], labels: Sequence[int]
) -> DataFrame:
    """Build payments with ids starting at 1 whose features differ only in `v1`."""
    payments = pd.DataFrame(0.0, range(len(v1_values)), FEATURE_LIST).assign(
        v1=np.float64(v1_values)
    )
    return to_spark(
        spark,
        payments.assign(
            **{ID_COL: np.arange(len(v1_values)) + 1, LABEL_COL: np.int32(labels)}
        ),
    )


def to_arrow(pdf: pd.DataFrame) -> pa.Table:
    """Convert a pandas DataFrame to an Arrow table, preserving NaN and mapping only None to null."""
    return pa.table(
        {name: pa.array(column, from_pandas=False) for name, column in pdf.items()}
    )


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(to_arrow(pdf))


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def write_table(data_dir: str | Path, name: str, table: pa.Table) -> None:
    pq.write_table(table, Path(data_dir) / f"{name}.parquet")


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_valid_history(data_dir: str) -> pd.DataFrame:
    """Read the payments with finite features and a valid label from a data directory, sorted by id."""
    history = read_table(data_dir, "card_txns").to_pandas()
    is_valid = np.isfinite(history[FEATURE_LIST]).all(axis=1) & history[LABEL_COL].isin(
        [0, 1]
    )
    return (
        history[is_valid]
        .astype({LABEL_COL: "int32"})
        .sort_values(ID_COL, ignore_index=True)
    )


def z_scores(
    payments: pd.DataFrame, reference: pd.DataFrame | None = None
) -> np.ndarray:
    reference_values = (payments if reference is None else reference)[
        FEATURE_LIST
    ].to_numpy()
    stddevs = np.where(
        np.ptp(reference_values, axis=0) == 0, 1, reference_values.std(axis=0)
    )
    return (payments[FEATURE_LIST].to_numpy() - reference_values.mean(axis=0)) / stddevs


def brute_force_knn(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest neighbours, excluding itself. Ties go to the lower index."""
    points, k = np.ascontiguousarray(points), min(k, len(points) - 1)
    indices = np.empty((len(points), k), int)
    distances = np.empty((len(points), k))
    for i, point in enumerate(points):
        all_distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        all_distances[i] = np.inf
        candidates = np.flatnonzero(
            all_distances <= np.partition(all_distances, k - 1)[k - 1]
        )
        indices[i] = candidates[
            np.argsort(all_distances[candidates], kind="stable")[:k]
        ]
        distances[i] = all_distances[indices[i]]
    return indices, distances


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (fraud, normal) pairs where the fraud scores higher; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the coefficients, then the intercept, that minimise weighted log loss plus half the coefficients' squared L2 norm."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ params))
        hessian = (
            design.T
            @ (design * (weights * probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        params -= np.linalg.solve(
            hessian, design.T @ (weights * (probabilities - labels)) + penalty @ params
        )
    return params


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(reference_sql(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats may differ by rounding; NaN is distinct from null."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_cols
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        for name in float_cols:
            if _is_close(actual_row[name], expected_row[name]):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def _is_close(first: float | None, second: float | None) -> bool:
    if first is None or second is None:
        return False
    return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(first) and math.isnan(second)
    )
