"""Training run snapshots. The latest snapshot is the baseline for validation and monitoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, lit, row_number, when

from tillwatch.errors import InputError
from tillwatch.functions.numeric import finite_or_null
from tillwatch.schema import (
    AMOUNT_COL,
    FRAUD_LABEL,
    LABEL_COL,
    NORMAL,
    RAW_COLUMN_NAMES,
    get_feature_columns,
)

# Optional test set metrics stored in a snapshot.
BASELINE_METRICS = ("auc_roc", "precision_fraud", "recall_fraud", "f1_fraud")

HISTORY_LENGTH = 5


@dataclass(frozen=True)
class Baseline:
    """The latest training snapshot. `feature_names` holds raw column names; `metrics` omits null metrics."""

    run_id: int
    fraud_rate: float | None
    num_features: int
    feature_names: tuple[str, ...]
    metrics: Mapping[str, float]


def find_latest_baseline(runs_df: DataFrame) -> Baseline | None:
    """Return the baseline from the run with the highest ID, or None if there are no runs."""
    latest_run = runs_df.orderBy(desc("run_id")).first()
    if latest_run is None:
        return None
    metrics = {
        name: latest_run[name]
        for name in BASELINE_METRICS
        if latest_run[name] is not None
    }
    feature_names = tuple(name for name in latest_run.feature_names if name is not None)
    return Baseline(
        latest_run.run_id,
        latest_run.fraud_rate,
        latest_run.num_features,
        feature_names,
        metrics,
    )


def require_baseline(runs_df: DataFrame) -> Baseline:
    """Return the baseline from the run with the highest ID, or raise `InputError` if there are no runs."""
    baseline = find_latest_baseline(runs_df)
    if baseline is None:
        raise InputError(
            "there is no baseline yet: no training run has saved a snapshot"
        )
    return baseline


def compute_data_snapshot(payments_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the payments: row count, features, fraud rate and mean amounts."""
    feature_names = [
        RAW_COLUMN_NAMES.get(name, name)
        for name in get_feature_columns(payments_df.columns)
    ]
    amount = finite_or_null(AMOUNT_COL)
    return payments_df.agg(
        count("*").alias("num_samples"),
        lit(len(feature_names)).alias("num_features"),
        avg(LABEL_COL).alias("fraud_rate"),
        lit(feature_names).alias("feature_names"),
        avg(amount).alias("mean_amount"),
        avg(when(col(LABEL_COL) == NORMAL, amount)).alias("mean_amount_normal"),
        avg(when(col(LABEL_COL) == FRAUD_LABEL, amount)).alias("mean_amount_fraud"),
    )


def get_recent_runs(
    runs_df: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest run (`age` 0) and up to `history_length` preceding runs."""
    run_id_desc = desc("run_id")
    age = row_number().over(Window.orderBy(run_id_desc)) - 1
    return (
        runs_df.orderBy(run_id_desc)
        .limit(history_length + 1)
        .select(age.alias("age"), "*")
    )
