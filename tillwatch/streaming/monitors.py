"""Streaming monitors for daily drift and model metrics, which are updated when late data arrives.

These streams do not use Spark's state store. Duplicates of a row share its timestamp, so processed IDs are
partitioned by day and each micro-batch is deduplicated only against the days it touches. New rows are reduced to
partial aggregates (counts and moments), which are then re-aggregated for each affected day. There is no watermark,
so late rows are never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, try_divide, when

from tillwatch.functions.numeric import null_as_false
from tillwatch.operators.alerts import DATA_DRIFT
from tillwatch.operators.baselines import require_baseline
from tillwatch.operators.drift import (
    DRIFT_THRESHOLD,
    compare_profiles,
    compute_feature_profile,
    merge_profiles,
    rate_drift,
    summarize_drift,
)
from tillwatch.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_count_aggs,
    is_predicted_fraud,
    with_classification_metrics,
)
from tillwatch.operators.selection import deduplicate_by_key
from tillwatch.runtime import materialize, run_concurrently
from tillwatch.schema import SCORE_COL, VERSION_COL
from tillwatch.sources.inputs import DEDUP_KEYS
from tillwatch.sources.stores import partition_by_day
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream_with_batch_id,
)


class DailyAggregator:
    """Stores partial aggregates for each micro-batch by `day` and `group_cols`, counting each ID exactly once."""

    def __init__(
        self,
        workspace: Workspace,
        subdir: str,
        key: str,
        day: str,
        group_cols: Sequence[str],
    ) -> None:
        self._key = key
        self._day = day
        self._groups = group_cols
        self._ids = workspace.table(
            f"{subdir}/counted_ids", key, slice_by=partition_by_day(day)
        )
        self._figures = workspace.table(
            f"{subdir}/batch_figures", day, slice_by=partition_by_day(day)
        )

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate the rows not seen in earlier batches and return all partial aggregates for the affected days.

        Replays are idempotent: a replayed batch selects the same new rows, and its aggregates are deduplicated on read.
        """
        new_rows_df = deduplicate_by_key(batch_df, self._key)
        if self._ids.exists():
            seen_ids_df = self._ids.read_near(batch_df).filter(
                col("batch_no") < batch_id
            )
            new_rows_df = new_rows_df.join(seen_ids_df, self._key, "left_anti")
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_no")
        aggregates_df, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(aggregate(new_rows_df).select("*", batch_id_col)),
            lambda: self._ids.append(
                new_rows_df.select(self._key, self._day, batch_id_col)
            ),
        )
        self._figures.append(aggregates_df)
        return self._figures.read_near(aggregates_df).dropDuplicates(
            [self._day, *self._groups, "batch_no"]
        )


def watch_features(
    workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily drift scores per feature and one alert per day with drift, and return the drift scores.

    The reference profile is computed from historical payments on the first run only, so all days share one baseline.
    """
    reference_table = workspace.table("feature_drift/reference")
    if not reference_table.exists():
        reference_table.replace(compute_feature_profile(workspace.history()))
    day = "event_day"
    scores_table = workspace.table(
        "feature_drift/scores", day, slice_by=partition_by_day(day)
    )
    alerts_table = workspace.table(
        "feature_drift/alerts", day, slice_by=partition_by_day(day)
    )
    aggregator = DailyAggregator(
        workspace, "feature_drift", DEDUP_KEYS["live_txns"], day, ["position"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = aggregator.add(
            batch_df, batch_id, lambda df: compute_feature_profile(df, keys=[day])
        )
        drift_df = materialize(
            compare_profiles(reference_table.read(), merge_profiles(profiles_df, [day]))
        )
        drifted_days_df = summarize_drift(drift_df, [day]).filter(
            col("drifted_features") > 0
        )
        severity = col("alert_level").alias("severity")
        alerts_df = drifted_days_df.select(
            day, lit(DATA_DRIFT).alias("type"), severity, "drift_scores"
        )
        run_concurrently(
            workspace.spark,
            lambda: scores_table.upsert(drift_df),
            lambda: alerts_table.upsert(alerts_df, covering=drift_df),
        )

    stream_df = workspace.stream("live_txns", pace.max_files).withColumn(
        day, to_date("event_ts")
    )
    run_stream_with_batch_id(workspace, "feature_drift", stream_df, process_batch, pace)
    return scores_table.read()


def watch_predictions(
    workspace: Workspace, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain confusion matrix counts and fraud rate drift per model version and day, and return the metrics."""
    baseline = require_baseline(workspace.state("training_runs"))
    day = "scored_day"
    metrics_table = workspace.table(
        "model_monitor/figures", day, VERSION_COL, slice_by=partition_by_day(day)
    )
    aggregator = DailyAggregator(
        workspace, "model_monitor", DEDUP_KEYS["prediction_log"], day, [VERSION_COL]
    )

    def compute_confusion_counts(predictions_df: DataFrame) -> DataFrame:
        is_flagged = when(col(SCORE_COL).between(0.0, 1.0), is_predicted_fraud())
        return predictions_df.groupBy(VERSION_COL, day).agg(
            count("*").alias("n_rows"), *confusion_count_aggs(is_flagged)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = (F.sum(name).alias(name) for name in ("n_rows", *CONFUSION_COLUMNS))
        counts_df = (
            aggregator.add(batch_df, batch_id, compute_confusion_counts)
            .groupBy(VERSION_COL, day)
            .agg(*sum_exprs)
        )
        tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
        metrics_table.upsert(
            with_classification_metrics(counts_df)
            .withColumn("fraud_rate", try_divide(fn + tp, tn + fp + fn + tp))
            .withColumn("rate_drift", rate_drift(col("fraud_rate"), baseline))
            .withColumn(
                "rate_drifted", null_as_false(col("rate_drift") > DRIFT_THRESHOLD)
            )
        )

    stream_df = workspace.stream("prediction_log", pace.max_files).withColumn(
        day, to_date("scored_ts")
    )
    run_stream_with_batch_id(workspace, "model_monitor", stream_df, process_batch, pace)
    return metrics_table.read()
