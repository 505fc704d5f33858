"""Training, scoring and drift monitoring with a caller-defined set of numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.numeric import finite_or_null
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import ForestLearner
from tillwatch.models.serving import PROBABILITY
from tillwatch.operators.curves import compute_score_metrics
from tillwatch.operators.drift import compare_profiles, compute_feature_profile
from tillwatch.operators.quality import require_payments
from tillwatch.operators.selection import (
    filter_labelled,
    get_numeric_features,
    select_training_rows,
)
from tillwatch.operators.splitting import TEST, TRAIN, select_splits, split_by_class
from tillwatch.plans.preprocessing import Prepared
from tillwatch.runtime import run_concurrently
from tillwatch.schema import ID_COL, LABEL_COL, SCORE_COL
from tillwatch.sources.workspace import Workspace

OUTPUT_DIR = "custom_features"
DEFAULT_FOREST = ForestLearner()


def train_score_and_monitor(
    workspace: Workspace,
    history: DataFrame,
    live: DataFrame,
    features: Sequence[str] | None = None,
    forest: ForestLearner = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a random forest on `features` of `history`, score the `live` payments, and check them for drift.

    `features` defaults to all numeric columns except ids and the label. A feature missing from `history` raises
    `InputError`; one missing from `live` is treated as all null. The model, reference profile and scores are
    written to `custom_features`. Returns one row per feature, with its importance and drift.
    """
    spark, features = workspace.spark, tuple(features or get_numeric_features(history))
    history, live = (
        _clean_features(df, features)
        for df in (require_payments(history, [*features, LABEL_COL]), live)
    )
    model_path = workspace.location(f"{OUTPUT_DIR}/model")
    profile_table = workspace.table(f"{OUTPUT_DIR}/reference_profile")

    usable_df = select_training_rows(history, features)
    split_df = split_by_class(usable_df)
    run_concurrently(
        spark,
        lambda: Prepared.of(select_splits(split_df, TRAIN), features, scaled=features)
        .fit(forest)
        .save(spark, model_path),
        lambda: profile_table.replace(compute_feature_profile(history, features)),
    )

    model = FraudModel.load(spark, model_path)
    scores_table = workspace.table(f"{OUTPUT_DIR}/scores")
    scores_table.replace(
        model.with_score(live, PROBABILITY).select(ID_COL, LABEL_COL, PROBABILITY)
    )
    n_rows, test_auc, live_auc = run_concurrently(
        spark,
        usable_df.count,
        lambda: _compute_auc(
            model.with_score(select_splits(split_df, TEST), PROBABILITY)
        ),
        lambda: _compute_auc(scores_table.read()),
    )
    drift_df = compare_profiles(
        profile_table.read(), compute_feature_profile(live, features)
    )
    return drift_df.join(model.importance(spark), "feature_name").select(
        "feature_name",
        lit(n_rows).cast("bigint").alias("n_rows"),
        "importance",
        "drift_score",
        "drifted",
        lit(test_auc).cast("double").alias("test_auc"),
        lit(live_auc).cast("double").alias("live_auc"),
    )


def _clean_features(payments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the id, label and features cast to double, with null for missing columns and non-finite values."""
    missing_cols = {
        name: lit(None).cast("int")
        for name in (*features, LABEL_COL)
        if name not in payments.columns
    }
    feature_exprs = (
        finite_or_null(col(name).cast("double")).alias(name) for name in features
    )
    return payments.withColumns(missing_cols).select(ID_COL, LABEL_COL, *feature_exprs)


def _compute_auc(scored_df: DataFrame) -> float | None:
    return (
        compute_score_metrics(
            filter_labelled(scored_df).select(
                LABEL_COL, col(PROBABILITY).alias(SCORE_COL)
            )
        )
        .first()
        .auc_roc
    )
