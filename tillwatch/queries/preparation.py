"""Preprocessing queries: scaling, splitting, sampling and class weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.numeric import nan_to_null
from tillwatch.operators import splitting
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.selection import (
    count_by_class,
    nullify_non_finite,
    take_first_by_id,
)
from tillwatch.operators.splitting import SPLIT, TEST, TRAIN, VALIDATION
from tillwatch.plans.preprocessing import SCALED_FEATURES, preprocess, store_splits
from tillwatch.schema import (
    AMOUNT_COL,
    FEATURE_COLS,
    FEATURE_AND_LABEL_COLS,
    FRAUD_LABEL,
    ID_COL,
    LABEL_COL,
    TIME_COL,
)
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.workspace import Workspace


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scaled, rebalanced training set and a scaled test set, and return one summary row per subset of each."""
    workspace = Workspace.scratch(spark, data_dir)
    return preprocess(workspace, workspace.history())


def standardize_time_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each payment's time and amount to z-scores over all historical payments."""
    payments = nullify_non_finite(
        InputTables(spark, data_dir).history().select(ID_COL, TIME_COL, AMOUNT_COL),
        SCALED_FEATURES,
    )
    return (
        Scaler.fit(payments, SCALED_FEATURES)
        .apply(payments)
        .toDF(ID_COL, "time_z", "amount_z")
    )


def fit_and_apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on historical payments, save and reload it, and use it to standardize production payments."""
    workspace = Workspace.scratch(spark, data_dir)
    scaler_table = workspace.table("scaler")
    scaler_table.replace(Scaler.fit(workspace.history(), FEATURE_COLS).to_table(spark))
    live_df = nullify_non_finite(
        workspace.live().select(ID_COL, *FEATURE_AND_LABEL_COLS), FEATURE_COLS
    )
    return Scaler.from_table(scaler_table.read()).apply(live_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled payments to a random, stratified 80/20 train/test split with exact sizes."""
    workspace = Workspace.scratch(spark, data_dir)
    splits_df = store_splits(workspace, splitting.split_by_class(workspace.history()))
    test_class_counts = count_by_class(splitting.select_splits(splits_df, TEST))
    return splits_df.select(
        ID_COL,
        LABEL_COL,
        SPLIT,
        lit(test_class_counts.total()).cast("bigint").alias("n_test"),
        lit(test_class_counts[FRAUD_LABEL]).cast("bigint").alias("test_frauds"),
    )


def split_train_validation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random 60/20/20 split of the labelled payments and return one summary row per split."""
    workspace = Workspace.scratch(spark, data_dir)
    splits_df = splitting.split_by_class(workspace.history(), splitting.SPLIT_60_20_20)
    return splitting.summarize_splits(
        store_splits(workspace, splits_df), [TRAIN, VALIDATION, TEST]
    )


def assign_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled payment to one of five stratified folds, both in ID order and shuffled."""
    payments = InputTables(spark, data_dir).history().select(ID_COL, LABEL_COL)
    ordered_folds_df = splitting.fold_by_class(
        payments, shuffle=False, name="ordered_fold"
    )
    return splitting.fold_by_class(ordered_folds_df, name="shuffled_fold")


def sample_drift_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 1000 payments to use as a small drift reference dataset."""
    payments = InputTables(spark, data_dir).history()
    sample_df = take_first_by_id(
        splitting.sample_rows(payments), splitting.REFERENCE_ROWS, "sample_no"
    )
    n_source = lit(payments.count()).cast("bigint").alias("n_source")
    return sample_df.select(
        "sample_no", n_source, ID_COL, *map(nan_to_null, FEATURE_COLS), LABEL_COL
    )


def compute_balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight for each labelled payment so that both classes have equal total weight."""
    return splitting.with_balanced_weights(
        InputTables(spark, data_dir).history().select(ID_COL, LABEL_COL)
    )
