"""Data profiling queries: distributions, class statistics and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from tillwatch.functions.numeric import name_at
from tillwatch.operators import correlation, profile
from tillwatch.operators.histograms import compute_series_histograms
from tillwatch.operators.quantiles import compute_approx_quantiles
from tillwatch.operators.selection import (
    select_class_features,
    filter_labelled,
    unpivot_columns,
)
from tillwatch.plans.exploration import explore
from tillwatch.schema import (
    AMOUNT_COL,
    COMPONENT_COLS,
    FEATURE_COLS,
    FEATURE_AND_LABEL_COLS,
    FRAUD_LABEL,
    LABEL_COL,
    TIME_COL,
)
from tillwatch.sources.inputs import InputTables

HISTOGRAM_BINS = {TIME_COL: 50, AMOUNT_COL: 50, "log_amount": 50} | dict.fromkeys(
    COMPONENT_COLS[:12], 30
)
DENSITY_FEATURES, DENSITY_BINS = 6, 30
TOP_N_FEATURES = 10
PROFILE_PERCENTILES = (25, 50, 75, 90)


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical payments in one row: size, class imbalance, quality, top features, amounts and duration."""
    return explore(InputTables(spark, data_dir).history())


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature and the label."""
    return profile.describe(
        InputTables(spark, data_dir).history(), FEATURE_AND_LABEL_COLS
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 90th percentile per feature and class in a single pass."""
    unpivoted_df = unpivot_columns(
        filter_labelled(InputTables(spark, data_dir).history()),
        FEATURE_COLS,
        [LABEL_COL],
    )
    quantiles_df = compute_approx_quantiles(
        unpivoted_df, ["position", LABEL_COL], PROFILE_PERCENTILES
    )
    return quantiles_df.select(
        name_at(FEATURE_COLS, "position").alias("feature_name"), "*"
    ).drop("position")


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, proportion, amounts and duration of normal, fraud, unlabelled and all payments."""
    return profile.summarize_classes(InputTables(spark, data_dir).history())


def compute_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of time, amount, log amount and the first twelve components."""
    payments = (
        InputTables(spark, data_dir)
        .history()
        .withColumn("log_amount", log1p(AMOUNT_COL))
    )
    return compute_series_histograms(payments, HISTOGRAM_BINS).drop("density")


def compute_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class density histograms for the six features most correlated with the label."""
    payments = filter_labelled(InputTables(spark, data_dir).history())
    bins = dict.fromkeys(
        correlation.get_most_correlated_features(payments, DENSITY_FEATURES),
        DENSITY_BINS,
    )
    return compute_series_histograms(payments, bins, [LABEL_COL]).withColumnRenamed(
        "series_name", "feature_name"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier counts) for amount and time per class."""
    return profile.compute_box_plot_stats(
        filter_labelled(InputTables(spark, data_dir).history()),
        [AMOUNT_COL, TIME_COL],
        [LABEL_COL],
    )


def compute_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across all features and the label."""
    return correlation.compute_pairwise_correlations(
        InputTables(spark, data_dir).history(), FEATURE_AND_LABEL_COLS
    )


def rank_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by highest, lowest and largest absolute correlation with the fraud label."""
    correlations = correlation.compute_label_correlations(
        InputTables(spark, data_dir).history()
    )
    return correlation.rank_correlations(correlations, TOP_N_FEATURES)


def extract_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all historical payments labelled as fraud."""
    return select_class_features(InputTables(spark, data_dir).history(), FRAUD_LABEL)


def derive_txn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the amount and time fields used in reports for each production payment."""
    return profile.derive_report_fields(InputTables(spark, data_dir).live())
