"""Exact-size train/test splits, cross-validation folds and samples.

Rows are ordered by a seeded hash of their id, and `find_values_at_ranks` finds the hash value at each split
boundary. Rows are then assigned by comparing against these boundaries, so the table is not shuffled and the
result does not depend on its partitioning. Ids must be unique.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.errors import ClassSizeError
from tillwatch.functions.draws import SEED, random_sort_key
from tillwatch.operators.ordering import find_values_at_ranks
from tillwatch.operators.selection import count_by_class, filter_labelled
from tillwatch.schema import FRAUD_LABEL, ID_COL, LABEL_COL, NORMAL

SPLIT = "split_name"
FOLD = "fold_no"

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Each holdout fraction applies to the rows remaining after the preceding splits.
TRAIN_TEST_SPLIT = {TEST: Fraction(1, 5)}
SPLIT_60_20_20 = {TEST: Fraction(1, 5), VALIDATION: Fraction(1, 4)}
SPLIT_64_16_20 = {TEST: Fraction(1, 5), VALIDATION: Fraction(1, 5)}

N_FOLDS = 5
REFERENCE_ROWS = 1000


def compute_holdout_sizes(
    n_normal: int, n_fraud: int, shares: Mapping[str, Fraction]
) -> dict[int, list[int]]:
    """Return the row count per class for each holdout split.

    Split sizes are rounded up, and fraud counts are rounded to the nearest integer.
    """
    sizes: dict[int, list[int]] = {NORMAL: [], FRAUD_LABEL: []}
    for share in shares.values():
        n_holdout = math.ceil((n_normal + n_fraud) * share)
        n_holdout_fraud = math.floor(
            Fraction(n_holdout * n_fraud, max(n_normal + n_fraud, 1)) + Fraction(1, 2)
        )
        sizes[FRAUD_LABEL].append(n_holdout_fraud)
        sizes[NORMAL].append(n_holdout - n_holdout_fraud)
        n_normal = n_normal - sizes[NORMAL][-1]
        n_fraud = n_fraud - n_holdout_fraud
    return sizes


def split_by_class(
    payments: DataFrame,
    shares: Mapping[str, Fraction] = TRAIN_TEST_SPLIT,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled payments with a stratified `split_name`: a key of `shares`, or "train" for the rest."""

    def get_boundary_ranks(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        holdout_sizes = compute_holdout_sizes(
            class_sizes[NORMAL], class_sizes[FRAUD_LABEL], shares
        )
        return {
            label: list(accumulate(split_sizes))
            for label, split_sizes in holdout_sizes.items()
        }

    labelled_df = filter_labelled(payments)
    sort_key = random_sort_key("split", ID_COL, seed=seed)
    boundaries = find_values_at_ranks(
        labelled_df, col(LABEL_COL), sort_key, get_boundary_ranks
    )
    return labelled_df.withColumn(
        SPLIT, _assign_split(sort_key, boundaries, [*shares, TRAIN])
    )


def select_splits(split_df: DataFrame, *names: str) -> DataFrame:
    """Return the rows of the named splits, without the split column."""
    return split_df.filter(col(SPLIT).isin(*names)).drop(SPLIT)


def summarize_splits(split_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the row count, class counts and fraud rate of each named split, including empty splits."""

    def build_summary(name: str) -> Column:
        in_split = col(SPLIT) == name
        return struct(
            lit(name).alias(SPLIT),
            count_if(in_split).alias("n_rows"),
            count_if(in_split & (col(LABEL_COL) == NORMAL)).alias("normal_rows"),
            count_if(in_split & (col(LABEL_COL) == FRAUD_LABEL)).alias("fraud_rows"),
        )

    summary_df = split_df.agg(array(*map(build_summary, names)).alias("splits")).select(
        inline("splits")
    )
    return summary_df.withColumn("fraud_rate", try_divide("fraud_rows", "n_rows"))


def fold_by_class(
    payments: DataFrame,
    folds: int = N_FOLDS,
    *,
    shuffle: bool = True,
    name: str = FOLD,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled payments with a zero-based stratified fold number.

    Within a class, fold sizes differ by at most one row. Without `shuffle`, each fold is a contiguous range of
    its class in id order.
    """

    def get_boundary_ranks(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [math.ceil(Fraction(size * fold, folds)) for fold in range(1, folds)]
            for label, size in class_sizes.items()
        }

    labelled_df = filter_labelled(payments)
    sort_key = random_sort_key("fold", ID_COL, seed=seed) if shuffle else col(ID_COL)
    boundaries = find_values_at_ranks(
        labelled_df, col(LABEL_COL), sort_key, get_boundary_ranks
    )
    return labelled_df.withColumn(
        name, _assign_split(sort_key, boundaries, range(folds))
    )


def undersample(
    payments: DataFrame, normals_per_fraud: int = 10, seed: int = SEED
) -> DataFrame:
    """Keep all frauds and a random sample of exactly `normals_per_fraud` normal payments per fraud."""

    def get_cutoff_rank(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        sample_size = normals_per_fraud * class_sizes[FRAUD_LABEL]
        if not 0 < sample_size <= class_sizes[NORMAL]:
            raise ClassSizeError(
                f"cannot keep {normals_per_fraud} normal payments per fraud "
                f"with {class_sizes[NORMAL]} normal payments and {class_sizes[FRAUD_LABEL]} frauds"
            )
        return {NORMAL: [sample_size]}

    labelled_df = filter_labelled(payments)
    sort_key = random_sort_key("undersample", ID_COL, seed=seed)
    [cutoff] = find_values_at_ranks(
        labelled_df, col(LABEL_COL), sort_key, get_cutoff_rank
    )[NORMAL]
    return labelled_df.filter((col(LABEL_COL) == FRAUD_LABEL) | (sort_key <= cutoff))


def stratified_sample(payments: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` payments, preserving class proportions and keeping at least one row per class.

    The input must contain both classes and at least `size` labelled payments.
    """

    def get_cutoff_ranks(class_sizes: Mapping[int, int]) -> dict[int, list[int]]:
        n_fraud = min(
            max(
                round(
                    Fraction(
                        size * class_sizes[FRAUD_LABEL],
                        class_sizes[NORMAL] + class_sizes[FRAUD_LABEL],
                    )
                ),
                1,
            ),
            size - 1,
        )
        return {NORMAL: [size - n_fraud], FRAUD_LABEL: [n_fraud]}

    labelled_df = filter_labelled(payments)
    sort_key = random_sort_key("bounded fit", ID_COL, seed=seed)
    return labelled_df.filter(
        _assign_split(
            sort_key,
            find_values_at_ranks(
                labelled_df, col(LABEL_COL), sort_key, get_cutoff_ranks
            ),
            [True, False],
        )
    )


def sample_rows(
    df: DataFrame, size: int = REFERENCE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a small uniform sample of up to `size` rows, without replacement."""
    return df.orderBy(random_sort_key("sample", ID_COL, seed=seed)).limit(size)


def compute_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Return balanced per-row weights by class, so that each class carries half of the total weight."""
    return {
        label: sum(class_sizes.values()) / (2 * size)
        for label, size in class_sizes.items()
        if size
    }


def class_weight_column(weights: Mapping[int, float]) -> Column:
    """Return a column that maps each labelled row to its class weight."""
    return when(col(LABEL_COL) == FRAUD_LABEL, weights.get(FRAUD_LABEL, 0.0)).otherwise(
        weights.get(NORMAL, 0.0)
    )


def with_balanced_weights(payments: DataFrame) -> DataFrame:
    """Return the labelled payments with a `row_weight` column that gives both classes equal total weight."""
    weights = compute_class_weights(count_by_class(payments))
    return filter_labelled(payments).withColumn(
        "row_weight", class_weight_column(weights)
    )


def _assign_split(
    sort_key: Column,
    boundaries: Mapping[int, Sequence[int | None]],
    splits: Sequence[str | int],
) -> Column:
    """Assign each row to the first split whose boundary for its class is >= `sort_key`, or else to the last split."""
    cases = [
        when((col(LABEL_COL) == label) & (sort_key <= boundary), name)
        for label, class_boundaries in boundaries.items()
        for name, boundary in zip(splits[:-1], class_boundaries, strict=True)
        if boundary is not None
    ]
    return coalesce(*cases, lit(splits[-1]))
