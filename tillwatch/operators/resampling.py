"""Class rebalancing: oversample frauds and flag ambiguous payments near the class boundary.

Every operator expects payments with unique ids, finite features and a label. Distances are computed after
applying `scaler`, but the returned features keep their original units. Synthetic frauds get ids above all
existing ones, so operators can be chained. Operators that use the same payments, scaler and features can
share one `searches` cache.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from tillwatch.errors import ClassSizeError
from tillwatch.functions.draws import SEED, random_int_below, random_uniform
from tillwatch.functions.numeric import columns_to_array, array_to_columns
from tillwatch.operators.joins import join_lookup, join_sparse_lookup
from tillwatch.operators.neighbours import NeighbourIndex
from tillwatch.operators.ordering import with_row_number, with_running_totals
from tillwatch.operators.probing import approximate_neighbours
from tillwatch.operators.scaling import IDENTITY_SCALER, Scaler
from tillwatch.operators.splitting import undersample
from tillwatch.runtime import materialize, run_once, run_concurrently
from tillwatch.schema import FEATURE_COLS, FRAUD_LABEL, ID_COL, LABEL_COL, NORMAL

SMOTE_NEIGHBOURS = 5
ENN_NEIGHBOURS = 3

# Target ratio of frauds to normal payments for `compact_rebalance`.
COMPACT_RATIO = 0.5

# Maximum number of synthetic rows that a task generates for one parent in a single batch.
SYNTHETIC_ROWS_PER_BATCH = 10_000


class NeighbourSearchCache:
    """Cache of neighbour searches over a set of payments. Each entry is computed lazily, at most once.

    `index()` returns an index for finding up to `k` neighbours among all payments, and `parents()` returns
    each fraud with its nearest fraud neighbours.
    """

    def __init__(
        self,
        payments: DataFrame,
        scaler: Scaler = IDENTITY_SCALER,
        features: Sequence[str] = FEATURE_COLS,
        k: int = SMOTE_NEIGHBOURS,
    ) -> None:
        self.payments = payments
        self.index = run_once(lambda: NeighbourIndex(payments, k, scaler, features))
        self.parents = run_once(
            lambda: materialize(_find_fraud_neighbours(payments, scaler, features))
        )


def smote(
    payments: DataFrame,
    ratio: float = 1.0,
    scaler: Scaler = IDENTITY_SCALER,
    seed: int = SEED,
    features: Sequence[str] = FEATURE_COLS,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Oversample with SMOTE until there are `ratio` frauds per normal payment (Chawla et al., 2002).

    Each synthetic row is interpolated by a random factor (`gap`) between a random fraud (`parent_id`) and one
    of its five nearest fraud neighbours (`neighbour_id`). Synthetic rows are flagged with `is_synthetic` and
    numbered from 1 in `synthetic_no`.
    """
    n_normal, n_fraud, max_id = _get_class_sizes_and_max_id(payments)
    searches = searches or NeighbourSearchCache(payments, scaler, features)
    parents = with_row_number(searches.parents(), [], ["parent_id"], "parent_no")
    sequence_df = payments.sparkSession.range(
        1, max(int(ratio * n_normal) - n_fraud, 0) + 1
    ).toDF("synthetic_no")
    samples = sequence_df.withColumn(
        "parent_no", random_int_below(n_fraud, "parent", "synthetic_no", seed=seed) + 1
    )
    with_parents = join_lookup(
        samples,
        parents,
        ["parent_no"],
        row_bytes=(1 + SMOTE_NEIGHBOURS) * _estimate_vector_bytes(features),
    )
    return _append_synthetic(payments, with_parents, features, max_id, seed)


def adasyn(
    payments: DataFrame,
    scaler: Scaler = IDENTITY_SCALER,
    seed: int = SEED,
    features: Sequence[str] = FEATURE_COLS,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Oversample with ADASYN (He et al., 2008).

    Like `smote`, but each fraud's share of the synthetic rows is proportional to `normal_neighbours`, the number
    of normal payments among its five nearest neighbours. `copy_no` numbers the synthetic rows of each parent.
    """
    n_normal, n_fraud, max_id = _get_class_sizes_and_max_id(payments)
    searches = searches or NeighbourSearchCache(payments, scaler, features)
    neighbour_counts, parents = run_concurrently(
        payments.sparkSession,
        lambda: materialize(_count_normal_neighbours(searches.index())),
        searches.parents,
    )
    total = neighbour_counts.agg(F.sum("normal_neighbours")).first()[0]
    if total == 0:
        raise ClassSizeError(
            "no fraud has a normal payment among its nearest neighbours"
        )

    n_synthetic = max(n_normal - n_fraud, 0)
    quotas = lit(
        [
            round(Fraction(count * n_synthetic, total))
            for count in range(SMOTE_NEIGHBOURS + 1)
        ]
    )
    quota = col("quota")
    first_copy = col("first_copy")
    allocations = neighbour_counts.withColumn(
        "quota", get(quotas, "normal_neighbours").cast("bigint")
    ).filter(quota > 0)
    # A single fraud may be allocated most of the rows, so split quotas into batches and repartition to avoid skew.
    samples = (
        with_running_totals(allocations, [], ["parent_id"], {"last_no": quota})
        .join(parents, "parent_id")
        .withColumn(
            "first_copy",
            explode(sequence(lit(1), quota, lit(SYNTHETIC_ROWS_PER_BATCH))),
        )
        .repartition(
            _choose_generation_task_count(payments, n_synthetic),
            "parent_id",
            "first_copy",
        )
        .withColumn(
            "last_copy", least(first_copy + SYNTHETIC_ROWS_PER_BATCH - 1, quota)
        )
        .withColumn("copy_no", explode(sequence("first_copy", "last_copy")))
        .withColumn("synthetic_no", col("last_no") - quota + col("copy_no"))
    )
    return _append_synthetic(
        payments, samples, features, max_id, seed, "copy_no", "normal_neighbours"
    )


def compact_rebalance(
    payments: DataFrame, seed: int = SEED, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Build a small training set that is one-third fraud, with ten normal and four synthetic rows per real fraud."""
    return smote(
        materialize(undersample(payments, seed=seed)),
        COMPACT_RATIO,
        seed=seed,
        features=features,
    )


def mark_tomek_links(
    payments: DataFrame,
    scaler: Scaler = IDENTITY_SCALER,
    *,
    drop_frauds: bool = False,
    features: Sequence[str] = FEATURE_COLS,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Flag Tomek links by adding `linked_id` and `kept` columns (Tomek, 1976).

    A link is a fraud and a normal payment that are mutual nearest neighbours. `kept` is false for the normal
    payment, and also for the fraud if `drop_frauds` is set. Frauds are first searched against normal payments
    only. The few resulting candidate pairs are then verified against all payments, using each pair's distance
    as the search radius.
    """
    index = (searches or NeighbourSearchCache(payments, scaler, features, 1)).index()
    candidates = index.nearest(1, of_class=FRAUD_LABEL, among_class=NORMAL)
    nearest = index.nearest(
        1,
        within=candidates.select(
            explode(array(ID_COL, "neighbour_id")).alias(ID_COL), "distance"
        ),
    )
    cross_class_pairs = nearest.filter(col("neighbour_label") != col(LABEL_COL))
    pair_key = least(ID_COL, "neighbour_id").alias(ID_COL), greatest(
        ID_COL, "neighbour_id"
    ).alias("neighbour_id")
    links = cross_class_pairs.groupBy(*pair_key).count().filter(col("count") == 2)

    link_map = create_map(
        col(ID_COL), col("neighbour_id"), col("neighbour_id"), col(ID_COL)
    )
    marked_df = join_sparse_lookup(
        payments,
        links.select(explode(link_map).alias(ID_COL, "linked_id")),
        ID_COL,
        "left",
    )
    is_exempt = lit(not drop_frauds) & (col(LABEL_COL) == FRAUD_LABEL)
    return marked_df.withColumn("kept", col("linked_id").isNull() | is_exempt)


def mark_disputed(
    payments: DataFrame,
    scaler: Scaler = IDENTITY_SCALER,
    *,
    drop_frauds: bool = False,
    recall: float | None = None,
    features: Sequence[str] = FEATURE_COLS,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Add a `kept` column using the edited nearest neighbours (ENN) rule (Wilson, 1972).

    `kept` is false for a normal payment with a fraud among its three nearest neighbours. With `drop_frauds`,
    the same rule applies to frauds. Payments are first searched against the opposite class only. Those with a
    nearby match are then verified against all payments, using the distance to that match as the search radius.
    If `recall` is set, an approximate search is used instead, which finds at least that fraction of the true
    neighbours.
    """
    target_labels = (NORMAL, FRAUD_LABEL) if drop_frauds else (NORMAL,)
    if recall is None:
        index = (
            searches or NeighbourSearchCache(payments, scaler, features, ENN_NEIGHBOURS)
        ).index()
        candidates = (
            index.nearest(
                ENN_NEIGHBOURS, of_class=label, among_class=NORMAL + FRAUD_LABEL - label
            )
            for label in target_labels
        )
        neighbours = index.nearest(
            ENN_NEIGHBOURS, within=reduce(DataFrame.union, candidates)
        )
    else:
        near_class = None if drop_frauds else FRAUD_LABEL
        neighbours = approximate_neighbours(
            payments, ENN_NEIGHBOURS, recall, scaler, features, near_class=near_class
        )
    cross_class_pairs = neighbours.filter(
        col(LABEL_COL).isin(*target_labels) & (col("neighbour_label") != col(LABEL_COL))
    )
    dropped_ids = cross_class_pairs.select(ID_COL, lit(False).alias("kept")).distinct()
    return join_sparse_lookup(payments, dropped_ids, ID_COL, "left").fillna(
        {"kept": True}
    )


def select_retained_rows(
    marked_df: DataFrame, features: Sequence[str] = FEATURE_COLS
) -> DataFrame:
    """Return the id, features and label of the rows where `kept` is true."""
    return marked_df.filter("kept").select(ID_COL, *features, LABEL_COL)


def _get_class_sizes_and_max_id(payments: DataFrame) -> tuple[int, int, int]:
    """Return the normal count, fraud count and maximum id. Raise if there are too few frauds to oversample."""
    count_exprs = (count_if(col(LABEL_COL) == label) for label in (NORMAL, FRAUD_LABEL))
    n_normal, n_fraud, max_id = payments.agg(*count_exprs, F.max(ID_COL)).first()
    if n_fraud <= SMOTE_NEIGHBOURS:
        raise ClassSizeError(
            f"oversampling needs more than {SMOTE_NEIGHBOURS} frauds, but there are {n_fraud}"
        )
    return n_normal, n_fraud, max_id


def _estimate_vector_bytes(features: Sequence[str]) -> int:
    """Estimate the size in bytes of a feature vector in a row, including its id and headers."""
    return 8 * len(features) + 64


def _choose_generation_task_count(payments: DataFrame, n_rows: int) -> int:
    return max(
        payments.sparkSession.sparkContext.defaultParallelism,
        n_rows // (50 * SYNTHETIC_ROWS_PER_BATCH),
    )


def _count_normal_neighbours(index: NeighbourIndex) -> DataFrame:
    neighbours = index.nearest(SMOTE_NEIGHBOURS, of_class=FRAUD_LABEL)
    n_normal = count_if(col("neighbour_label") == NORMAL).cast("int")
    return neighbours.groupBy(col(ID_COL).alias("parent_id")).agg(
        n_normal.alias("normal_neighbours")
    )


def _find_fraud_neighbours(
    payments: DataFrame, scaler: Scaler, features: Sequence[str]
) -> DataFrame:
    """Return one row per fraud: `parent_id`, its feature vector (`start`) and its five nearest frauds by rank."""
    frauds = materialize(
        payments.filter(col(LABEL_COL) == FRAUD_LABEL).select(
            ID_COL, LABEL_COL, *features
        )
    )
    vectors = frauds.select(ID_COL, columns_to_array(features))
    pairs = NeighbourIndex(frauds, SMOTE_NEIGHBOURS, scaler, features).nearest()
    neighbours = sort_array(collect_list(struct("rank_no", "neighbour_id", "end")))
    return (
        join_lookup(
            pairs,
            vectors.toDF("neighbour_id", "end"),
            ["neighbour_id"],
            row_bytes=_estimate_vector_bytes(features),
        )
        .groupBy(col(ID_COL).alias("parent_id"))
        .agg(neighbours.alias("neighbours"))
        .join(vectors.toDF("parent_id", "start"), "parent_id")
    )


def _append_synthetic(
    payments: DataFrame,
    samples: DataFrame,
    features: Sequence[str],
    max_id: int,
    seed: int,
    *extra_cols: str,
) -> DataFrame:
    """Append one synthetic fraud per row of `samples`, interpolated between its parent and a random neighbour."""
    neighbour_idx = random_int_below(
        SMOTE_NEIGHBOURS, "neighbour", "synthetic_no", seed=seed
    ).cast("int")
    pairs = samples.withColumns(
        {
            "chosen": get("neighbours", neighbour_idx),
            "gap": random_uniform("gap", "synthetic_no", seed=seed),
        }
    )
    interpolated = zip_with(
        "start", "chosen.end", lambda start, end: start + col("gap") * (end - start)
    )
    synthetic_df = pairs.withColumn("between", interpolated).select(
        (col("synthetic_no") + max_id).alias(ID_COL),
        *array_to_columns("between", features),
        lit(FRAUD_LABEL).alias(LABEL_COL),
        lit(True).alias("is_synthetic"),
        "synthetic_no",
        "parent_id",
        "chosen.neighbour_id",
        "gap",
        *extra_cols,
    )
    return payments.withColumn("is_synthetic", lit(False)).unionByName(
        synthetic_df, allowMissingColumns=True
    )
