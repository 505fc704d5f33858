"""Find all 64-bit fingerprints within a small Hamming distance of each other, using pivot-based filtering.

A fingerprint's row in the pivot table holds its Hamming distance to each of 65 reference fingerprints. By the
triangle inequality, the largest coordinate difference between two rows is a lower bound on their Hamming
distance. Pairs are pruned on that bound, and the exact distance is only computed for the remaining candidates.

The table also drives partitioning. Consecutive pivots differ in a single bit, so a row increases or decreases by
one at each of its 64 steps, and fingerprints within r bits disagree on at most r steps. If the steps are split
into r + 1 bands, such fingerprints match on at least one whole band. Rows that match on a band form a cell, and
oversized cells are split again on the remaining steps. No pair is missed, and no final cell exceeds `CELL_ROWS`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    shiftleft,
    size,
    transform,
    zip_with,
)

from tillwatch.functions.draws import SEED
from tillwatch.llm.components import find_components_in_memory
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, register_pickle_by_value, records_to_df

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
CELL_ROWS = 512
ROWS_PER_SWEEP = 2**15


def _generate_pivots() -> np.ndarray:
    """Generate pivots by starting from a random fingerprint and flipping its bits one at a time in random order."""
    rng = np.random.default_rng(SEED)
    bit_flips = np.uint64(1) << rng.permutation(FINGERPRINT_BITS).astype(np.uint64)
    return np.bitwise_xor.accumulate(
        np.concatenate([rng.integers(0, 2**64, 1, np.uint64), bit_flips])
    ).view(np.int64)


PIVOTS = _generate_pivots()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (`left`, `right`) between distinct `fingerprint` values, with the same connectivity as all close pairs.

    Two fingerprints are close if they differ in at most `max_distance` bits. The pairs found in a task are reduced
    to a spanning forest, so the edge count of a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < cell_rows.bit_length():
        raise ValueError(
            f"cells of {cell_rows} rows allow distances from 0 to {cell_rows.bit_length() - 1}"
        )
    pivot_table = fingerprints.select(
        "fingerprint", pivot_distances(col("fingerprint")).alias("distances")
    )
    empty_mask = lit(0).cast("bigint").alias("agreed")
    rows_to_split = materialize(
        pivot_table.select(
            "fingerprint",
            _distance_increase_mask(col("distances")).alias("rises"),
            empty_mask,
        )
    )

    cell_dfs, masks = [], [0]
    while masks:
        members = _split_cells(rows_to_split, masks, max_distance + 1)
        cell_sizes = members.groupBy("agreed", "cell").agg(count("*").alias("crowd"))
        oversized_cells = materialize(cell_sizes.filter(col("crowd") > cell_rows))
        # This collect is bounded: there are at most (max_distance + 1) ** depth distinct masks, regardless of the data.
        masks = [
            row.agreed for row in oversized_cells.select("agreed").distinct().collect()
        ]
        if masks:
            members = join_lookup(
                members, oversized_cells, ["agreed", "cell"], "left", row_bytes=64
            )
            rows_to_split = materialize(
                members.filter(col("crowd").isNotNull()).select(rows_to_split.columns)
            )
            members = members.filter(col("crowd").isNull())
        grouped = members.groupBy("agreed", "cell").agg(
            collect_list("fingerprint").alias("members")
        )
        cell_dfs.append(grouped.filter(size("members") > 1).select("members"))

    find_edges = partial(_find_edges_in_cells, max_distance=max_distance)
    return reduce(DataFrame.unionByName, cell_dfs).mapInArrow(
        find_edges, "left bigint, right bigint"
    )


def pivot_distances(fingerprint: Column) -> Column:
    """Return an array of the fingerprint's Hamming distances to each pivot."""
    return transform(
        lit(PIVOTS), lambda pivot: bit_count(fingerprint.bitwiseXOR(pivot))
    )


def compute_pivot_table(fingerprints: np.ndarray) -> np.ndarray:
    """Compute `pivot_distances` with NumPy inside a task, which is cheaper than transferring the distances to it."""
    return _hamming_distance(fingerprints[:, None], PIVOTS)


def find_close_pairs(
    fingerprints: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the close pairs within each of the consecutive cells of the given sizes, as arrays of shape (2, n).

    The scan is vectorized across cells: each row is compared with the next row in its cell, then the one after that.
    """
    pivot_table = compute_pivot_table(fingerprints)
    cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
    rows = np.arange(len(fingerprints))
    for offset in range(1, cell_sizes.max()):
        rows = rows[rows + offset < cell_end[rows]]
        candidates = rows[
            np.abs(pivot_table[rows] - pivot_table[rows + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        yield pairs[:, _hamming_distance(*pairs) <= max_distance]


def _find_edges_in_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        _, chunk_starts = np.unique(
            np.cumsum(cell_sizes) // ROWS_PER_SWEEP, return_index=True
        )
        for start, stop in pairwise([*chunk_starts, len(cell_sizes)]):
            fingerprints = batch["members"][start:stop].flatten().to_numpy()
            edges = np.hstack(
                list(
                    find_close_pairs(fingerprints, cell_sizes[start:stop], max_distance)
                )
            )
            nodes, roots = find_components_in_memory(*edges)
            yield pa.record_batch(
                [nodes[nodes != roots], roots[nodes != roots]], names=["left", "right"]
            )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def _distance_increase_mask(distances: Column) -> Column:
    """Return a bitmask with one bit per step between consecutive pivots, set where the distance increases."""
    increases = zip_with(
        F.slice(distances, 1, FINGERPRINT_BITS),
        F.slice(distances, 2, FINGERPRINT_BITS),
        lambda prev, curr: curr > prev,
    )
    empty_mask = lit(0).cast("bigint")
    return aggregate(
        increases,
        empty_mask,
        lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit.cast("bigint")),
    )


def _split_cells(df: DataFrame, masks: list[int], n_bands: int) -> DataFrame:
    """Replicate each row per band of the bits outside its `agreed` mask, adding the band to the mask and deriving `cell`."""
    refinements = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        band_masks = np.array(
            [sum(free_bits[band::n_bands]) for band in range(n_bands)], np.uint64
        ).view(np.int64)
        refinements += [
            {"agreed": mask, "refined": mask | int(band_mask)}
            for band_mask in band_masks
        ]
    replicated = df.join(
        broadcast(
            records_to_df(df.sparkSession, refinements, "agreed long, refined long")
        ),
        "agreed",
    )
    cell = col("rises").bitwiseAND(col("refined"))
    return replicated.select(
        "fingerprint", "rises", col("refined").alias("agreed"), cell.alias("cell")
    )
