"""Tests for SimHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.pivots import (
    pivot_distances,
    compute_pivot_table,
    find_spanning_edges,
)
from tillwatch.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillwatch.runtime import records_to_df

BASE_TEXT = prose(3000, 0)
NEAR_DUPLICATE_ROWS = [
    (30, BASE_TEXT),
    (31, BASE_TEXT.upper()),
    (32, BASE_TEXT + " the end"),
    (None, BASE_TEXT),
    (33, BASE_TEXT[:-9] + "changed"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATE_ROWS,
    *((doc_id, prose(60, doc_id)) for doc_id in range(100, 160)),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster around one of them, and a long chain of two-bit flips."""
    rng = np.random.default_rng(1)
    random_values = rng.integers(0, 2**64, 300, np.uint64)
    bit_masks = np.uint64(1) << rng.integers(0, 64, (500, 4)).astype(np.uint64)
    cluster = random_values[0] ^ np.bitwise_xor.reduce(
        bit_masks * (rng.random(bit_masks.shape) < 0.8), axis=1
    )
    chain = random_values[1] ^ np.bitwise_xor.accumulate(
        bit_masks[:80, 0] ^ bit_masks[:80, 1]
    )
    return np.unique(np.concatenate([random_values, cluster, chain])).view(np.int64)


def pairwise_hamming_distances(fingerprints):
    return np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))


def test_pivot_table_gives_lower_bounds_and_prunes_most_distant_pairs(spark):
    fingerprints = make_clustered_fingerprints()[::3]
    pivot_table = compute_pivot_table(fingerprints)
    distances = pairwise_hamming_distances(fingerprints)
    lower_bounds = np.abs(pivot_table[:, None] - pivot_table).max(axis=2)
    assert (lower_bounds <= distances).all() and (
        lower_bounds[distances > 20] > 2
    ).mean() > 0.99
    assert (
        spark.range(1).select(pivot_distances(lit(int(fingerprints[-1])))).first()[0]
        == pivot_table[-1].tolist()
    )


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(2, 512), (2, 24), (3, 100)])
def test_splitting_oversized_cells_preserves_connectivity(
    spark, max_distance, cell_rows
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = records_to_df(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint long"
    )
    actual = reference_connected_components(
        fingerprints.tolist(),
        find_spanning_edges(fingerprints_df, max_distance, cell_rows).collect(),
    )
    all_edges = fingerprints[
        np.argwhere(pairwise_hamming_distances(fingerprints) <= max_distance)
    ]
    assert actual == reference_connected_components(
        fingerprints.tolist(), all_edges.tolist()
    )


def test_connected_components_of_path_star_and_random_graphs_across_edge_groups(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(400).tolist()
    edges = [*zip(path, path[1:]), *((1300, leaf) for leaf in range(1000, 1400))]
    edges += rng.integers(2000, 2500, (250, 2)).tolist()
    edges_df = records_to_df(
        spark,
        ({"left": left, "right": right} for left, right in edges),
        "left long, right long",
    )
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, group_edges=200).collect()
    assert sorted(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    fingerprints = {fp for _, fp in doc_fingerprints}
    edges = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if (left ^ right).bit_count() <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    assert sum(row.component_id == 30 for row in actual) == len(NEAR_DUPLICATE_ROWS)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS))
    )
    expected_rows = {
        row
        for row in ROWS
        if row[0] not in (2, 3) and row not in NEAR_DUPLICATE_ROWS[1:]
    }
    expected_df = with_conflicting_columns(make_documents_df(spark, expected_rows))
    assert deduplicated_df.columns == expected_df.columns and Counter(
        deduplicated_df.collect()
    ) == Counter(expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
