"""Pruning and single-precision candidate selection must not change k-NN results at any value magnitude."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force_knn
from tillwatch.operators.voronoi import (
    with_radius_bounds,
    fit_centroids,
    find_nearest_in_shard,
)

MAGNITUDES = st.sampled_from([0.0, 1e-9, 1e-4, 1.0, 1e3, 1e8, 1e25])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 2**16),
    clusters=st.lists(
        st.tuples(st.integers(2, 40), MAGNITUDES, MAGNITUDES), min_size=1, max_size=5
    ),
    width=st.sampled_from([1, 2, 30]),
    k=st.integers(1, 5),
    spare_ranks=st.integers(0, 2),
    n_cells=st.integers(1, 12),
)
def test_pruned_search_matches_brute_force(
    seed, clusters, width, k, spare_ranks, n_cells
):
    rng = np.random.default_rng(seed)
    cluster_points = [
        offset * rng.normal(size=width) + spread * rng.integers(-4, 5, (size, width))
        for size, offset, spread in clusters
    ]
    points = rng.permutation(np.vstack(cluster_points))
    centroids = fit_centroids(points, n_cells)
    table = pa.table(
        {"id": range(len(points)), "label": [0] * len(points), "vector": list(points)}
    )
    indexed = with_radius_bounds(table, centroids, k + spare_ranks)

    expected_ids, distances = brute_force_knn(points, k)
    upper_bounds = [radii[k - 1] for radii in indexed["radii"].to_pylist()]
    exact_radii = distances[indexed["id"], -1]
    for radius in (upper_bounds, exact_radii):
        neighbours = find_nearest_in_shard(
            indexed.append_column("radius", pa.array(radius)), indexed, centroids, k
        )
        ranked = neighbours.sort_by(
            [(name, "ascending") for name in ("id", "distance", "neighbour_id")]
        )
        assert ranked["neighbour_id"].to_pylist() == expected_ids.ravel().tolist()
