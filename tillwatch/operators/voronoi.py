"""The geometry behind `neighbours` and `probing`: what one task does with one bounded batch of points.

Space is divided into cells, each holding the points nearest to one centre. No point of another cell can be
closer to a query than the plane halfway between that cell's centre and the query's own. Nor can two points be
closer than their distances to a centre differ, so a cell is cut into shells, of which few points reach the inner ones.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.operators.arrays import to_matrix, group_indices_by_key, iter_row_chunks
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MATCH_SCHEMA = (
    "id bigint, label int, neighbour_id bigint, neighbour_label int, distance double"
)

KMEANS_ITERATIONS = 6
SAMPLE_ROWS_PER_CELL = 24

# In a tree of centres, child c of node n is node n * NODE_BASE + c.
NODE_BASE = 2**16

# The most points of one cell that are compared with each other, or with a batch of queries, in one go.
GROUP_ROWS = 2048
SHELL_ROWS = 384

# The most shortlisted pairs that a task gathers before it ranks them.
MAX_PAIRS = 2**20

# Matrix products give a squared distance to within these shares of the squared norms involved, in double and
# in single precision. They only bound and shortlist; ranked distances are computed from the differences.
FLOAT64_TOLERANCE = 1e-12
FLOAT32_TOLERANCE = 5e-5

# The positions of some points on two sides, of which all pairs are to be compared.
CandidateGroup = tuple[np.ndarray, np.ndarray]


class _PointSet(NamedTuple):
    """Queries or candidates, with their cells. A candidate's radius is 0."""

    points: np.ndarray
    cells: np.ndarray
    radii: np.ndarray

    @property
    def density(self) -> float:
        return len(self.cells) / max(np.count_nonzero(np.bincount(self.cells)), 1)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return (points * points).sum(axis=1)


def iter_partial_sq_distances(
    points: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Chunk by chunk, the squared distance from each point to all others, less the point's squared norm."""
    weights = np.vstack([-2 * others.T, squared_norms(others)])
    padded = np.column_stack([points, np.ones(len(points), points.dtype)])
    return (
        (chunk, padded[chunk] @ weights)
        for chunk in iter_row_chunks(len(points), len(others))
    )


def assign_cells(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre for each point."""
    cells = np.empty(len(points), np.int32)
    for chunk, distances in iter_partial_sq_distances(points, centres):
        cells[chunk] = distances.argmin(axis=1)
    return cells


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` distinct k-means centres of a sample that is in random order."""
    centres = np.unique(sample[:count], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        cells = assign_cells(sample, centres)
        sizes = np.bincount(cells, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(cells, axis, len(centres)) for axis in sample.T]
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def with_radius_bounds(shard: pa.Table, centres: np.ndarray, k: int) -> pa.Table:
    """Add each point's `cell`, and the `radii` within which that cell surely holds 1 to k other points.

    They are infinite if the cell has too few.
    """
    shard = shard.append_column(
        "cell",
        pa.array(assign_cells(to_matrix(shard["vector"], centres.shape[1]), centres)),
    )
    shard = shard.sort_by([("cell", "ascending"), ("id", "ascending")])
    points = to_matrix(shard["vector"], centres.shape[1])
    radii = np.full((len(points), k), np.inf)
    for _, members in group_indices_by_key(shard["cell"].to_numpy(), GROUP_ROWS):
        if len(members) > k:
            radii[members] = _compute_radius_bounds(points[members], points[members], k)
    by_rank = pa.ListArray.from_arrays(
        np.arange(0, radii.size + 1, k, dtype=np.int32), radii.ravel()
    )
    return shard.append_column("radii", by_rank)


def mark_duplicates(shard: pa.Table, k: int, whole_cells: bool) -> pa.Table:
    """Add `surplus`, which is true for all but the k + 1 lowest ids of the points with one vector and label.

    Those k + 1 are `crowded` unless the shard holds `whole_cells`, since other shards may have still lower ids.
    """
    # Adding zero gives -0.0 the bytes of 0.0.
    contents = (
        np.column_stack([_extract_vectors(shard), shard["label"].to_numpy()]) + 0.0
    )
    _, group, sizes = np.unique(
        contents.view(f"V{contents[0].nbytes}")[:, 0],
        return_inverse=True,
        return_counts=True,
    )
    place = np.argsort(np.lexsort((shard["id"].to_numpy(), group)))
    surplus = place - (np.cumsum(sizes) - sizes)[group] > k
    crowded = (sizes[group] > k) & ~surplus & (not whole_cells)
    return shard.append_column("surplus", pa.array(surplus)).append_column(
        "crowded", pa.array(crowded)
    )


def find_nearest_in_shard(
    queries: pa.Table, shard: pa.Table, centres: np.ndarray, k: int
) -> pa.Table:
    """Each query's k nearest other points of the shard within its radius."""
    asking, serving = (
        _PointSet(
            to_matrix(side["vector"], centres.shape[1]), side["cell"].to_numpy(), radii
        )
        for side, radii in (
            (queries, queries["radius"].to_numpy()),
            (shard, np.zeros(len(shard))),
        )
    )
    # A rare class has only a few points in each cell, too few to be worth shells of their own.
    if asking.density > 2 * serving.density:
        meetings = _iter_shell_candidates(asking, serving, centres)
    else:
        meetings = (
            meeting[::-1]
            for meeting in _iter_shell_candidates(serving, asking, centres)
        )
    return _select_nearest_candidates(queries, shard, asking.radii, meetings, k)


def update_nearest_from_shard(
    queries: pa.Table,
    found: pa.Table | None,
    shard: pa.Table,
    centres: np.ndarray,
    k: int,
) -> pa.Table:
    """Each query's k nearest of a shard and of those `found` in earlier ones, which also narrow its radius."""
    if found is None:
        return find_nearest_in_shard(queries, shard, centres, k)
    last = found.filter(_ranks(found) == k - 1)
    limits = last["distance"].take(pc.index_in(queries["id"], last["id"]))
    narrowed = queries.drop_columns("radius").append_column(
        "radius", pc.min_element_wise(queries["radius"], limits)
    )
    both = pa.concat_tables([found, find_nearest_in_shard(narrowed, shard, centres, k)])
    both = both.sort_by(
        [(name, "ascending") for name in ("id", "distance", "neighbour_id")]
    )
    return both.filter(_ranks(both) < k)


def with_radius(points: pa.Table, k: int) -> pa.Table:
    """Add the k-th of each point's `radii` as its `radius`."""
    return points.append_column("radius", pc.list_element(points["radii"], k - 1))


def fit_child_centroids(sample: pa.Table, rows_per_child: int) -> pa.Table:
    """One row per child of a node of the tree: a `centre` for every so many rows of the node's sample."""
    centres = fit_centroids(_shuffle_vectors(sample), -(-len(sample) // rows_per_child))
    numbers = np.arange(len(centres), dtype=np.int32)
    return pa.table(
        {
            "node": pa.repeat(sample["node"][0], len(centres)),
            "child_no": numbers,
            "centre": list(centres),
        }
    )


def spill_to_children(visits: pa.Table, children: pa.Table, min_quota: int) -> pa.Table:
    """Pass the visits of one node on to its nearest children. A node without centres has a single child."""
    quotas = visits["quota"].to_numpy()
    nearest = np.zeros((len(visits), 1), int)
    if len(children) and len(visits):
        centres = _extract_vectors(children.sort_by("child_no"), "centre")
        nearest = _find_nearest_centroids(
            _extract_vectors(visits), centres, quotas.max() // min_quota
        )
    shares = quotas[:, None] // np.arange(1, nearest.shape[1] + 1, dtype=np.int32)
    row, rank = np.nonzero(shares >= min_quota)
    passed_on = {
        "node": visits["node"].to_numpy()[row] * NODE_BASE + nearest[row, rank],
        "home": visits["home"].to_numpy()[row] & (rank == 0),
        "quota": shares[row, rank],
    }
    return pa.table(
        {name: visits[name].take(row) for name in ("id", "label", "vector")} | passed_on
    )


def probe_cells(
    queries: pa.Table, region: pa.Table, cell_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a region into cells: each member's cell, each query's nearest one, and which lie within its `quota`."""
    n_cells = -(-len(region) // cell_rows)
    quotas = queries["quota"].to_numpy()
    centres = fit_centroids(
        _shuffle_vectors(region)[: n_cells * SAMPLE_ROWS_PER_CELL], n_cells
    )
    nearest = _find_nearest_centroids(_extract_vectors(queries), centres, quotas.max())
    probed = np.zeros((len(queries), len(centres)), bool)
    np.put_along_axis(
        probed, nearest, np.arange(nearest.shape[1]) < quotas[:, None], axis=1
    )
    return assign_cells(_extract_vectors(region), centres), nearest[:, 0], probed


def find_nearest_in_cells(
    queries: pa.Table, region: pa.Table, k: int, cell_rows: int
) -> pa.Table:
    """Each query's k nearest other points among as many of the region's cells as its `quota` says."""
    if not (len(queries) and len(region)):
        return _select_nearest_candidates(queries, region, np.empty(0), [], k)
    queries = queries.combine_chunks()
    region = region.combine_chunks()
    points = _extract_vectors(queries)
    others = _extract_vectors(region)
    cell_of, nearest, probed = probe_cells(queries, region, cell_rows)

    # The nearest cell gives each query a radius, which keeps the shortlists from all other cells short.
    radii = np.full(len(points), np.inf)
    for cell, asking in group_indices_by_key(nearest, GROUP_ROWS):
        if len(members := others[cell_of == cell]) > k:
            radii[asking] = _compute_radius_bounds(points[asking], members, k)[:, -1]
    meetings = (
        (np.flatnonzero(probed[:, cell]), members)
        for cell, members in group_indices_by_key(cell_of, GROUP_ROWS)
    )
    return _select_nearest_candidates(queries, region, radii, meetings, k)


def find_reverse_neighbour_candidates(
    visitors: pa.Table, region: pa.Table, k: int
) -> pa.Table:
    """The `id` of members of a region, among them all that have a visitor among their k nearest."""
    if not (len(visitors) and len(region)):
        return region.select(["id"])[:0]
    n_cells = -(-2 * len(region) // GROUP_ROWS)
    centres = fit_centroids(_shuffle_vectors(region)[:GROUP_ROWS], n_cells)
    members = with_radius(with_radius_bounds(region, centres, k), k)
    placed = visitors.append_column(
        "cell", pa.array(assign_cells(_extract_vectors(visitors), centres))
    )
    return find_nearest_in_shard(members, placed, centres, 1).select(["id"])


def _ranks(matches: pa.Table) -> np.ndarray:
    """The place of each match, from 0, in its run of matches for the same query."""
    ids = matches["id"].to_numpy()
    places = np.arange(len(matches))
    return places - np.maximum.accumulate(places * (ids != np.roll(ids, 1)))


def _extract_vectors(rows: pa.Table, column: str = "vector") -> np.ndarray:
    return to_matrix(rows[column], len(rows[column][0]) if len(rows) else 0)


def _shuffle_vectors(rows: pa.Table) -> np.ndarray:
    """The vectors in a random order that follows from their ids alone."""
    return _extract_vectors(rows)[np.argsort(pd.util.hash_array(rows["id"].to_numpy()))]


def _find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """For each point the numbers of up to `count` centres, nearest first."""
    return np.vstack(
        [
            np.argsort(distances)[:, :count].copy()
            for _, distances in iter_partial_sq_distances(points, centres)
        ]
    )


def _compute_radius_bounds(
    points: np.ndarray, others: np.ndarray, k: int
) -> np.ndarray:
    """For each point the radii that surely hold 2 to k + 1 of the others."""
    points, others, unit = _normalize_to_float32(points, others)
    least = [
        np.sort(np.partition(distances, k)[:, : k + 1])
        for _, distances in iter_partial_sq_distances(points, others)
    ]
    ranked = np.vstack(least)[:, 1:]
    norms = squared_norms(points)[:, None]
    return unit * np.sqrt(_add_float32_tolerance(ranked, norms) + norms, dtype=float)


def _iter_shell_candidates(
    grouped: _PointSet, loose: _PointSet, centres: np.ndarray
) -> Iterator[CandidateGroup]:
    """Each shell of the `grouped` points, with the `loose` points that neither bound rules out for it."""
    norms = np.einsum("ij,ij->i", loose.points, loose.points) * (1 - FLOAT64_TOLERANCE)
    to_home = np.empty(len(norms))
    for chunk in iter_row_chunks(*loose.points.shape):
        offsets = loose.points[chunk] - centres[loose.cells[chunk]]
        to_home[chunk] = (
            np.einsum("ij,ij->i", offsets, offsets) * (1 + FLOAT64_TOLERANCE)
            + FLOAT64_TOLERANCE
        )

    cells = list(group_indices_by_key(grouped.cells, len(grouped.cells)))
    centre_norms = squared_norms(centres)
    for chunk in iter_row_chunks(len(cells), len(norms)):
        products = -2 * centres[[cell for cell, _ in cells[chunk]]] @ loose.points.T
        for (cell, members), squares in zip(cells[chunk], products, strict=True):
            squares += norms + centre_norms[cell] * (1 - FLOAT64_TOLERANCE)
            both = centre_norms + centre_norms[cell]
            apart = np.sqrt(
                np.maximum(both - 2 * (centres @ centres[cell]), 0)
                + FLOAT64_TOLERANCE * (both + 1)
            )
            short_of_plane = (squares - to_home) * (0.5 / apart).take(
                loose.cells
            ) - loose.radii
            near = np.flatnonzero(short_of_plane <= grouped.radii[members].max())
            short_of_centre = np.sqrt(np.maximum(squares[near], 0)) - loose.radii[near]

            extents = (
                np.sqrt(squared_norms(grouped.points[members] - centres[cell]))
                + grouped.radii[members]
            )
            for shell in _split_into_shells(extents):
                reaching = near[
                    short_of_centre <= extents[shell].max() * (1 + FLOAT64_TOLERANCE)
                ]
                if len(
                    reaching := reaching[
                        short_of_plane[reaching] <= grouped.radii[members[shell]].max()
                    ]
                ):
                    yield members[shell], reaching


def _split_into_shells(extents: np.ndarray) -> list[np.ndarray]:
    """Positions from the outside in. The first shell is thin, so that a few strays do not widen a full one."""
    return np.split(
        np.argsort(-extents),
        range(SHELL_ROWS // 6, len(extents) - SHELL_ROWS // 3, SHELL_ROWS),
    )


def _select_nearest_candidates(
    queries: pa.Table,
    shard: pa.Table,
    radii: np.ndarray,
    meetings: Iterable[CandidateGroup],
    k: int,
) -> pa.Table:
    """Each query's k nearest among the points that it meets within its radius, by exact distance."""
    points = _extract_vectors(queries)
    others = _extract_vectors(shard)
    ids = queries["id"].to_numpy()
    other_ids = shard["id"].to_numpy()

    def best_of(shortlists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        query, other = pairs = np.hstack(shortlists)
        distances = np.empty(len(query))
        for chunk in iter_row_chunks(len(query), points.shape[1]):
            distances[chunk] = np.sqrt(
                squared_norms(points[query[chunk]] - others[other[chunk]])
            )
        order = np.lexsort((other_ids[other], distances, query))
        order = order[ids[query[order]] != other_ids[other[order]]]
        best = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return pairs[:, best], distances[best]

    gathered, n_unranked = [np.empty((2, 0), int)], 0
    for asking, members in meetings:
        for some in np.split(asking, range(GROUP_ROWS, len(asking), GROUP_ROWS)):
            for query, other in _iter_candidate_pairs(
                points[some], radii[some], others[members], k
            ):
                gathered.append(np.vstack([some[query], members[other]]))
                n_unranked += len(query)
                if n_unranked > MAX_PAIRS:
                    gathered, n_unranked = [best_of(gathered)[0]], 0
    (query, other), distances = best_of(gathered)
    return pa.table(
        {
            "id": ids[query],
            "label": queries["label"].take(query),
            "neighbour_id": other_ids[other],
            "neighbour_label": shard["label"].take(other),
            "distance": distances,
        }
    )


def _iter_candidate_pairs(
    points: np.ndarray, radii: np.ndarray, others: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions that include, for each point, its k + 1 nearest others within its radius."""
    points, others, unit = _normalize_to_float32(points, others)
    norms = squared_norms(points)
    ceilings = (radii / unit) ** 2 - norms
    for chunk, distances in iter_partial_sq_distances(points, others):
        hopeful = np.flatnonzero(
            distances.min(axis=1)
            <= _add_float32_tolerance(ceilings[chunk], norms[chunk])
        )
        distances = distances[hopeful]
        ceiling = ceilings[chunk][hopeful]
        if len(hopeful):
            if len(others) > k:
                ceiling = np.minimum(ceiling, np.partition(distances, k)[:, k])
            row, other = np.nonzero(
                distances
                <= _add_float32_tolerance(ceiling, norms[chunk][hopeful])[:, None]
            )
            yield chunk.start + hopeful[row], other


def _normalize_to_float32(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Both sets in single precision, around the middle of `others` and in a unit that rules out overflow."""
    middle = others.mean(axis=0)
    points, others = points - middle, others - middle
    unit = float(
        max(np.abs(points).max(initial=0), np.abs(others).max(), FLOAT64_TOLERANCE)
    )
    return (points / unit).astype(np.float32), (others / unit).astype(np.float32), unit


def _add_float32_tolerance(ceiling: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """A ceiling on `closeness`, raised by as much as single precision can be off."""
    raised = ceiling + FLOAT32_TOLERANCE * (np.abs(ceiling) + norms + 1e-30)
    return np.minimum(raised, np.finfo(np.float32).max).astype(np.float32)
