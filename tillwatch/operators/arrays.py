"""Small array routines for the Arrow batches inside a task."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Numbers per intermediate matrix: small enough to stay in a core's cache.
CHUNK_ELEMENTS = 2**17


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An array<double> column as a matrix with one row per vector. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def group_indices_by_key(
    keys: np.ndarray, limit: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with its positions. A key with more than `limit` of them comes in equal, consecutive parts."""
    order = np.argsort(keys, kind="stable")
    for key, start, count in zip(
        *np.unique(keys[order], return_index=True, return_counts=True), strict=True
    ):
        for part in np.array_split(
            order[start : start + count], math.ceil(count / limit)
        ):
            yield int(key), part


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Slices of rows, sized so that a rows-by-columns intermediate stays small."""
    step = max(CHUNK_ELEMENTS // max(n_columns, 1), 16)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def accumulate_runs(
    batches: Iterator[pa.RecordBatch], key: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace the named columns by their running sums, which start anew wherever the struct `key` changes."""
    last_key, carried = None, dict.fromkeys(names, 0)
    for batch in filter(len, batches):
        starts = np.zeros(len(batch), bool)
        starts[0] = batch[key][0].as_py() != last_key
        for field in batch[key].flatten():
            starts[1:] |= (
                np.diff(
                    field.dictionary_encode(null_encoding="encode").indices.to_numpy()
                )
                != 0
            )
        for name in names:
            values = batch[name].to_numpy()
            sums = np.cumsum(values)
            sums -= np.concatenate([[-carried[name]], (sums - values)[starts]])[
                np.cumsum(starts)
            ]
            batch = batch.set_column(
                batch.schema.get_field_index(name),
                batch.schema.field(name),
                pa.array(sums),
            )
            carried[name] = sums[-1]
        last_key = batch[key][-1].as_py()
        yield batch
