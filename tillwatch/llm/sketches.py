"""Scaled (FracMinHash) sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-size sketch, a scaled sketch grows with its text, and the same shingles are sampled from all texts.
The fraction of a paragraph's sketch found in a book's sketch therefore estimates how much of the paragraph the
book contains, and sketches can be merged by set union. A sketch is a sorted array of distinct bigints.

A short text may have an empty sketch; `size(sketch)` gives the sample size behind an estimate.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from tillwatch.llm.batches import to_utf8_bytes
from tillwatch.llm.shingles import shingle_hashes
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
SCALE = 8


def sketch(text: str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sketch a text column, sampling one in `scale` distinct shingles. Null or blank text gives an empty sketch."""
    threshold = _hash_threshold(scale)

    @arrow_udf("array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sampled = (
            hashes[hashes < threshold].view(np.int64)
            for hashes in shingle_hashes(texts, shingle_words)
        )
        return pa.array(
            [_sorted_unique(hashes) for hashes in sampled], pa.list_(pa.int64())
        )

    return sketch_udf(to_utf8_bytes(text))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to the one the same text would have at a larger `scale`."""
    return F.filter(hashes, lambda value: value <= _hash_threshold(scale) - 1)


def merge(left: Column, right: Column) -> Column:
    """Return the union of two sketches, which covers the shingles of both texts."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that are also in `reference`; null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. It is 1 if and only if the sketches are equal, including when both are empty."""
    union_size = size(array_union(left, right))
    return coalesce(
        try_divide(size(left) + size(right) - union_size, union_size), lit(1.0)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str] = (), column: str = "sketch"
) -> DataFrame:
    """Merge the sketches of each group, or of the whole table, into one row per `hash`, as the size is unbounded."""
    return df.select(*keys, explode(column).alias("hash")).distinct()


def estimate_containment(
    df: DataFrame, corpus: DataFrame, key: str = "doc_id", column: str = "sketch"
) -> DataFrame:
    """Return `n_hashes` per `doc_id` and their `containment` in a corpus sketch from `merge_sketches_by_group`.

    Rows that share an id are treated as one document. The containment is null for an empty sketch.
    """
    doc_hashes = df.select(
        col(key).alias("doc_id"), explode_outer(column).alias("hash")
    ).distinct()
    corpus_hashes = corpus.select("hash").distinct().withColumn("known", lit(True))
    return (
        join_lookup(doc_hashes, corpus_hashes, ["hash"], "left", row_bytes=32)
        .groupBy("doc_id")
        .agg(
            count("hash").alias("n_hashes"),
            try_divide(count("known"), count("hash")).alias("containment"),
        )
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Several times faster than `np.unique` on the few hashes of a typical text."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _hash_threshold(scale: int) -> int:
    if scale < 2:
        raise ValueError("the scale of a sketch must be at least 2")
    return 2**64 // scale
