"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

The similarity search runs on fingerprints only, never on text. Fingerprints are deduplicated first, so any number
of exact copies is a single row in the search. The groups are then joined back, with hot keys handled separately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64

from tillwatch.llm.batches import temp_column_name, to_utf8_bytes, with_computed_columns
from tillwatch.llm.components import connected_components
from tillwatch.llm.pivots import FINGERPRINT_BITS, find_spanning_edges
from tillwatch.llm.shingles import shingle_hashes
from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_BATCH_SIZE = 2**15


def simhash(hashes: np.ndarray) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingle hashes, or 0 if there are none."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, a bigint `fingerprint` and `component_id`.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and blank texts have fingerprint 0 and are
    matched like any other. A document with a null id can connect others but never supplies the component id.
    """

    def compute_simhashes(texts: pa.Array) -> list[list[int]]:
        return [[simhash(hashes) for hashes in shingle_hashes(texts, shingle_words)]]

    texts = documents.select(
        col(key).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    hashed_df = materialize(
        with_computed_columns(
            texts, col("text"), "fingerprint bigint", compute_simhashes
        ).drop("text")
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )

    roots = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots_df = join_lookup(
        distinct_df, roots, ["fingerprint"], "left", row_bytes=48
    )
    # Most documents have no duplicates and can be left out of the lookup table.
    duplicates_df = with_roots_df.filter(col("root").isNotNull() | (col("copies") > 1))
    duplicates_df = duplicates_df.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = duplicates_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(duplicates_df, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(hashed_df, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Rows that share an id are distinguished by a hash of their text. Exact duplicates are reduced to one row.
    """
    row_key_col = temp_column_name("row")
    canonical_col = temp_column_name("verdict")
    row_key = struct(
        isnull(key).alias("nameless"),
        col(key).alias("id"),
        xxhash64(text).alias("content"),
    )
    keyed_df = documents.withColumn(row_key_col, row_key)

    groups = find_near_duplicate_groups(
        keyed_df, max_distance, shingle_words, row_key_col, text
    )
    grouped = groups.groupBy(
        col("doc_id").alias(row_key_col),
        (col("doc_id") == col("component_id")).alias(canonical_col),
    )
    # True: a canonical row with exact duplicates (keep one). False: a non-canonical row (drop). Others are omitted.
    flags_df = materialize(
        grouped.count().filter(~col(canonical_col) | (col("count") > 1)).drop("count")
    )

    flagged_df = join_lookup(keyed_df, flags_df, [row_key_col], "left")
    deduped_df = flagged_df.filter(col(canonical_col).isNull())
    if not flags_df.filter(canonical_col).isEmpty():
        deduped_df = deduped_df.union(
            flagged_df.filter(canonical_col).dropDuplicates([row_key_col])
        )
    return deduped_df.drop(row_key_col, canonical_col)
