"""Tests for threshold-scaled sketches, compared against full shingle sets."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tillwatch.llm import sketches
from tillwatch.llm.sketches import sketch
from tillwatch.runtime import records_to_df


def reference_sketch(text, scale):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }
    return tuple(
        sorted(
            h
            for h in (xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
            if h < 2**64 // scale
        )
    )


def make_sketch_pair(spark, left, right):
    pair_df = records_to_df(
        spark, [{"left": left, "right": right}], "left string, right string"
    )
    return pair_df.select(sketch("left").alias("left"), sketch("right").alias("right"))


def test_sketch_keeps_exactly_the_hashes_below_threshold(spark):
    rows = (
        make_edge_case_documents(spark)
        .select(
            "doc_id", sketch("text"), sketches.downsample_sketch(sketch("text", 2), 50)
        )
        .collect()
    )
    expected = [
        (doc_id, reference_sketch(text, 8), reference_sketch(text, 50))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (doc_id, tuple(default), tuple(downsampled))
        for doc_id, default, downsampled in rows
    ) == Counter(expected)


@pytest.mark.parametrize("borrowed", [0, 500, 1000])
def test_estimates_containment_for_texts_of_very_different_lengths(spark, borrowed):
    passage = " ".join(
        [*LONG_TEXT.split()[30_000 : 30_000 + borrowed], prose(1000 - borrowed, 3)]
    )
    left, right = col("left"), col("right")
    estimates = sketches.containment(left, right), sketches.estimate_jaccard(
        left, right
    )
    containment, jaccard = (
        make_sketch_pair(spark, passage, LONG_TEXT).select(*estimates).first()
    )
    assert (
        containment
        == pytest.approx(borrowed / 1000, abs=0.12 if borrowed == 500 else 0)
        and jaccard < 0.03
    )


def test_empty_sketches_have_null_containment_and_jaccard_of_one(spark):
    left, right = col("left"), col("right")
    columns = (
        sketches.containment(left, right),
        sketches.estimate_jaccard(left, right),
        sketches.sketch_to_hex(left),
    )
    assert tuple(make_sketch_pair(spark, None, " ").select(*columns).first()) == (
        None,
        1,
        "",
    )


def test_merged_sketches_of_overlapping_halves_match_full_text_sketch(spark):
    words = prose(2000, 0).split()
    halves_df = make_sketch_pair(spark, " ".join(words[:1004]), " ".join(words[1000:]))
    [merged] = halves_df.select(
        sketches.sketch_to_hex(sketches.merge(col("left"), col("right")))
    ).first()
    assert merged == "".join(
        f"{value:016x}" for value in reference_sketch(" ".join(words), 8)
    )


def test_estimates_document_containment_in_merged_corpus_sketch(spark):
    def make_sketched_df(rows):
        return make_documents_df(spark, rows).withColumn("sketch", sketch("text"))

    corpus_df = sketches.merge_sketches_by_group(
        make_sketched_df([(1, prose(500, 1)), (2, prose(500, 1)), (3, prose(500, 3))])
    )
    query_df = make_sketched_df(
        [(1, prose(500, 3)), (1, prose(500, 3)), (2, prose(500, 4)), (3, None)]
    )
    assert {
        row.doc_id: row.containment
        for row in sketches.estimate_containment(query_df, corpus_df).collect()
    } == {
        1: 1,
        2: 0,
        3: None,
    }
    assert (
        sketches.estimate_containment(
            make_sketched_df([]), sketches.merge_sketches_by_group(make_sketched_df([]))
        ).collect()
        == []
    )
