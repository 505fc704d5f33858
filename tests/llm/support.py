"""Test helpers that generate synthetic prose, low-quality text and edge-case rows."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.runtime import records_to_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at the ing ly".split(),
    "de": "ung sch ein ver ge keit lich ü ö tz pf ach".split(),
    "fr": "eau é è ou aux que elle oi ç ment ier eux".split(),
    "ru": "ов ст на ко ра ни по ть ый ж".split(),
}

# Whitespace variants, tokenizer delimiters, and letters affected by case conversion or Unicode normalization.
EDGE_CASE_CHARACTERS = " \n\t\xa0\u3000\x1c'.,!aEst1é\u0301Σİ漢😀"

# Names the operators use for output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "score strength lang_pred ids fingerprint blob spans shard length document features draw count root a.b".split()


def prose(n_words: int, seed: int, language: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def junk(n_words: int, seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by `seed`."""
    words = prose(n_words, seed).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join([words[0]] * n_words),
    ][seed % 3]


LONG_TEXT = prose(60_000, -1)

# Covers null, empty and very long texts, unusual characters, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "12 345 -- !"),
    (5, LONG_TEXT),
    (6, "Naïve 漢字 😀 it's so  \n\n  odd,\r\n\x00\x1c<|endoftext|> é ΟΔΟΣ.  "),
    (7, prose(40, 7)),
    (7, prose(40, 7)),
    (8, prose(40, 8)),
    (8, prose(40, 9)),
    (None, prose(40, 10)),
    (-(2**62), "one"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return records_to_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def as_bytes(token_ids: Iterable[int]) -> bytes:
    return np.array(list(token_ids), "<u4").tobytes()
