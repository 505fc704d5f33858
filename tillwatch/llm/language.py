"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled excerpts and shipped to the tasks, which split each text
into fixed-length windows and classify them in batches. A text's probabilities are the mean over its windows,
weighted by letter count, so a mixed-language text scores the fraction written in its dominant language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    map_from_arrays,
    struct,
    substring,
    when,
)

from tillwatch.errors import InputError
from tillwatch.functions.draws import SEED, random_uniform
from tillwatch.llm.batches import sizes_to_offsets, to_utf8_bytes, with_computed_columns
from tillwatch.llm.byte_network import ByteNetwork, split_into_windows, train_network
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

MAX_LANGUAGES = 1000
TRAINING_DOCUMENTS = 12_000
EXCERPT_CHARACTERS = 500
STEPS_PER_LANGUAGE = 120
MIN_STEPS = 400
MIN_SCORE = 0.5

# True for ASCII letters and for the leading byte of any multi-byte UTF-8 character.
_IS_LETTER_BYTE = np.array(
    [byte >= 0xC0 or bytes([byte]).isalpha() for byte in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` is in class order; `network` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each UTF-8 text and its probability. Empty texts are undetermined."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, window_counts = split_into_windows(texts.to_pylist())
        letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
        scores = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts,
            sizes_to_offsets(window_counts)[:-1],
        )
        totals = scores.sum(axis=1)
        languages = np.where(
            totals > 0, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return languages, scores.max(axis=1) / np.where(totals > 0, totals, 1)


def train_language_model(
    documents: DataFrame,
    label: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    max_documents: int = TRAINING_DOCUMENTS,
    seed: int = SEED,
) -> LanguageModel:
    """Train on a class-balanced sample of at most `max_documents` documents, using one random excerpt from each.

    Rows with a null label or no letters are ignored. `key` is only used to seed the sampling.
    """
    labelled = documents.filter(col(label).isNotNull() & _has_letter(text)).select(
        col(label).cast("string").alias("language"),
        col(text).alias("text"),
        random_uniform("language sample", key, text, seed=seed).alias("draw"),
    )
    language_stats = labelled.groupBy("language").agg(
        count("*").alias("size"), F.min("draw").alias("first_draw")
    )
    classes = language_stats.orderBy("language").limit(MAX_LANGUAGES + 1).collect()
    if len(classes) > min(MAX_LANGUAGES, max_documents):
        raise InputError(f"{label} has too many different values to be a language")
    if not classes:
        return LanguageModel((), None)

    languages = [row.language for row in classes]
    sample_fractions = [
        max(max_documents / len(classes) / row.size, row.first_draw) for row in classes
    ]
    priority = (
        col("draw")
        / map_from_arrays(lit(languages), lit(sample_fractions))[col("language")]
    )
    max_offset = greatest(length("text") - EXCERPT_CHARACTERS, lit(0))
    start = (
        random_uniform("language excerpt", "draw", seed=seed) * (max_offset + 1)
    ).cast("int") + 1
    excerpt = substring("text", start, EXCERPT_CHARACTERS).cast("binary")
    excerpts = labelled.filter(priority <= 1).select(
        priority.alias("urgency"), "language", excerpt.alias("text")
    )
    sample = excerpts.orderBy("urgency", "language").limit(max_documents).collect()

    windows, window_counts = split_into_windows([row.text for row in sample])
    labels = np.repeat([languages.index(row.language) for row in sample], window_counts)
    class_sizes = np.array([row.size for row in classes])
    steps = max(STEPS_PER_LANGUAGE * len(languages), MIN_STEPS)
    return LanguageModel(
        tuple(languages),
        train_network(windows, labels, class_sizes / class_sizes.sum(), steps, seed),
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `lang_score`, predicted from the full text alone and without a shuffle.

    Null texts and texts with no letters get "und" with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically.
    """
    model_input = when(_has_letter(text), to_utf8_bytes(text)).otherwise(lit(b""))
    return with_computed_columns(
        documents, model_input, "lang_pred string, lang_score double", model.identify
    )


def filter_by_predicted_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted as one of `languages` (default: any) with at least `min_score`. Rows are unchanged."""
    nested = documents.select(struct("*").alias("document"), col(text).alias("text"))
    is_target_language = col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    return (
        with_language(nested, model)
        .filter(is_target_language & (col("lang_score") >= min_score))
        .select("document.*")
    )


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")
