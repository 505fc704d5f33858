"""Queries that run each text operator with its production settings on a full table from a data directory.

Where an operator produces large output, such as token ids, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillwatch.llm.byte_pairs import encode_and_decode, read_ranks
from tillwatch.llm.language import LanguageModel, train_language_model, with_language
from tillwatch.llm.packing import chunk_documents, pack_pieces
from tillwatch.llm.quality import QualityModel, rank_documents, train_from_labels
from tillwatch.llm.secret_ledger import SecretLedger
from tillwatch.llm.secret_rules import BASE_RULES
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.style_tree import extract_main_text
from tillwatch.llm.token_store import read_token_store, write_token_store
from tillwatch.llm.tokenizing import DocumentEncoder, vocabulary_path
from tillwatch.llm.vector_search import VectorSearch
from tillwatch.llm.word_memo import TOKEN_ID_DTYPE
from tillwatch.runtime import new_scratch_path
from tillwatch.sources.inputs import InputTables

# Holdout splits as (divisor, remainder): a document is excluded from training if crc32(id) % divisor == remainder.
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

GOOD_SCORE_THRESHOLD = 0.3
PACKING_END_ID = 1
STORE_END_ID = 2
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it passes the quantile filter."""
    documents = InputTables(spark, data_dir).read("documents")
    return rank_documents(documents, fit_quality_model(documents, data_dir)).select(
        "doc_id",
        _is_held_out(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "strength",
        "kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    documents = InputTables(spark, data_dir).read("documents")
    return with_language(documents, fit_language_model(documents)).select(
        "doc_id",
        _is_held_out(*LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(InputTables(spark, data_dir).read("pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    ranks = read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    return encode_and_decode(
        InputTables(spark, data_dir).read("documents"), ranks
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(InputTables(spark, data_dir).read("documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules."""
    scanned = SecretLedger(spark, new_scratch_path(spark, "ledger")).scan(
        InputTables(spark, data_dir).read("documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's metadata and checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = DocumentEncoder(
        vocabulary_path("byte_bpe_50k.json"), STORE_END_ID, by_word=True
    )
    write_token_store(InputTables(spark, data_dir).read("documents"), encoder, path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "frame_bytes"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(InputTables(spark, data_dir).read("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product of every 20th embedding, using hash-based search."""
    embeddings = InputTables(spark, data_dir).read("embeddings")
    return VectorSearch(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    ).nearest(N_NEIGHBOURS)


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in `data_dir`, excluding the holdout set."""
    labels = InputTables(documents.sparkSession, data_dir).read("labels")
    return train_from_labels(documents, labels.filter(~_is_held_out(*QUALITY_HOLDOUT)))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents, excluding the holdout set."""
    return train_language_model(documents.filter(~_is_held_out(*LANGUAGE_HOLDOUT)))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    encoder = DocumentEncoder(
        vocabulary_path("word_bpe_49k.json"), PACKING_END_ID, by_word=True
    )
    return pack_pieces(
        chunk_documents(documents, encoder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _is_held_out(divisor: int, remainder: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % divisor == remainder
