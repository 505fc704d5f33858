"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the `documents` columns. Null texts have no language and are dropped in the first stage, but every stage
accepts them, as well as null ids, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillwatch.llm.language import filter_by_predicted_language
from tillwatch.llm.quality import filter_by_quality_quantile
from tillwatch.llm.queries import (
    fit_language_model,
    build_packing_plan,
    fit_quality_model,
)
from tillwatch.llm.secret_ledger import SecretLedger
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.runtime import new_scratch_path
from tillwatch.sources.inputs import InputTables


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or in which no known language covers at least half of the text."""
    return filter_by_predicted_language(docs, fit_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, as many as the model estimates to be low quality.

    Without labels, all documents get the same score and are kept.
    """
    return filter_by_quality_quantile(docs, fit_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute `n_chars`. No documents are dropped."""
    redacted_df = SecretLedger(spark, new_scratch_path(spark, "ledger")).redact(docs)
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 4096 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = InputTables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
