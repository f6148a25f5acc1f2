"""Five-stage pipeline that converts raw documents into training-ready token ids.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its
result is materialized as Parquet, so a failure loses at most one stage of work. All stages except
the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe
from feedlake.llm.corpus import filter_documents, load
from feedlake.llm.credentials import redact_credentials
from feedlake.llm.decontamination import find_leaks
from feedlake.llm.language import identify_languages, train_language_models
from feedlake.llm.near_duplicates import drop_near_duplicates
from feedlake.runtime.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    The models are trained on all documents with a `lang` label. Unlabeled ones are classified too.
    """
    models = train_language_models(docs)
    return filter_documents(
        docs, lambda texts: identify_languages(texts, models).filter("NOT rejected")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Keep null and empty texts."""
    benchmark = load(spark, sf_dir, "benchmark")
    return filter_documents(
        docs, lambda texts: find_leaks(texts, benchmark).filter("size(leaks) = 0")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credential values and recompute `n_chars`. No documents are dropped."""
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, the BPE `token_ids`, the token count and the SHA-256 of the decoded text."""
    return bpe.encode(docs, bpe.Vocabulary.load(spark), with_decoded=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
