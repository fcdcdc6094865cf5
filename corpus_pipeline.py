"""Five-stage pipeline that turns raw documents into tokenised training data.

Each stage takes a Spark session, the previous stage's output and the input table folder. All stages except the
last preserve the input columns. Null and empty texts are treated as having no words, long texts are not
truncated, duplicate rows are removed in the second stage, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm.bpe import Tokenizer, encode_documents
from cohortline.llm.decontamination import drop_contaminated
from cohortline.llm.quality import drop_low_quality
from cohortline.llm.queries import quality_model, with_token_digests
from cohortline.llm.secret_ledger import SecretLedger
from cohortline.llm.simhash import drop_near_duplicates
from cohortline.llm.tables import read_documents, read_table
from cohortline.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents. Keep all if none are labelled."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update `n_chars`. No documents are dropped."""
    return SecretLedger.open(spark).redact(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the token IDs and the decoded bytes."""
    return with_token_digests(
        encode_documents(docs, Tokenizer.load(spark), decode=True)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
